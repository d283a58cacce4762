"""Reusable DataFrame operators: cleaning rules, ordered deduplication and fills, dimensions."""
