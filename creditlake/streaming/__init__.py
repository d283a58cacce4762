"""Jobs that take in records as they arrive."""
