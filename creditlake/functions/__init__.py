"""Column expressions shared by the cleaning, modelling and reporting code."""

from creditlake.functions.expressions import (
    BLANK_CHARACTERS,
    BLANK_PATTERN,
    KEY_SEPARATOR,
    MONTH_NAMES,
    NA_TOKENS,
    NULL_KEY_PART,
    NUMBER_PATTERN,
    is_blank,
    is_na_token,
    is_number,
    key_text,
    month_number,
    null_if_missing,
    parse_number,
    surrogate_key,
)

__all__ = [
    "BLANK_CHARACTERS",
    "BLANK_PATTERN",
    "KEY_SEPARATOR",
    "MONTH_NAMES",
    "NA_TOKENS",
    "NULL_KEY_PART",
    "NUMBER_PATTERN",
    "is_blank",
    "is_na_token",
    "is_number",
    "key_text",
    "month_number",
    "null_if_missing",
    "parse_number",
    "surrogate_key",
]
