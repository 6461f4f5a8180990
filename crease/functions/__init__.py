"""Column expressions shared by the cleaning jobs, the reports and the profiles.

Every function here returns a built-in Spark ``Column``; nothing runs Python on executors.
"""
from crease.functions.numbers import percent, percent_label, round_half_up_ratio
from crease.functions.text import (
    NULL_LIKE_TOKENS,
    REPLACEMENT_CHAR,
    as_text,
    is_null_like,
    normalise_name,
    strip_replacement_char,
)

__all__ = [
    "NULL_LIKE_TOKENS",
    "REPLACEMENT_CHAR",
    "as_text",
    "is_null_like",
    "normalise_name",
    "percent",
    "percent_label",
    "round_half_up_ratio",
    "strip_replacement_char",
]
