"""Text expressions: the replacement-character fix, null-like tokens, values as text."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+FFFD, what a byte that is not valid UTF-8 decodes to; the raw files carry it in front of
# some batting and bowling styles.
REPLACEMENT_CHAR = "\ufffd"

# Text the null check treats as missing, compared after lower-casing and without trimming.
NULL_LIKE_TOKENS: tuple[str, ...] = ("null", "", "n/a")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_replacement_char(c: Column | str) -> Column:
    """Remove every U+FFFD wherever it stands; nothing else changes (no trimming)."""
    return F.replace(_col(c), F.lit(REPLACEMENT_CHAR), F.lit(""))


def as_text(c: Column | str) -> Column:
    """A value as text: integers in decimal, booleans ``true``/``false``, NULL stays NULL."""
    return _col(c).cast("string")


def is_null_like(c: Column | str, tokens: Iterable[str] = NULL_LIKE_TOKENS) -> Column:
    """True for NULL, or for text that lower-cased equals one of ``tokens``. Never NULL."""
    c = _col(c)
    return c.isNull() | F.coalesce(F.lower(as_text(c)).isin(list(tokens)), F.lit(False))


def normalise_name(c: Column | str) -> Column:
    """Lower case, keep only letters, digits and spaces, collapse runs of spaces, trim.

    Used to group spellings of one name that differ in case, spacing or punctuation.
    """
    kept = F.regexp_replace(F.lower(_col(c)), r"[^\p{L}\p{N} ]", "")
    return F.trim(F.regexp_replace(kept, r" +", " "))
