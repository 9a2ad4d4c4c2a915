"""Text expressions: word tokens, word n-grams, line handling, built from Spark's
regex and higher-order array functions so they run inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters or decimal digits.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(body: str | Column) -> Column:
    """Lower-cased words of a text (empty array for null)."""
    c = F.col(body) if isinstance(body, str) else body
    raw = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD_PATTERN), 0)
    return F.transform(raw, lambda w: F.lower(w))


def ngrams(tokens: Column, n: int) -> Column:
    """Distinct space-joined n-word sequences of a token array (empty when shorter)."""
    starts = F.sequence(F.lit(1), F.size(tokens) - F.lit(n - 1))
    grams = F.transform(starts, lambda i: F.array_join(F.slice(tokens, i, n), " "))
    return F.when(F.size(tokens) >= n, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def strip_ws(col: str | Column) -> Column:
    """Text with leading and trailing white space removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def lines(body: str | Column) -> Column:
    c = F.col(body) if isinstance(body, str) else body
    return F.split(c, "\n", -1)
