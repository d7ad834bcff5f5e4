"""Words of a text, split at ASCII white space only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = "[ \\t-\\r]+"


def words(text: Column) -> Column:
    """The text's words as an array, JVM-side; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))


def word_count(text: Column) -> Column:
    """Number of words as a long; null texts have 0."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, BLANK_RUN))).cast("long")


def neighbours(items: Column, size: int, step: int = 1) -> Column:
    """For each item of an array its run of ``size`` items, ``step`` apart, as a struct; items
    without a whole run have none."""
    n = F.size(items)
    runs = F.arrays_zip(*[F.slice(items, k * step + 1, F.greatest(n - k * step, F.lit(0))) for k in range(size)])
    return F.slice(runs, 1, F.greatest(n - (size - 1) * step, F.lit(0)))
