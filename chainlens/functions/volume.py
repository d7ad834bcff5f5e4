"""Column functions for volume arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamped_delta(value, base) -> Column:
    """New volume of a cumulative value over a baseline: max(0, value - max(0, base)).

    A null value gives 0 and a null base counts as 0, so the result is never null or
    negative. ``greatest`` skips nulls, which does the null handling.
    """
    value = _col(value)
    delta = F.greatest(F.lit(0).cast("long"), value - F.greatest(F.lit(0).cast("long"), _col(base)))
    return F.coalesce(delta, F.lit(0).cast("long"))


def peak_score(value, peak) -> Column:
    """sqrt(value) / sqrt(peak); -1 when the value is null or negative or the peak is null or not above 0."""
    value, peak = _col(value), _col(peak)
    score = F.sqrt(value.cast("double")) / F.sqrt(peak.cast("double"))
    return F.when(value.isNull() | (value < 0) | peak.isNull() | (peak <= 0), F.lit(-1.0)).otherwise(score)
