"""Deals parts of files out to tasks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 32 << 20


def dealt_out(parts: DataFrame, size_col: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The rows, each naming a part of a file, dealt evenly to as many tasks as their bytes need.

    The rows themselves are tiny, so Spark would merge them into one task if it were left to
    choose the number. Small inputs use all cores that there are.
    """
    n, total = parts.agg(F.count(F.lit(1)), F.coalesce(F.sum(size_col), F.lit(0))).first()
    cores = parts.sparkSession.sparkContext.defaultParallelism
    return parts.repartition(max(1, math.ceil(total / task_bytes), min(n, cores)))
