"""Running totals over a whole table in a global order, without one task holding it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlens.session import cut_lineage


def running_total(df: DataFrame, order: list[Column], value: str, total: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` over all rows up to and with this one.

    The rows are range-sorted and checkpointed, so the sums of the partitions (one row
    each, broadcast) and the rows inside them come from the same materialised order.
    """
    part = "_range"
    placed = cut_lineage(df.orderBy(*order)).withColumn(part, F.spark_partition_id())
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(part).agg(F.sum(value).alias("_sum")).select(
        part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.join(F.broadcast(offsets), part)
        .withColumn(total, F.col("_offset") + F.sum(value).over(inside))
        .drop(part, "_offset")
    )
