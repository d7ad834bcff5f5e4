"""Watches a running collector for symbols that are no longer pulled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.operators.quality import collection_stalls
from chainlens.streaming.common import read_or_empty

PULL_TIMES = "symbol string, download_ts timestamp_ntz, download_date date, batch_id long"


def pull_times_sink(target: str):
    """foreachBatch function storing the pull times of each micro-batch, by day and batch.

    A few bytes per pull are all that stalls depend on. A replayed batch writes the same rows
    over its own partitions.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        times = batch.select("symbol", "download_ts", "download_date").distinct()
        (
            times.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("download_date", "batch_id").parquet(target)
        )

    return sink


def current_stalls(spark: SparkSession, target: str) -> DataFrame:
    """The stalls in all pull times stored so far.

    They are found when read, so a late pull splits, shortens or removes a stall reported
    before. A filter on download_date reads only those days.
    """
    return collection_stalls(read_or_empty(spark, target, PULL_TIMES))
