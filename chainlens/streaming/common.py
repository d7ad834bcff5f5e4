"""Shared pieces of the streaming jobs: event time, running a query, idempotent sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from chainlens.functions.time import epoch_us

EVENT_TIME = "event_time"


def with_event_time(df: DataFrame, ts_col: str = "download_ts") -> DataFrame:
    """Adds ``event_time``: the zone-less clock time as an instant read in UTC.

    Watermarks need a TIMESTAMP column; reading the wall clock as UTC keeps event-time
    days equal to the local clock's days whatever the session time zone is.
    """
    return df.withColumn(EVENT_TIME, F.timestamp_micros(epoch_us(ts_col)))


def run_available(writer, checkpoint: str) -> StreamingQuery:
    """Processes everything available now in micro-batches, then stops; resumable."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A sink's table with its schema; empty if no batch has written any file yet."""
    columns = spark.createDataFrame([], schema)
    try:
        return spark.read.schema(columns.schema).parquet(path).select(*columns.columns)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return columns


def write_batch_partition(batch: DataFrame, batch_id: int, target: str) -> None:
    """Writes one micro-batch's rows to ``target/batch_id=N``, replacing an earlier attempt.

    A micro-batch replayed after a failure overwrites its own partition, so
    ``foreachBatch`` output stays exactly-once even though the sink call is at-least-once.
    """
    (
        batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(target)
    )


def write_partials(partials: DataFrame, batch_id: int, target: str, day_col: str) -> None:
    """Writes what one micro-batch adds to each day, by day and batch; a replay writes the same.

    Nothing is forgotten or revised, so rows count however late they come.
    """
    (
        partials.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col, "batch_id")
        .parquet(target)
    )
