"""Routing of late snapshot rows to a quarantine table instead of dropping them.

Spark's stateful operators silently drop rows older than the watermark. This job runs in
front of them: it compares each row's event time with the high-water mark of all that
arrived earlier minus the allowed delay, the same rule Spark's watermark applies, and writes late rows to a quarantine table and the others to an accepted table
that downstream stateful streams read. Each micro-batch records its own high-water mark,
so a replayed batch routes its rows exactly as before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.functions.time import US_PER_SECOND, epoch_us
from chainlens.streaming.common import read_or_empty, write_batch_partition


FILE, FILE_TIME = "_file", "_file_time"


def with_file(stream: DataFrame) -> DataFrame:
    """Adds the file that each row of a file stream came in, and that file's time."""
    return stream.select(
        "*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_modification_time").alias(FILE_TIME)
    )


def _parse_delay_us(delay: str) -> int:
    amount, unit = delay.split()
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(float(amount) * seconds * US_PER_SECOND)


def late_row_router(accepted: str, quarantine: str, marks: str, delay: str = "1 hour"):
    """foreachBatch function that splits rows into accepted and late (quarantined) rows.

    With the columns of :func:`with_file`, a row is late against all files before its own, as if each
    file were a micro-batch, so a micro-batch can take many files at once. Else all its rows arrive together.
    """
    delay_us = _parse_delay_us(delay)
    last: dict[int, int | None] = {}  # the mark after the latest micro-batch, so that stored ones are only read after a start

    def mark_before(spark: SparkSession, batch_id: int) -> int | None:
        if batch_id - 1 in last:
            return last[batch_id - 1]
        stored = read_or_empty(spark, marks, "high_us long, batch_id long")
        return stored.where(F.col("batch_id") < batch_id).agg(F.max("high_us")).first()[0]

    def route(batch: DataFrame, batch_id: int) -> None:
        spark, at = batch.sparkSession, epoch_us("download_ts")
        high = mark_before(spark, batch_id)
        if FILE not in batch.columns:
            batch = batch.withColumns({FILE: F.lit(""), FILE_TIME: F.lit(0)})
        before = []  # one entry per file of the micro-batch: the mark of all that came earlier
        for file, _, newest in sorted(
            batch.groupBy(FILE, FILE_TIME).agg(F.max(at)).collect(), key=lambda r: (r[1], r[0])
        ):
            before.append((file, high))
            high = max((x for x in (high, newest) if x is not None), default=None)
        marked = batch.join(F.broadcast(spark.createDataFrame(before, f"{FILE} string, _before long")), FILE)
        late = F.coalesce(at <= F.col("_before") - delay_us, F.lit(False))
        for rows, target in ((marked.where(~late), accepted), (marked.where(late), quarantine)):
            write_batch_partition(rows.drop(FILE, FILE_TIME, "_before"), batch_id, target)
        write_batch_partition(spark.range(0, 1, 1, 1).select(F.lit(high).cast("long").alias("high_us")), batch_id, marks)
        last.clear()
        last[batch_id] = high

    return route
