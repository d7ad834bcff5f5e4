"""Streaming volume jobs: stateful increments, 15-minute totals, live heat map, dedupe."""

from __future__ import annotations

import datetime as dt
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chainlens.functions.time import bucket_index, bucket_label_of
from chainlens.operators.activity import SYMBOL_DAY, _bucket_columns, bucket_matrix, scores_from_matrix
from chainlens.session import ensure_importable
from chainlens.streaming.common import EVENT_TIME, read_or_empty, with_event_time, write_partials

INCREMENT_SCHEMA = (
    "pull_id long, row_pos int, symbol string, contract_name string, download_date date, volume long"
)
#: The columns of snapshot rows that increments are computed from.
INCREMENT_INPUT = ["pull_id", "row_pos", "symbol", "contract_name", "download_ts", "download_date", "cum_volume"]
_STATE_SCHEMA = "max_cum long, has_max boolean"
_MS_PER_DAY = 86_400_000


def _increments(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Running-maximum increments of one contract-day; the state is the largest value so far."""
    if state.hasTimedOut:
        state.remove()
        return
    parts = list(batches)
    pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    order = np.lexsort(
        (pdf["row_pos"].to_numpy(), pdf["pull_id"].to_numpy(), pdf["download_ts"].to_numpy())
    )
    cum = pdf["cum_volume"].to_numpy(dtype="float64", na_value=np.nan)[order]
    seen, has = state.get if state.exists else (0, False)
    known = ~np.isnan(cum)
    # Largest value before each row, seeded with the state: a running maximum, shifted.
    running = np.maximum.accumulate(np.concatenate(([float(seen) if has else -np.inf], np.where(known, cum, -np.inf))))
    base = np.maximum(running[:-1], 0.0)
    volume = np.where(known, np.maximum(cum - base, 0.0), 0.0).astype("int64")
    if np.isfinite(running[-1]):
        state.update((int(running[-1]), True))
    else:
        state.update((0, False))
    day = key[1]
    day_end = dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)
    state.setTimeoutTimestamp(int((day_end - dt.datetime(1970, 1, 1)).total_seconds() * 1000))
    yield pd.DataFrame(
        {
            "pull_id": pdf["pull_id"].to_numpy()[order],
            "row_pos": pdf["row_pos"].to_numpy()[order],
            "symbol": key[0],
            "contract_name": key[2],
            "download_date": day,
            "volume": volume,
        }
    )


def stream_incremental_volume(quotes: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Stateful streaming increments: each row against the running maximum of its contract-day.

    State is one number per (symbol, day, contract), kept in the checkpointed state store
    and dropped by an event-time timeout once the watermark passes the end of the day.
    Rows are processed in (download_ts, pull_id, row_pos) order within a micro-batch;
    emitted rows are never revised. Rows later than the watermark are dropped by Spark,
    so route a stream through :func:`chainlens.streaming.routing.late_row_router` first
    when late arrivals must be kept.
    """
    ensure_importable(quotes.sparkSession)
    rows = with_event_time(quotes).withWatermark(EVENT_TIME, watermark).select(
        "symbol", "download_date", "contract_name", "pull_id", "row_pos", "download_ts", "cum_volume", EVENT_TIME
    )
    return rows.groupBy("symbol", "download_date", "contract_name").applyInPandasWithState(
        _increments, INCREMENT_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def bucket_volume_sink(target: str):
    """foreachBatch function storing what each micro-batch adds to each symbol, day and bucket."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SYMBOL_DAY, bucket_index("download_ts").alias("b"), "volume").where(F.col("b").isNotNull())
        sums = rows.groupBy(*SYMBOL_DAY, "b").agg(F.sum("volume").alias("volume"))
        write_partials(sums, batch_id, target, "download_date")

    return sink


def bucket_volumes_from_partials(spark: SparkSession, target: str) -> DataFrame:
    """15-minute volume per symbol and day of all rows that arrived so far; null if all were null."""
    stored = read_or_empty(spark, target, "symbol string, b int, volume long, download_date date, batch_id long")
    totals = stored.groupBy(*SYMBOL_DAY, "b").agg(F.sum("volume").alias("volume"))
    return totals.select(*SYMBOL_DAY, bucket_label_of("b").alias("bucket"), "volume")


def bucket_matrix_sink(target: str):
    """foreachBatch function storing each micro-batch's 26 bucket volumes per symbol-day."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_partials(bucket_matrix(batch), batch_id, target, "download_date")

    return sink


def heatmap_from_partials(spark: SparkSession, target: str) -> DataFrame:
    """The scored heat map of all rows that arrived so far, from the stored bucket volumes."""
    columns = _bucket_columns()
    schema = ", ".join(["symbol string", *(f"`{c}` long" for c in columns), "download_date date", "batch_id long"])
    stored = read_or_empty(spark, target, schema)
    return scores_from_matrix(stored.groupBy(*SYMBOL_DAY).agg(*[F.sum(c).alias(c) for c in columns]))


def stream_dedupe_snapshots(quotes: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Drops re-ingested copies of snapshot rows: each (pull_id, row_pos) is written once.

    Copies are equal in every column, so their event time is equal too; keeping it in the
    dedupe key lets the state store forget a key once the watermark has passed it.
    """
    rows = with_event_time(quotes).withWatermark(EVENT_TIME, watermark)
    return rows.dropDuplicates(["pull_id", "row_pos", EVENT_TIME]).select(
        "pull_id", "row_pos", "symbol", "contract_name", "download_ts", "cum_volume"
    )


def _state_maxima(spark, state_path: str, days: list, batch_id: int) -> DataFrame | None:
    """Largest cumulative value per contract-day recorded by micro-batches before ``batch_id``."""
    from pyspark.sql.utils import AnalysisException

    try:
        stored = spark.read.schema(
            "symbol string, contract_name string, max_cum long, download_date date, batch_id long"
        ).parquet(state_path)
        stored.limit(1).collect()
    except AnalysisException:
        return None
    return (
        stored.where(F.col("batch_id") < batch_id)
        .where(F.col("download_date").isin(days))
        .groupBy("symbol", "download_date", "contract_name")
        .agg(F.max("max_cum").alias("_seen"))
    )


def increment_sink(out_path: str, state_path: str):
    """foreachBatch function computing increments against a batch-versioned maxima table.

    The running maximum per (symbol, day, contract) lives in a Parquet table partitioned
    by day and micro-batch id. Batch N reads the maxima of batches before N for its own
    days only (partition pruning keeps that to the live days), computes each row's new
    volume with a window over the batch seeded by that maximum, and writes its increments
    and its own maxima under ``batch_id=N``. A replayed batch reads the same earlier
    maxima and overwrites its own output, so results are exactly-once and never revised.
    All of it runs as JVM-side joins and windows, with no per-group Python call.
    """
    from pyspark.sql import Window

    from chainlens.functions.volume import clamped_delta
    from chainlens.operators.common import collapse_copies, expand_copies
    from chainlens.operators.volume import CONTRACT_DAY, CONTRACT_DAY_ROWS, ROW_ORDER
    from chainlens.streaming.common import write_batch_partition

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_rows = batch.select(*INCREMENT_INPUT)
        # One row per contract-day is kept; the micro-batch's own rows are read again from their files.
        peaks = batch_rows.groupBy(*CONTRACT_DAY).agg(F.max("cum_volume").alias("max_cum"), F.count(F.lit(1)).alias("_n")).persist()
        largest = peaks.groupBy("download_date").agg(F.max("_n")).collect()
        days = [r[0] for r in largest]
        # A copy follows its original at once and adds nothing, so copies are only collapsed where
        # a contract-day has too many rows for one task.
        crowded = max((r[1] for r in largest), default=0) > CONTRACT_DAY_ROWS
        if crowded:
            batch_rows = collapse_copies(batch_rows)
        seen = _state_maxima(spark, state_path, days, batch_id)
        if seen is not None:
            rows = batch_rows.join(seen, CONTRACT_DAY, "left")
        else:
            rows = batch_rows.withColumn("_seen", F.lit(None).cast("long"))
        w = Window.partitionBy(*CONTRACT_DAY).orderBy(*ROW_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        base = F.greatest(F.col("_seen"), F.max("cum_volume").over(w))
        out = rows.withColumn("volume", clamped_delta("cum_volume", base)).drop("download_ts", "cum_volume", "_seen")
        if crowded:
            out = expand_copies(out, later_values={"volume": F.lit(0).cast("long")})
        write_batch_partition(out, batch_id, out_path)
        (
            peaks.where(F.col("max_cum").isNotNull()).drop("_n").withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("download_date", "batch_id")
            .parquet(state_path)
        )
        peaks.unpersist()

    return sink


def dedupe_sink(out_path: str, seen_path: str):
    """foreachBatch function writing each (pull_id, row_pos) once, however late its copies come.

    The keys already written live in a Parquet table partitioned by day and micro-batch
    id. Batch N drops its own repeats (a map-side combined distinct), then the keys that
    batches before N wrote for the same days (partition pruning keeps that to the batch's
    days), and writes its rows and keys under ``batch_id=N``; a replay rewrites the same.
    """
    from pyspark.sql.utils import AnalysisException

    from chainlens.streaming.common import write_batch_partition

    columns = ["pull_id", "row_pos", "symbol", "contract_name", "download_ts", "download_date", "cum_volume"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*columns).dropDuplicates(["pull_id", "row_pos"]).persist()
        try:
            seen = spark.read.schema(
                "pull_id long, row_pos int, download_date date, batch_id long"
            ).parquet(seen_path)
            seen.limit(1).collect()
            days = [r[0] for r in rows.select("download_date").distinct().collect()]
            earlier = seen.where((F.col("batch_id") < batch_id) & F.col("download_date").isin(days))
            fresh = rows.join(earlier.select("pull_id", "row_pos"), ["pull_id", "row_pos"], "left_anti")
        except AnalysisException:
            fresh = rows
        write_batch_partition(fresh, batch_id, out_path)
        (
            rows.select("pull_id", "row_pos", "download_date")
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("download_date", "batch_id")
            .parquet(seen_path)
        )
        rows.unpersist()

    return sink
