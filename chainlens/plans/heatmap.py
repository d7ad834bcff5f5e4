"""The daily activity heat map: which 15-minute periods were busiest for each symbol.

Stored increments → bucket volumes per symbol-day (one partially aggregated shuffle) →
scores against each symbol-day's peak → shard of the symbol in the newest list →
sorted by shard, so a collection worker that died shows as a band of -1 rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlens.functions.time import bucket_index, bucket_label_of
from chainlens.functions.volume import peak_score
from chainlens.operators.activity import SYMBOL_DAY, activity_scores
from chainlens.operators.common import checked_broadcast
from chainlens.operators.universe import DEFAULT_SHARD_SIZE, assign_shards, order_by_shard
from chainlens.operators.volume import restate_history
from chainlens.session import cut_lineage

HEATMAP = "symbol string, download_date date, bucket string, volume long, score double, version long"


def daily_activity_heatmap(
    history: DataFrame, symbol_history: DataFrame, size: int = DEFAULT_SHARD_SIZE
) -> DataFrame:
    """26 scored buckets per symbol-day with the symbol's shard, ordered by shard."""
    shards = checked_broadcast(assign_shards(symbol_history, size).select("symbol", "shard"))
    scored = activity_scores(history).join(shards, "symbol", "left").select(
        "symbol", "download_date", "bucket", "volume", "score", "shard"
    )
    return order_by_shard(scored, "symbol", "download_date", "bucket")


def write_heatmap(history: DataFrame, target: str) -> None:
    """Stores the scored heat map of all rows as version 0 of a new table."""
    scores = activity_scores(history).withColumn("version", F.lit(0).cast("long"))
    scores.write.mode("errorifexists").partitionBy("version").parquet(target)


def stored_heatmap(spark: SparkSession, target: str) -> DataFrame:
    """The newest version of every symbol-day."""
    stored = spark.read.schema(HEATMAP).parquet(target)
    newest = stored.groupBy(*SYMBOL_DAY).agg(F.max("version").alias("version"))
    return stored.join(newest, [*SYMBOL_DAY, "version"], "left_semi")


def bucket_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What turns the bucket volumes of one set of increments into those of another.

    Per symbol, day and bucket whose volume differs: ``change``, to be added, and ``known``, false
    if no volume is known any more. Old rows count negatively, so one aggregation over both
    sets, combined before its shuffle, does it.
    """
    rows = lambda df, sign: df.select(
        *SYMBOL_DAY, bucket_index("download_ts").alias("_b"), (F.col("volume") * sign).alias("_v"), F.lit(sign > 0).alias("_new")
    ).where(F.col("_b").isNotNull())
    known = F.col("_v").isNotNull()
    cells = rows(before, -1).unionByName(rows(after, 1)).groupBy(*SYMBOL_DAY, "_b").agg(
        F.coalesce(F.sum("_v"), F.lit(0)).alias("change"),
        F.max(known & F.col("_new")).alias("known"), F.max(known & ~F.col("_new")).alias("_was_known"),
    )
    changed = cells.where((F.col("change") != 0) | (F.col("known") != F.col("_was_known")))
    return changed.select(*SYMBOL_DAY, bucket_label_of("_b").alias("bucket"), "change", "known")


def apply_bucket_changes(spark: SparkSession, target: str, changes: DataFrame) -> DataFrame:
    """Adds changes to the stored heat map and returns the corrected symbol-days.

    These are written whole, as a new version; files with other symbol-days are not touched, and a
    run that fails leaves the table as it was. Returns old_volume, old_score, volume and score
    of all buckets of the symbol-days that changed.
    """
    changes = cut_lineage(changes)
    stored = stored_heatmap(spark, target).join(checked_broadcast(changes.select(*SYMBOL_DAY).distinct()), SYMBOL_DAY, "left_semi")
    volume = F.when(F.coalesce("known", F.col("old_volume").isNotNull()), F.coalesce("old_volume", F.lit(0)) + F.coalesce("change", F.lit(0)))
    corrected = stored.withColumnsRenamed({"volume": "old_volume", "score": "old_score"}).join(changes, [*SYMBOL_DAY, "bucket"], "left").select(
        *SYMBOL_DAY, "bucket", "old_volume", "old_score", volume.alias("volume")
    )
    peak = F.max("volume").over(Window.partitionBy(*SYMBOL_DAY))  # 26 rows
    corrected = cut_lineage(corrected.withColumn("score", peak_score("volume", peak)))
    last = spark.read.schema(HEATMAP).parquet(target).agg(F.max("version")).first()[0]
    if not corrected.isEmpty():
        new = corrected.select(*SYMBOL_DAY, "bucket", "volume", "score")
        new.write.mode("errorifexists").parquet(f"{target}/version={(last or 0) + 1}")
    return corrected


def repair_heatmap(history: DataFrame, target: str) -> DataFrame:
    """Corrects a stored heat map of ``history`` where the repaired history differs."""
    return apply_bucket_changes(history.sparkSession, target, bucket_changes(history, restate_history(history)))
