"""Streaming membership filter: keep rows of symbols on the symbol list in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlens.operators.common import checked_broadcast
from chainlens.schemas import SYMBOL_HISTORY
from chainlens.streaming.common import write_batch_partition

IN_UNIVERSE_COLUMNS = ["pull_id", "row_pos", "symbol", "contract_name", "download_ts", "cum_volume"]


def rows_in_universe(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Rows whose symbol is on the list of the newest stored day on or before the row's day.

    The day-to-list mapping is built from the distinct days of the rows and of the list
    (both bounded by the calendar), then applied with equi-joins only.
    """
    row_days = rows.select(F.col("download_date").alias("d")).distinct().withColumn("_list", F.lit(None).cast("date"))
    list_days = history.select(F.col("as_of").alias("d")).distinct().withColumn("_list", F.col("d"))
    w = Window.orderBy("d", F.col("_list").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mapping = (
        row_days.unionByName(list_days)
        .withColumn("as_of", F.last("_list", ignorenulls=True).over(w))
        .where(F.col("_list").isNull() & F.col("as_of").isNotNull())
        .select(F.col("d").alias("download_date"), "as_of")
    )
    # The lists in force are small; broadcasting them keeps a heavy symbol's rows where
    # they are instead of shuffling them into one task.
    members = checked_broadcast(
        history.join(F.broadcast(mapping.select("as_of").distinct()), "as_of", "left_semi")
        .select("as_of", "symbol").distinct()
    )
    return (
        rows.join(F.broadcast(mapping), "download_date")
        .join(members, ["as_of", "symbol"], "left_semi")
        .drop("as_of")
    )


def in_universe_sink(history_path: str, target: str):
    """foreachBatch function: re-reads the symbol history each micro-batch and filters rows."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        history = batch.sparkSession.read.schema(SYMBOL_HISTORY).parquet(history_path)
        kept = rows_in_universe(batch, history).select(*IN_UNIVERSE_COLUMNS)
        write_batch_partition(kept, batch_id, target)

    return sink
