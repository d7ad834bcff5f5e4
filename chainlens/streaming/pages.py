"""Streaming jobs over archived pages and page requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from chainlens.functions.time import in_session
from chainlens.operators.fetch import EXPIRY_MARK, outcome_of
from chainlens.operators.pages import page_status, quotes_from_pages
from chainlens.operators.volume import increments_against_history
from chainlens.plans.jobs import batch_days, history_for_days
from chainlens.schemas import STORED_HISTORY
from chainlens.session import cut_lineage
from chainlens.sources.sinks import write_table
from chainlens.streaming.common import write_batch_partition, write_partials


def page_validation_sink(status_path: str, quarantine_path: str):
    """foreachBatch function: status of every page, and the pages that are not ok apart."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        status = cut_lineage(page_status(batch))
        write_batch_partition(status, batch_id, status_path)
        write_batch_partition(status.where(F.col("status") != "ok"), batch_id, quarantine_path)

    return sink


PULL_PARTIALS = (
    "pull_id long, symbol string, not_found boolean, no_options boolean, asked array<string>, got array<string>, "
    "requests long, fetch_day date, batch_id long"
)


def pull_partials_sink(target: str):
    """foreachBatch function storing what each micro-batch tells about each pull, by day and batch.

    The landing test is carried as two sets of expiry URLs (requested, and landed exactly); a
    pull requests a bounded number of expiry pages, so the sets stay small. The parts of a pull
    are combined by :func:`outcomes_from_partials`.
    """
    expiry = F.col("requested_url").contains(EXPIRY_MARK)
    landed = F.coalesce(F.col("landed_url") == F.col("requested_url"), F.lit(False))

    def sink(batch: DataFrame, batch_id: int) -> None:
        partials = batch.groupBy("pull_id", F.to_date("fetched_at").alias("fetch_day")).agg(
            F.min("symbol").alias("symbol"),
            F.max(F.coalesce(F.col("lookup_result_url").isNotNull() & ~F.col("lookup_result_url").contains("/quote/"), F.lit(False))).alias("not_found"),
            F.max(F.coalesce(F.col("has_options") == F.lit(False), F.lit(False))).alias("no_options"),
            F.collect_set(F.when(expiry, F.col("requested_url"))).alias("asked"),
            F.collect_set(F.when(expiry & landed, F.col("requested_url"))).alias("got"),
            F.count(F.lit(1)).alias("requests"),
        )
        write_partials(partials, batch_id, target, "fetch_day")

    return sink


def outcomes_from_partials(partials: DataFrame) -> DataFrame:
    """Per pull: outcome, pages read and requests, combined from its partials of all days and batches."""
    per_pull = partials.groupBy("pull_id").agg(
        F.min("symbol").alias("symbol"),
        F.max("not_found").alias("_nf"),
        F.max("no_options").alias("_no"),
        F.array_distinct(F.flatten(F.collect_list("asked"))).alias("_asked"),
        F.array_distinct(F.flatten(F.collect_list("got"))).alias("_got"),
        F.sum("requests").alias("requests"),
    )
    flags = per_pull.select(
        "pull_id", "symbol", "_nf", "_no",
        (F.size(F.array_except("_asked", "_got")) > 0).alias("_ex"),
        F.size("_got").cast("long").alias("pages_ok"), "requests",
    )
    return flags.select(
        "pull_id", "symbol", outcome_of("_nf", "_no", "_ex").alias("outcome"), "pages_ok", "requests"
    )


def appended_rows(spark, appended_path: str) -> DataFrame:
    """Rows the live collector appended, with their page and micro-batch; empty at first."""
    schema = StructType([*STORED_HISTORY.fields, StructField("page_id", LongType()), StructField("batch_id", LongType())])
    try:
        return spark.read.schema(schema).parquet(appended_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _new_rows(batch: DataFrame, history_path: str, earlier: DataFrame, session_args: dict) -> DataFrame:
    """The batch's snapshot rows as increments, numbered on from the stored rows of their pull."""
    rows = quotes_from_pages(batch).where(in_session("download_ts", **session_args))
    for name in ("underlying_price", "pct_change", "implied_volatility"):
        rows = rows.withColumn(name, F.col(name).cast("string"))
    rows = cut_lineage(rows)
    days = batch_days(rows)
    # A later load of an expiry page that an earlier batch stored adds nothing.
    expiry = F.coalesce("expiration_label", F.lit("")).alias("_expiry")
    stored = earlier.where(F.col("download_date").isin(days)).select("pull_id", expiry).distinct()
    rows = rows.withColumn("_expiry", expiry).join(stored, ["pull_id", "_expiry"], "left_anti").drop("_expiry")
    history = history_for_days(batch.sparkSession, history_path, days)
    last = history.groupBy("pull_id").agg(F.max("row_pos").alias("_last"))
    order = Window.partitionBy("pull_id").orderBy("page_id", "table_pos", "row_pos")
    numbered = rows.withColumn("_n", F.row_number().over(order)).join(last, "pull_id", "left").withColumn(
        "row_pos", (F.coalesce("_last", F.lit(-1)) + F.col("_n")).cast("int")
    )
    return increments_against_history(numbered.drop("_n", "_last").withColumn("source", F.lit("archive")), history)


def collect_increments_sink(history_path: str, appended_path: str, **session_args):
    """foreachBatch function of the live collector.

    Per micro-batch of archived pages: extract snapshot rows from the accepted pages, keep
    pulls stamped in the session, turn cumulative volume into increments against the stored
    history, and append them. The pages of one pull may arrive in several batches.

    A batch's rows are first written to ``appended_path`` under its number. If the batch is
    replayed, these rows are taken from there, and those missing in the history are appended.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = appended_rows(spark, appended_path)
        if done.where(F.col("batch_id") == batch_id).isEmpty():
            rows = _new_rows(batch, history_path, done, session_args)
            rows = cut_lineage(rows.select(*STORED_HISTORY.fieldNames(), "page_id"))
            # By day, so that later batches of other days do not open these files.
            write_partials(rows, batch_id, appended_path, "download_date")
        rows = appended_rows(spark, appended_path).where(F.col("batch_id") == batch_id).drop("batch_id", "page_id")
        stored = history_for_days(spark, history_path, batch_days(rows)).select("pull_id", "row_pos").distinct()
        missing = cut_lineage(rows.join(stored, ["pull_id", "row_pos"], "left_anti").select(*STORED_HISTORY.fieldNames()))
        if not missing.isEmpty():
            write_table(missing, history_path, "append")

    return sink
