"""Streaming queries over a folder of stored tables, each a function of (spark, base).

Each reads its source table as a file stream, processes everything available, and returns
the sink read back. ``work`` is the folder for its checkpoint and results: started again with
the same folder, a query resumes where it stopped. By default it takes a fresh folder below
the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chainlens.schemas import OPTION_QUOTES

from chainlens.session import fresh_dir
from chainlens.sources.tables import stream_table, table_path
from chainlens.streaming import pages as page_streams
from chainlens.streaming import volume as volume_streams
from chainlens.streaming.alerts import ALERTS, stall_alerts, use_timers
from chainlens.streaming.common import read_or_empty, run_available
from chainlens.streaming.routing import late_row_router, with_file
from chainlens.streaming.stalls import current_stalls, pull_times_sink
from chainlens.streaming.universe import in_universe_sink


SNAPSHOT_KEYS = (
    "pull_id long, row_pos int, symbol string, contract_name string, download_ts timestamp_ntz, cum_volume long"
)


def stream_incremental_volume(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Streaming increments with the running maxima kept in a batch-versioned table."""
    work = work or fresh_dir(spark, "stream-increments")
    writer = stream_table(spark, base, "option_quotes").select(*volume_streams.INCREMENT_INPUT).writeStream.foreachBatch(
        volume_streams.increment_sink(f"{work}/out", f"{work}/maxima")
    )
    run_available(writer, f"{work}/ckpt")
    return read_or_empty(spark, f"{work}/out", volume_streams.INCREMENT_SCHEMA)


def stream_incremental_volume_in_state_store(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The same increments with Spark's state store (applyInPandasWithState) holding the maxima."""
    work = work or fresh_dir(spark, "stream-increments-state")
    stream = volume_streams.stream_incremental_volume(stream_table(spark, base, "option_quotes"))
    run_available(stream.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ckpt")
    return read_or_empty(spark, f"{work}/out", volume_streams.INCREMENT_SCHEMA)


def stream_volume_by_bucket(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Running 15-minute volume per symbol, day and bucket of all increments, however late."""
    work = work or fresh_dir(spark, "stream-buckets")
    writer = stream_table(spark, base, "quote_history").writeStream.foreachBatch(
        volume_streams.bucket_volume_sink(f"{work}/partials")
    )
    run_available(writer, f"{work}/ckpt")
    return volume_streams.bucket_volumes_from_partials(spark, f"{work}/partials")


def stream_activity_heatmap(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Live heat map: bucket scores of all increments that have arrived, however late."""
    work = work or fresh_dir(spark, "stream-heatmap")
    writer = stream_table(spark, base, "quote_history").writeStream.foreachBatch(
        volume_streams.bucket_matrix_sink(f"{work}/partials")
    )
    run_available(writer, f"{work}/ckpt")
    return volume_streams.heatmap_from_partials(spark, f"{work}/partials").select(
        "symbol", "download_date", "bucket", "volume", "score")


def stream_dedupe_snapshots(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Snapshot rows written once each, re-ingested copies dropped however late they come."""
    work = work or fresh_dir(spark, "stream-dedupe")
    writer = stream_table(spark, base, "option_quotes").writeStream.foreachBatch(
        volume_streams.dedupe_sink(f"{work}/out", f"{work}/seen")
    )
    run_available(writer, f"{work}/ckpt")
    return read_or_empty(spark, f"{work}/out", SNAPSHOT_KEYS)


def stream_dedupe_snapshots_in_state_store(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The same dedupe with Spark's state store, forgetting keys once the watermark passes."""
    work = work or fresh_dir(spark, "stream-dedupe-state")
    stream = volume_streams.stream_dedupe_snapshots(stream_table(spark, base, "option_quotes"))
    run_available(stream.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ckpt")
    return read_or_empty(spark, f"{work}/out", SNAPSHOT_KEYS)


def stream_collection_stalls(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stretches of more than 15 minutes of a session in which a symbol was not pulled."""
    work = work or fresh_dir(spark, "stream-stalls")
    writer = stream_table(spark, base, "option_quotes").writeStream.foreachBatch(pull_times_sink(f"{work}/pulls"))
    run_available(writer, f"{work}/ckpt")
    return current_stalls(spark, f"{work}/pulls")


def stream_stall_alerts(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Alerts for symbols that are no longer pulled, raised while other symbols still are."""
    work = work or fresh_dir(spark, "stream-alerts")
    use_timers(spark)
    alerts = stall_alerts(stream_table(spark, base, "option_quotes"))
    run_available(alerts.writeStream.format("parquet").option("path", f"{work}/out"), f"{work}/ckpt")
    return read_or_empty(spark, f"{work}/out", ALERTS)


def stream_in_universe(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Snapshot rows of symbols on the list in force for their day, list re-read per batch."""
    work = work or fresh_dir(spark, "stream-universe")
    writer = stream_table(spark, base, "option_quotes").writeStream.foreachBatch(
        in_universe_sink(table_path(base, "symbol_history"), f"{work}/out")
    )
    run_available(writer, f"{work}/ckpt")
    return read_or_empty(spark, f"{work}/out", SNAPSHOT_KEYS)


def stream_validate_pages(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """A status for every arriving page; pages that are not ok go to quarantine."""
    work = work or fresh_dir(spark, "stream-pages")
    writer = stream_table(spark, base, "chain_pages").writeStream.foreachBatch(
        page_streams.page_validation_sink(f"{work}/status", f"{work}/quarantine")
    )
    run_available(writer, f"{work}/ckpt")
    return read_or_empty(spark, f"{work}/status", "page_id long, pull_id long, status string")


def stream_pull_outcomes(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per-pull outcome kept current while page requests arrive."""
    work = work or fresh_dir(spark, "stream-outcomes")
    writer = stream_table(spark, base, "fetch_log").writeStream.foreachBatch(
        page_streams.pull_partials_sink(f"{work}/partials")
    )
    run_available(writer, f"{work}/ckpt")
    return page_streams.outcomes_from_partials(read_or_empty(spark, f"{work}/partials", page_streams.PULL_PARTIALS))


def stream_late_pull_quarantine(
    spark: SparkSession, base: str, work: str | None = None, delay: str = "1 hour", files_per_batch: int = 200
) -> DataFrame:
    """Routes snapshot rows: accepted for the stateful streams, or late into quarantine.

    Files count as arriving one after the other, however many a micro-batch takes.
    Returns every row's key and time with ``routed`` = 'accepted' or 'quarantined'.
    """
    work = work or fresh_dir(spark, "stream-late")
    quotes = with_file(stream_table(spark, base, "option_quotes", max_files_per_trigger=files_per_batch))
    writer = quotes.writeStream.foreachBatch(
        late_row_router(f"{work}/accepted", f"{work}/quarantine", f"{work}/marks", delay)
    )
    run_available(writer, f"{work}/ckpt")
    cols = ["pull_id", "row_pos", "symbol", "contract_name", "download_ts"]
    routed = StructType(OPTION_QUOTES.fields + [StructField("batch_id", LongType())])
    accepted = read_or_empty(spark, f"{work}/accepted", routed).select(*cols)
    late = read_or_empty(spark, f"{work}/quarantine", routed).select(*cols)
    accepted = accepted.withColumn("routed", F.lit("accepted"))
    late = late.withColumn("routed", F.lit("quarantined"))
    return accepted.unionByName(late)


def stream_collect_increments(spark: SparkSession, base: str, history_path: str, work: str | None = None) -> DataFrame:
    """The live collector over archived pages, appending increments to ``history_path``.

    Returns the rows appended.
    """
    work = work or fresh_dir(spark, "stream-collect")
    writer = stream_table(spark, base, "chain_pages").writeStream.foreachBatch(
        page_streams.collect_increments_sink(history_path, f"{work}/appended")
    )
    run_available(writer, f"{work}/ckpt")
    return page_streams.appended_rows(spark, f"{work}/appended").drop("batch_id", "page_id")


def start_live_collector(
    spark: SparkSession,
    pages_path: str,
    history_path: str,
    checkpoint: str,
    appended_path: str,
    every: str = "1 second",
):
    """Starts the collector as a continuously running stream and returns its query handle.

    New page files arriving under ``pages_path`` are extracted, kept when stamped in the
    session, turned into increments and appended to ``history_path`` every ``every``.
    Stop it with ``query.stop()``; a restart with the same checkpoint resumes.
    """
    from chainlens.schemas import CHAIN_PAGES

    stream = spark.readStream.schema(CHAIN_PAGES).parquet(pages_path)
    return (
        stream.writeStream.foreachBatch(page_streams.collect_increments_sink(history_path, appended_path))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=every)
        .start()
    )
