"""Stream equals batch, across several input files and a restart from the checkpoint."""

import tempfile
import time
from pyspark.sql import functions as F

from chainlens.operators import activity, volume
from chainlens.sources.tables import read_table
from chainlens.streaming import jobs
from chainlens.streaming import volume as volume_streams
from chainlens.streaming.common import run_available
from chainlens.streaming.routing import late_row_router
from chainlens.schemas import OPTION_QUOTES, QUOTE_HISTORY


def _split_by_day(df, folder, days):
    """Writes one Parquet file per listed day into ``folder``, in that order."""
    for i, d in enumerate(days):
        df.where(F.col("download_date") == F.lit(d)).coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def _days(df):
    return sorted(r[0] for r in df.select("download_date").distinct().collect())


def _sorted_rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_increments_stream_equals_batch_across_restart(spark, sf001):
    quotes = read_table(spark, sf001, "option_quotes")
    days = _days(quotes)
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _split_by_day(quotes, src, days[:3])

    def run():
        stream = spark.readStream.schema(OPTION_QUOTES).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        run_available(stream.writeStream.foreachBatch(
            volume_streams.increment_sink(f"{work}/out", f"{work}/maxima")), f"{work}/ckpt")

    run()
    # More files arrive after a stop; the restarted query picks up only those.
    for i, d in enumerate(days[3:]):
        quotes.where(F.col("download_date") == F.lit(d)).coalesce(1).write.parquet(f"{src}/part{i + 3:02d}")
    run()
    cols = ["pull_id", "row_pos", "symbol", "contract_name", "download_date", "volume"]
    got = _sorted_rows(spark.read.parquet(f"{work}/out"), cols)
    want = _sorted_rows(volume.incremental_volume(quotes), cols)
    assert got == want


def test_increments_stream_laws_in_any_arrival_order(spark, sf001):
    quotes = read_table(spark, sf001, "option_quotes")
    days = _days(quotes)
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _split_by_day(quotes, src, list(reversed(days)))
    stream = spark.readStream.schema(OPTION_QUOTES).option("maxFilesPerTrigger", 2).parquet(f"{src}/*")
    run_available(stream.writeStream.foreachBatch(
        volume_streams.increment_sink(f"{work}/out", f"{work}/maxima")), f"{work}/ckpt")
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == quotes.count()
    assert out.where(F.col("volume") < 0).count() == 0
    key = ["symbol", "download_date", "contract_name"]
    sums = out.groupBy(*key).agg(F.sum("volume").alias("s"))
    maxima = quotes.groupBy(*key).agg(F.greatest(F.coalesce(F.max("cum_volume"), F.lit(0)), F.lit(0)).alias("m"))
    assert sums.join(maxima, key).where(F.col("s") != F.col("m")).count() == 0


def test_state_store_increments_match_batch(spark, sf001):
    quotes = read_table(spark, sf001, "option_quotes")
    work = tempfile.mkdtemp()
    stream = spark.readStream.schema(OPTION_QUOTES).parquet(f"{sf001}/option_quotes.parquet*")
    run_available(
        volume_streams.stream_incremental_volume(stream).writeStream.format("parquet").option("path", f"{work}/out"),
        f"{work}/ckpt",
    )
    cols = ["pull_id", "row_pos", "symbol", "contract_name", "download_date", "volume"]
    assert _sorted_rows(spark.read.parquet(f"{work}/out"), cols) == _sorted_rows(volume.incremental_volume(quotes), cols)


def test_bucket_stream_equals_batch_across_restart(spark, sf001):
    history = read_table(spark, sf001, "quote_history")
    days = _days(history)
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up: half of the first day's rows are stamped 100 days earlier and arrive last.
    late = F.when((F.col("download_date") == F.lit(days[0])) & (F.col("row_pos") % 2 == 0), F.lit(100)).otherwise(0)
    history = history.withColumn("download_ts", F.col("download_ts") - F.make_dt_interval(late)).withColumn(
        "download_date", F.date_sub("download_date", late))
    days = sorted(_days(history), reverse=True)
    _split_by_day(history, src, days[:2])

    def run():
        stream = spark.readStream.schema(QUOTE_HISTORY).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
        run_available(stream.writeStream.foreachBatch(volume_streams.bucket_volume_sink(f"{work}/out")), f"{work}/ckpt")

    run()
    for i, d in enumerate(days[2:]):
        history.where(F.col("download_date") == F.lit(d)).coalesce(1).write.parquet(f"{src}/part{i + 2:02d}")
    run()
    cols = ["symbol", "download_date", "bucket", "volume"]
    got = sorted(map(str, volume_streams.bucket_volumes_from_partials(spark, f"{work}/out").select(*cols).collect()))
    want = sorted(map(str, activity.volume_by_bucket(history).select(*cols).collect()))
    assert got == want


def test_late_rows_are_quarantined_not_dropped(spark, sf001):
    quotes = read_table(spark, sf001, "option_quotes")
    days = _days(quotes)
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    # The first day's file arrives last: its rows are older than the high-water mark.
    _split_by_day(quotes, src, days[1:] + days[:1])
    stream = spark.readStream.schema(OPTION_QUOTES).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    run_available(stream.writeStream.foreachBatch(
        late_row_router(f"{work}/acc", f"{work}/late", f"{work}/marks", "1 hour")), f"{work}/ckpt")
    late = spark.read.parquet(f"{work}/late")
    accepted = spark.read.parquet(f"{work}/acc")
    assert late.count() == quotes.where(F.col("download_date") == F.lit(days[0])).count()
    assert late.count() + accepted.count() == quotes.count()


def test_live_collector_appends_new_pages(spark, sf001):
    from chainlens.streaming.jobs import start_live_collector

    pages_dir, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    history = f"{work}/history"
    read_table(spark, sf001, "quote_history").write.partitionBy("download_date").parquet(history)
    before = spark.read.schema(QUOTE_HISTORY).parquet(history).count()
    read_table(spark, sf001, "chain_pages").coalesce(1).write.parquet(f"{pages_dir}/batch0")
    query = start_live_collector(spark, f"{pages_dir}/*", history, f"{work}/ckpt", f"{work}/appended")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    appended = spark.read.parquet(f"{work}/appended").count()
    assert appended > 0
    assert spark.read.schema(QUOTE_HISTORY).parquet(history).count() == before + appended


def test_dedupe_stream_drops_copies_arriving_days_later(spark, sf001):
    from chainlens.streaming.volume import dedupe_sink

    quotes = read_table(spark, sf001, "option_quotes")
    days = _days(quotes)
    src, work = tempfile.mkdtemp(), tempfile.mkdtemp()
    _split_by_day(quotes, src, days)
    # The first day is re-ingested once more after every other day has arrived.
    quotes.where(F.col("download_date") == F.lit(days[0])).coalesce(1).write.parquet(f"{src}/part99")
    stream = spark.readStream.schema(OPTION_QUOTES).option("maxFilesPerTrigger", 1).parquet(f"{src}/*")
    run_available(stream.writeStream.foreachBatch(dedupe_sink(f"{work}/out", f"{work}/seen")), f"{work}/ckpt")
    out = spark.read.parquet(f"{work}/out")
    assert out.count() == quotes.select("pull_id", "row_pos").distinct().count()
    assert out.select("pull_id", "row_pos").distinct().count() == out.count()


def test_each_file_is_late_against_those_before_it_in_any_batch_size(spark, sf001):
    quotes = read_table(spark, sf001, "option_quotes")
    days = _days(quotes)
    base = tempfile.mkdtemp()
    for i, d in enumerate(days[1:4] + days[:1]):  # the first day arrives last
        rows = quotes.where(F.col("download_date") == F.lit(d)).coalesce(1)
        rows.write.mode("append").parquet(f"{base}/option_quotes.parquet")
        time.sleep(0.01)
    for files_per_batch in (2, 200):
        routed = jobs.stream_late_pull_quarantine(spark, base, files_per_batch=files_per_batch)
        late = routed.where("routed = 'quarantined'")
        assert {r[0] for r in late.select(F.to_date("download_ts")).distinct().collect()} == {days[0]}
        assert late.count() == quotes.where(F.col("download_date") == F.lit(days[0])).count()
