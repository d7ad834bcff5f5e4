"""The live collector over made-up deliveries of archived pages, and jobs before any history."""

from pyspark.sql import functions as F

from chainlens.functions.time import clock_text
from chainlens.operators import activity
from chainlens.schemas import QUOTE_HISTORY
from chainlens.sources.tables import read_table
from chainlens.streaming import pages as page_streams
from chainlens.streaming import volume as volume_streams
from chainlens.streaming.common import run_available

KEY = ["pull_id", "contract_name", "expiration_label", "volume"]


def _stored(spark, path):
    return sorted(map(str, spark.read.parquet(path).select(*KEY).collect()))


def test_pages_of_a_pull_may_arrive_in_several_batches(spark, sf001, tmp_path, monkeypatch):
    pages = read_table(spark, sf001, "chain_pages")
    whole = page_streams.collect_increments_sink(f"{tmp_path}/whole", f"{tmp_path}/whole-new")
    whole(pages, 0)  # there is no history yet
    split = page_streams.collect_increments_sink(f"{tmp_path}/split", f"{tmp_path}/split-new")
    # Each contract's pages stay in order; every pull is torn apart.
    half = F.pmod(F.xxhash64("expiration_label"), F.lit(2))
    split(pages.where(half == 0), 0)

    with monkeypatch.context() as stopped:  # the job ends between its two writes
        stopped.setattr(page_streams, "write_table", lambda *a, **k: 1 / 0)
        try:
            split(pages.where(half == 1), 1)
        except ZeroDivisionError:
            pass
    split(pages.where(half == 1), 1)
    split(pages.where(half == 1), 1)
    assert _stored(spark, f"{tmp_path}/split") == _stored(spark, f"{tmp_path}/whole") == _stored(spark, f"{tmp_path}/split-new")
    rows = spark.read.parquet(f"{tmp_path}/split")
    assert rows.count() == rows.select("pull_id", "row_pos").distinct().count()


def test_heatmap_counts_days_that_arrive_in_reverse(spark, sf001, tmp_path):
    history = read_table(spark, sf001, "quote_history")
    # Made-up older history, 100 days before the rest, is filled in last.
    back = F.expr("interval 100 days")
    history = history.union(history.withColumns({
        "download_ts": F.col("download_ts") - back, "download_date": F.date_sub("download_date", 100)}))
    days = sorted((r[0] for r in history.select("download_date").distinct().collect()), reverse=True)
    for day in days:  # one run per day, resumed from the same checkpoint
        history.where(F.col("download_date") == F.lit(day)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        stream = spark.readStream.schema(QUOTE_HISTORY).parquet(f"{tmp_path}/in")
        run_available(stream.writeStream.foreachBatch(volume_streams.bucket_matrix_sink(f"{tmp_path}/out")), f"{tmp_path}/ckpt")
    columns = ["symbol", "download_date", "bucket", "volume"]
    got = volume_streams.heatmap_from_partials(spark, f"{tmp_path}/out").select(*columns)
    want = activity.activity_scores(history).select(*columns)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_clock_text_keeps_hours_that_a_zone_skips(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("select timestamp_ntz '2025-03-09 02:30:00.000120' t, cast(null as timestamp_ntz) n")
        got = row.select(clock_text("t", True), clock_text("t", False), clock_text("n", True)).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2025-03-09 02:30:00.000120", "02:30:00.000120", None)
