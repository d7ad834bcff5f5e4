"""Late pulls, repaired history, renamed tickers and changed page layouts."""

import datetime as dt
import os

import pytest
import pyarrow as pa
from pyspark.sql import functions as F

from chainlens.operators import activity, activity_sql, arrivals, arrivals_sql, companies, layouts, turnover
from chainlens.operators.volume import restate_history
from chainlens.plans import heatmap, heatmap_sql
from chainlens.sources.tables import read_table
from oracle import assert_same


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _read(spark, base, *names):
    return [read_table(spark, base, n) for n in names]


def test_known_volume_is_what_had_arrived(spark, base):
    known = arrivals.volume_as_known(*_read(spark, base, "option_quotes", "pull_arrivals"))
    assert_same(known, base, arrivals_sql.VOLUME_AS_KNOWN_SQL)


def test_known_volume_at_a_moment(spark):
    # Made-up pulls: the second arrives last, the third never.
    at = lambda hour: dt.datetime(2025, 3, 4, hour)
    quotes = spark.createDataFrame(
        [(1, "A", "x", 5), (1, "A", "x", 5), (1, "A", "y", None), (2, "A", "x", 9), (2, "A", "y", -3), (3, "A", "x", 99), (4, "A", "x", 7)],
        "pull_id long, symbol string, contract_name string, cum_volume long",
    ).withColumn("download_date", F.lit("2025-03-04").cast("date"))
    arrived = spark.createDataFrame([(1, at(10)), (2, at(15)), (4, at(12))], "pull_id long, arrived_ts timestamp_ntz")
    known = arrivals.volume_as_known(quotes, arrived)
    volume = {h: [r["volume"] for r in arrivals.known_at(known, at(h)).collect()] for h in (9, 10, 11, 12, 14, 15, 23)}
    assert volume == {9: [], 10: [5], 11: [5], 12: [7], 14: [7], 15: [9], 23: [9]}


def test_large_summaries_stay_within_their_error(spark):
    # Made-up delays 0 to 399,999 s on four days, far more than a summary holds.
    ts = F.lit("2025-03-03").cast("timestamp_ntz") + F.make_dt_interval(days=(F.col("id") % 4).cast("int"))
    pulls = spark.range(400_000).select(ts.alias("download_ts"), (ts + F.make_dt_interval(secs=F.col("id").cast("int"))).alias("arrived_ts"))
    last = arrivals.delays_from_summaries(arrivals.delay_summaries(pulls)).orderBy(F.desc("download_date")).first()
    assert abs(last["total_p99_s"] - 396_000) <= 0.002 * 400_000 and abs(last["p99_s"] - 396_000) <= 4 * 0.002 * 100_000


def test_turnover_estimates_of_many_contracts(spark):
    # Made-up names: 300,000 on each of two days, a third of them on both.
    day = lambda text, first: spark.range(first, first + 300_000).select(
        F.lit(text).cast("date").alias("download_date"), F.col("id").cast("string").alias("contract_name")
    )
    got = turnover.turnover_from_summaries(turnover.contract_summaries(day("2025-03-03", 0), day("2025-03-04", 200_000))).first()
    for name, exact in [("kept", 100_000), ("gone", 200_000), ("added", 200_000)]:
        assert abs(got[name] - exact) < 0.02 * 500_000


def test_repaired_heatmap_equals_a_new_one_and_leaves_the_rest_alone(spark, base, tmp_path):
    (history,) = _read(spark, base, "quote_history")
    target = f"{tmp_path}/heatmap"
    heatmap.write_heatmap(history, target)
    files = {p: os.stat(p).st_mtime_ns for p in map(str, tmp_path.rglob("*.parquet"))}
    changed = heatmap.repair_heatmap(history, target)
    assert_same(changed, base, heatmap_sql.REPAIR_HEATMAP_SQL)
    assert all(os.stat(p).st_mtime_ns == t for p, t in files.items())
    days = changed.select("symbol", "download_date").distinct()
    new_version = spark.read.parquet(target).where("version = 1")
    assert 0 < new_version.count() == 26 * days.count()
    columns = ["symbol", "download_date", "bucket", "volume", "score"]
    whole = activity.activity_scores(restate_history(history).select(*columns[:2], "download_ts", "volume"))
    assert _rows(heatmap.stored_heatmap(spark, target).select(*columns)) == _rows(whole.select(*columns))
    # Nothing is left to correct: the same changes are not found again.
    repaired = restate_history(history)
    assert heatmap.bucket_changes(repaired, repaired).isEmpty()


def _pulls(spark, rows):
    """Made-up pulls (day, hour, requested ticker, ticker it led to, contract, volume)."""
    rows = [(k, dt.datetime(2025, 3, d, h), dt.date(2025, 3, d), a, b, c, v) for k, (d, h, a, b, c, v) in enumerate(rows)]
    return spark.createDataFrame(rows, (
        "pull_id long, download_ts timestamp_ntz, download_date date, symbol string, resolved_symbol string, contract_name string, cum_volume long"
    ))


def test_companies_keep_one_series_through_renames(spark):
    quotes = _pulls(spark, [
        (3, 10, "A", "A", "A250321C00010000", 5),
        (4, 10, "A", "A", "A250321C00010000", 1),
        (4, 12, "A", "B", "B250321C00010000", 7),  # renamed during the day
        (5, 10, "A", "B", "B250321C00010000", 2), (5, 11, "B", "B", "B250321C00010000", 3),
        (6, 10, "A", "C", "C250321C00010000", 4), (6, 10, "B", "C", "C250321C00010000", 4),
        (7, 10, "A", "A", "A250321P00010000", 50), (7, 11, "C", "C", "x", None),  # another company takes A
        (7, 10, "Z", "Z", "Z1", 8),
    ])
    got = {(r["company"], r["download_date"].day): (r["tickers"], r["volume"]) for r in companies.company_volume_series(quotes).collect()}
    assert got == {
        ("C", 3): (["A"], 5), ("C", 4): (["A", "B"], 7), ("C", 5): (["B"], 3), ("C", 6): (["C"], 4), ("C", 7): (["C"], 0),
        ("A", 7): (["A"], 50), ("Z", 7): (["Z"], 8),
    }


def test_every_contract_belongs_to_one_company(spark, base):
    (quotes,) = _read(spark, base, "option_quotes")
    series = companies.company_volume_series(quotes)
    assert series.count() == series.select("company", "download_date").distinct().count()
    renamed = quotes.where("symbol != resolved_symbol").count()
    if not renamed:
        want = quotes.groupBy("symbol", "download_date", "contract_name").agg(F.greatest(F.max("cum_volume"), F.lit(0)).alias("v"))
        assert series.agg(F.sum("volume")).first() == want.agg(F.sum("v")).first()


def test_day_phases_match_a_search_of_all_cuts(spark, base):
    (history,) = _read(spark, base, "quote_history")
    assert_same(activity.trading_day_phases(history), base, activity_sql.TRADING_DAY_PHASES_SQL)


def test_layouts_ignore_prices_but_not_columns():
    page = lambda *heads, price="1", more="": (
        f'<html><head><meta charset="utf-8"></head><body id="a">{more}<table><tr>{"".join(f"<th> {h} </th>" for h in heads)}</tr>'
        f"<tr><td>{price}</td></tr></table></body></html>"
    )
    ten = [f"h{k}" for k in range(9)] + ["Bid &amp; <b>Ask</b>"]
    layout, usable = layouts.page_layout(page(*ten))
    assert usable and "html/body#a/table/tr/th=Bid & Ask" in layout and "html/head/meta" in layout
    assert layouts.page_layout(page(*ten, price="2")) == (layout, True)
    assert layouts.page_layout(page(*ten[:9]))[1] is False
    assert layouts.page_layout(page(*ten, more="<p>x</p>"))[0] != layout
    assert layouts.page_layout(None) == ([], False)
    assert layouts.page_layout("<html><body><div")[0] == ["html", "html/body"]


def test_layouts_hold_every_page_once(spark, base):
    pages = read_table(spark, base, "chain_pages").unionByName(read_table(spark, base, "quote_pages"))
    found = layouts.page_layouts(pages).collect()
    assert sum(r["pages"] for r in found) == pages.count() and len({tuple(r["layout"]) for r in found}) == len(found)
    assert min(r["first_ts"] for r in found) == pages.agg(F.min("download_ts")).first()[0]


def test_layouts_are_given_on_for_few_pages_at_a_time():
    pages = pa.RecordBatch.from_pydict({"download_ts": [*range(150)], "html": ["<p id=a>x</p>"] * 150})
    found = [*layouts.layout_batches([pages])]
    assert [t for b in found for t in b.column(0).to_pylist()] == [*range(150)]
    assert max(b.num_rows for b in found) <= layouts.PAGES_AT_ONCE < 150
