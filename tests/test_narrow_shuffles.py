"""Rows that do not matter for a result are dropped or summed up before others are dealt out to tasks."""

import datetime as dt
import re

from pyspark.sql import functions as F

from chainlens.operators import chains, common, companies, volume
from chainlens.streaming.volume import INCREMENT_SCHEMA, increment_sink

DAY = dt.date(2025, 3, 3)
NAME = "AB250321C00010000"


def _at(minute):
    return dt.datetime(2025, 3, 3, 10, minute)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_volatility_groups_only_rows_of_the_latest_pulls(spark):
    # Made-up quotes: two pulls of one expiry, of which the later one counts.
    rows = [(pull, 0, "AB", DAY, "March 21, 2025", _at(pull), NAME, "10.5", 10.0, f"{20 + pull}%") for pull in (1, 2, 2)]
    found = chains.volatility_term_structure(spark.createDataFrame(
        rows, "pull_id long, row_pos int, symbol string, download_date date, expiration_label string, "
        "download_ts timestamp_ntz, contract_name string, underlying_price string, strike double, implied_volatility string"
    ))
    assert not re.search(r"hashpartitioning\([^)]*pull_id#[^)]*contract_name#", _plan(found))
    assert [(r.atm_strike, r.atm_volatility) for r in found.collect()] == [(10.0, 22.0)]


def test_company_volume_keeps_pull_times_only_of_tickers_given_up(spark):
    # Made-up quotes: AB becomes CD, XY stays.
    rows = [("AB", "AB", _at(1), NAME, 5), ("AB", "CD", _at(2), NAME.replace("AB", "CD"), 7), ("XY", "XY", _at(1), "XY250321C00010000", 1),
            ("XY", "XY", _at(2), "XY250321C00010000", 4)]
    quotes = spark.createDataFrame(rows, "symbol string, resolved_symbol string, download_ts timestamp_ntz, contract_name string, cum_volume long")
    found = companies.company_volume_series(quotes.withColumn("download_date", F.lit(DAY)))
    assert not re.search(r"hashpartitioning\(resolved_symbol#\d+, download_ts#", _plan(found))
    assert sorted((r.company, r.tickers, r.volume) for r in found.collect()) == [("CD", ["AB", "CD"], 7), ("XY", ["XY"], 4)]


SNAPSHOTS = ("pull_id long, row_pos int, symbol string, contract_name string, "
             "download_ts timestamp_ntz, download_date date, cum_volume long")


def test_pulls_of_a_contract_are_counted_without_multiplying_rows(spark):
    # Made-up rows: a repeated one, one without a pull and one without a volume.
    rows = [(pull, 0, "AB", NAME, _at(minute), DAY, cum) for pull, minute, cum in
            ((1, 1, 10), (1, 1, 10), (2, 2, None), (None, 3, None), (3, 4, 8))]
    found = volume.contract_day_volume(spark.createDataFrame(rows, SNAPSHOTS))
    assert "Expand" not in _plan(found)
    assert [tuple(r)[3:] for r in found.collect()] == [(10, 3, 1, _at(1), _at(4))]


def test_streamed_increments_collapse_copies_only_where_they_pile_up(spark, monkeypatch, tmp_path):
    # Made-up rows: the first pull arrives many times over.
    rows = [(1, 0, "AB", NAME, _at(1), DAY, 10)] * 20 + [(2, 0, "AB", NAME, _at(2), DAY, 15), (3, 0, "AB", NAME, _at(3), DAY, None)]
    quotes, collapsed, collapse = spark.createDataFrame(rows, SNAPSHOTS), [], common.collapse_copies
    monkeypatch.setattr(common, "collapse_copies", lambda df: collapsed.append(1) or collapse(df))
    for limit in (100, 10):
        monkeypatch.setattr(volume, "CONTRACT_DAY_ROWS", limit)
        sink = increment_sink(f"{tmp_path}/out{limit}", f"{tmp_path}/maxima{limit}")
        sink(quotes, 0)
        sink(quotes.where("pull_id = 2").withColumn("cum_volume", F.lit(18).cast("long")), 1)
        assert len(collapsed) == (0 if limit == 100 else 1)
        stored = spark.read.schema(INCREMENT_SCHEMA).parquet(f"{tmp_path}/out{limit}")
        assert sorted((r.pull_id, r.volume) for r in stored.collect()) == [(1, 0)] * 19 + [(1, 10), (2, 3), (2, 5), (3, 0)]
