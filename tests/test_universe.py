import datetime as dt

import pytest

from chainlens.operators import universe, universe_sql
from chainlens.plans.heatmap import daily_activity_heatmap
from chainlens.sources.tables import read_table
from oracle import assert_same


def _h(spark, base):
    return read_table(spark, base, "quote_history")


def _u(spark, base):
    return read_table(spark, base, "symbol_history")


CASES = {
    "latest_universe": (lambda s, b: universe.latest_universe(_u(s, b)), universe_sql.LATEST_UNIVERSE_SQL),
    "assign_shards": (lambda s, b: universe.assign_shards(_u(s, b)), universe_sql.ASSIGN_SHARDS_SQL),
    "select_shard": (lambda s, b: universe.select_shard(_u(s, b), 0), universe_sql.SELECT_SHARD_SQL),
    "restrict_to_symbols": (
        lambda s, b: universe.restrict_to_symbols(_h(s, b), universe.latest_universe(_u(s, b))).select(
            "pull_id", "row_pos", "symbol", "contract_name", "download_ts", "volume"),
        universe_sql.RESTRICT_TO_SYMBOLS_SQL),
    "attach_shards": (lambda s, b: universe.attach_shards(_h(s, b), _u(s, b)), universe_sql.ATTACH_SHARDS_SQL),
    "shard_outages": (lambda s, b: universe.shard_outages(_h(s, b), _u(s, b)), universe_sql.SHARD_OUTAGES_SQL),
    "universe_freshness": (lambda s, b: universe.universe_freshness(_u(s, b), dt.date(2025, 3, 3)), universe_sql.UNIVERSE_FRESHNESS_SQL),
    "universe_changes": (lambda s, b: universe.universe_changes(_u(s, b)), universe_sql.UNIVERSE_CHANGES_SQL),
    "select_quotes": (
        lambda s, b: universe.select_quotes(_h(s, b), _u(s, b), dt.date(2025, 2, 27)).select(
            "pull_id", "row_pos", "symbol", "contract_name", "download_ts", "volume"),
        universe_sql.SELECT_QUOTES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_independent_sql(spark, request, which, name):
    base = request.getfixturevalue(which)
    fn, sql = CASES[name]
    assert_same(fn(spark, base), base, sql)


def _positions(spark, n):
    rows = [(f"S{i:03d}", dt.date(2025, 2, 28), i) for i in range(n)]
    return spark.createDataFrame(rows, "symbol string, as_of date, ord long")


def test_shards_are_equal_width_cuts(spark):
    got = [r.shard for r in universe.assign_shards(_positions(spark, 11), size=5).orderBy("position").collect()]
    assert got == [0, 0, 0, 0, 1, 1, 1, 2, 2, 2, 2]
    assert [r.shard for r in universe.assign_shards(_positions(spark, 1)).collect()] == [0]


def test_empty_history_is_stale(spark):
    empty = spark.createDataFrame([], "symbol string, as_of date, ord long")
    row = universe.universe_freshness(empty, dt.date(2025, 3, 3)).collect()
    assert len(row) == 1 and row[0].last_as_of is None and row[0].is_fresh is False


def test_heatmap_sorted_by_shard_nulls_last(spark, sf001):
    rows = daily_activity_heatmap(_h(spark, sf001), _u(spark, sf001)).collect()
    keys = [(r.shard is None, r.shard or 0, r.symbol, r.download_date, r.bucket) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) % 26 == 0


def test_missing_history_is_stale(spark, tmp_path):
    from chainlens.sources.tables import read_table_or_empty

    history = read_table_or_empty(spark, str(tmp_path), "symbol_history")
    row = universe.universe_freshness(history, dt.date(2025, 3, 3)).collect()
    assert len(row) == 1 and row[0].last_as_of is None and row[0].is_fresh is False


def test_symbols_outside_the_list_keep_a_null_shard_and_sort_last(spark):
    hist = spark.createDataFrame(
        [(1, 0, "ZZ", "ZZ250321C00010000", dt.datetime(2025, 3, 3, 10), dt.date(2025, 3, 3), 4),
         (2, 0, "AA", "AA250321C00010000", dt.datetime(2025, 3, 3, 10), dt.date(2025, 3, 3), 3)],
        "pull_id long, row_pos int, symbol string, contract_name string, download_ts timestamp_ntz, "
        "download_date date, volume long")
    listed = spark.createDataFrame([("AA", dt.date(2025, 2, 28), 0)], "symbol string, as_of date, ord long")
    rows = [(r.symbol, r.shard) for r in universe.attach_shards(hist, listed).collect()]
    assert rows == [("AA", 0), ("ZZ", None)]
