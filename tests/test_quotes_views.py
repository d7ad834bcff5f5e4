import pandas as pd
import pytest

from chainlens.operators import (
    rankings,
    rankings_sql,
    volume,
)
from chainlens.sources.tables import read_table
from oracle import run_sql


def _q(spark, base):
    return read_table(spark, base, "option_quotes")


def _h(spark, base):
    return read_table(spark, base, "quote_history")


def test_approx_distinct_contracts_within_two_percent(spark, sf001):
    got = {r.download_date: r.contracts for r in rankings.approx_distinct_contracts(_q(spark, sf001)).collect()}
    want = run_sql(sf001, rankings_sql.EXACT_DISTINCT_CONTRACTS_SQL)
    assert len(got) == len(want)
    for d, n in zip(want.download_date, want.contracts):
        assert abs(got[d.date()] - n) <= 0.02 * n


def test_legacy_replay_counts_repeats_twice(spark):
    # Made-up rows: one contract listed twice in a pull, then a later pull.
    q = spark.createDataFrame(
        [(1, 0, "AB", "AB250321C00010000", "2025-03-03 10:00:00", 10),
         (1, 1, "AB", "AB250321C00010000", "2025-03-03 10:00:00", 10),
         (2, 0, "AB", "AB250321C00010000", "2025-03-03 10:05:00", 25)],
        "pull_id long, row_pos int, symbol string, contract_name string, ts string, cum_volume long",
    ).selectExpr("*", "CAST(ts AS TIMESTAMP_NTZ) AS download_ts", "DATE'2025-03-03' AS download_date")
    h = spark.createDataFrame([("AB250321C00010000", 4)], "contract_name string, volume long").selectExpr(
        "*", "DATE'2025-03-03' AS download_date")
    rows = sorted((r.pull_id, r.row_pos, r.volume) for r in volume.legacy_replay_increments(q, h).collect())
    # Both listings see sum 4 and store 6; the next pull sees 4 + 12 = 16 and stores 9.
    assert rows == [(1, 0, 6), (1, 1, 6), (2, 0, 9)]


def test_incremental_volume_running_maximum(spark):
    vals = [4, 10, 7, None, 12, 12]
    q = spark.createDataFrame(
        [(i, 0, "AB", "AB250321C00010000", f"2025-03-03 10:0{i}:00", v) for i, v in enumerate(vals)],
        "pull_id long, row_pos int, symbol string, contract_name string, ts string, cum_volume long",
    ).selectExpr("*", "CAST(ts AS TIMESTAMP_NTZ) AS download_ts", "DATE'2025-03-03' AS download_date")
    got = [r.volume for r in volume.incremental_volume(q).orderBy("pull_id").collect()]
    assert got == [4, 6, 0, 0, 2, 0]


def _brute_replay(base):
    quotes = run_sql(base, "SELECT pull_id, row_pos, contract_name, download_date, download_ts, cum_volume FROM option_quotes")
    stored = run_sql(base, "SELECT contract_name, download_date, sum(volume) AS s FROM quote_history "
                           "WHERE volume IS NOT NULL GROUP BY ALL")
    sums = {(r.contract_name, r.download_date): int(r.s) for r in stored.itertuples()}
    out = []
    pulls = quotes.sort_values(["download_ts", "pull_id"]).groupby(["download_ts", "pull_id"], sort=False)
    for _, pull in pulls:
        assigned = {}
        for r in pull.itertuples():
            key = (r.contract_name, r.download_date)
            before = sums.get(key, 0)
            v = 0 if pd.isna(r.cum_volume) else max(0, int(r.cum_volume) - before)
            assigned[key] = assigned.get(key, 0) + v
            out.append((r.pull_id, r.row_pos, r.contract_name, pd.Timestamp(r.download_date).date(), v))
        for key, v in assigned.items():
            sums[key] = sums.get(key, 0) + v
    return sorted(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_legacy_replay_matches_cycle_by_cycle_replay(spark, request, which):
    base = request.getfixturevalue(which)
    got = volume.legacy_replay_increments(_q(spark, base), _h(spark, base))
    rows = sorted((r.pull_id, r.row_pos, r.contract_name, r.download_date, r.volume) for r in got.collect())
    assert rows == _brute_replay(base)
