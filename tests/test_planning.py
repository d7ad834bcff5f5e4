"""Collection plans and open interest, against plain versions; accepted rows of the quarantine job."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chainlens.operators import chains, chains_sql, planning, planning_sql
from chainlens.sources.tables import read_table
from oracle import assert_same


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_opened_positions(spark, base):
    assert_same(chains.opened_positions(read_table(spark, base, "option_quotes")), base, chains_sql.OPENED_POSITIONS_SQL)


def test_pull_frequency_tradeoff(spark, base):
    assert_same(planning.pull_frequency_tradeoff(read_table(spark, base, "option_quotes")), base, planning_sql.PULL_FREQUENCY_TRADEOFF_SQL)


def assert_balanced(rows):
    load = {}
    for r in rows:
        load[r["worker"]] = load.get(r["worker"], 0) + r["load_s"]
        assert r["worker_load_s"] == pytest.approx(sum(x["load_s"] for x in rows if x["worker"] == r["worker"]))
    top = max(load, key=load.get)
    for r in rows:
        if r["worker"] == top:
            assert all(load[w] + r["load_s"] >= load[top] - 1e-9 for w in load if w != top)


@pytest.mark.parametrize("n", [1, 14, 15, 16, 100])
def test_no_single_move_would_relieve_the_busiest_worker(spark, n):
    loads = spark.range(n).select(F.col("id").cast("string").alias("symbol"), (F.hash("id") % 97 + 97).cast("double").alias("load_s"))
    rows = planning.plan_worker_load(loads).collect()
    assert len(rows) == n and {r["worker"] for r in rows} == set(range(-(-n // 15)))
    assert_balanced(rows)


def test_worker_plan_of_the_stored_tables(spark, base):
    loads = planning.symbol_loads(*[read_table(spark, base, x) for x in ("symbol_history", "stage_timings", "fetch_log")])
    history = read_table(spark, base, "symbol_history")
    newest = history.where(F.col("as_of") == history.agg(F.max("as_of")).first()[0]).select("symbol").distinct()
    assert sorted(r["symbol"] for r in loads.collect()) == sorted(r["symbol"] for r in newest.collect())
    assert_balanced(planning.plan_worker_load(loads).collect())


def test_loads_count_each_pull_once_and_fill_gaps(spark):
    day = dt.date(2025, 3, 4)  # made-up symbols and timings
    history = spark.createDataFrame([("A", day, 0), ("B", day, 1), ("a", day, 2), ("Z", day - dt.timedelta(1), 0)], "symbol string, as_of date, ord long")
    timings = spark.createDataFrame(
        [(1, "symbol_total", 10.0), (1, "symbol_total", 10.0), (2, "symbol_total", 20.0), (3, "symbol_total", 5.0), (1, "page_load", 99.0)],
        "pull_id long, stage string, seconds double",
    )
    log = spark.createDataFrame([(1, "A"), (1, "A"), (2, "A"), (3, "B"), (4, "a")], "pull_id long, symbol string")
    got = {r["symbol"]: r["load_s"] for r in planning.symbol_loads(history, timings, log).collect()}
    assert got == {"A": 15.0, "B": 5.0, "a": 10.0}
    assert {r["load_s"] for r in planning.symbol_loads(history, timings.limit(0), log).collect()} == {0.0}
