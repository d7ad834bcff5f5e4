"""A single row copied thousands of times must keep every copy and its exact result."""

import datetime as dt

from pyspark.sql import functions as F

from chainlens.operators import volume
from chainlens.operators.common import drop_repeats, with_global_position

SCHEMA = ("pull_id long, row_pos int, symbol string, contract_name string, "
          "download_ts timestamp_ntz, download_date date, cum_volume long")
DAY = dt.date(2025, 3, 3)


def _rows(spark, copies):
    # Made-up rows: pull 1 of one contract re-ingested many times, then two later pulls.
    t = dt.datetime(2025, 3, 3, 10, 0, 0)
    base = [(1, 0, "AB", "AB250321C00010000", t, DAY, 10)] * copies
    base += [(2, 0, "AB", "AB250321C00010000", t + dt.timedelta(minutes=1), DAY, 15),
             (3, 0, "AB", "AB250321C00010000", t + dt.timedelta(minutes=2), DAY, None)]
    return spark.createDataFrame(base, SCHEMA).repartition(8)


def test_increments_keep_every_copy(spark):
    df = _rows(spark, 3000)
    out = volume.incremental_volume(df)
    assert out.count() == 3002
    got = {(r.pull_id, r.volume): r.n for r in out.groupBy("pull_id", "volume").agg(F.count("*").alias("n")).collect()}
    assert got == {(1, 10): 1, (1, 0): 2999, (2, 5): 1, (3, 0): 1}


def test_replay_gives_each_copy_the_same_value(spark):
    df = _rows(spark, 3000)
    history = spark.createDataFrame([], "contract_name string, download_date date, volume long")
    out = volume.legacy_replay_increments(df, history)
    got = {(r.pull_id, r.volume): r.n for r in out.groupBy("pull_id", "volume").agg(F.count("*").alias("n")).collect()}
    # Every copy of pull 1 stores 10, so the sum is 30,000 before pull 2: pull 2 stores 0.
    assert got == {(1, 10): 3000, (2, 0): 1, (3, 0): 1}


def test_global_numbering_through_a_run_of_equal_keys(spark):
    df = _rows(spark, 3000)
    numbered = with_global_position(df, ["download_ts", "pull_id", "row_pos"], "index")
    idx = sorted(r["index"] for r in numbered.select("index").collect())
    assert idx == list(range(3002))
    last = numbered.orderBy(F.desc("index")).first()
    assert last.pull_id == 3


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_recording_shuffles_whole_rows_once_unless_copies_pile_up(spark, monkeypatch):
    df = _rows(spark, 50)
    history = spark.createDataFrame([], "symbol string, download_date date, contract_name string, volume long")
    once = volume.increments_against_history(df, history)
    assert "hashpartitioning(pull_id" not in _plan(once)
    monkeypatch.setattr(volume, "CONTRACT_DAY_ROWS", 10)
    twice = volume.increments_against_history(df, history)
    assert "hashpartitioning(pull_id" in _plan(twice)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.select(*once.columns).collect()))
    assert once.agg(F.sum("volume")).first()[0] == 15


def test_only_rows_with_repeated_keys_are_shuffled_to_drop_repeats(spark):
    # Made-up keys, some of them null or repeated.
    rows = [(1, 0, "a"), (1, 0, "a"), (1, None, "b"), (1, None, "b"), (None, 2, "c"), (2, 0, "d")]
    df = spark.createDataFrame(rows, "pull_id long, row_pos int, text string")
    want = sorted(map(str, set(rows)))
    for limit in (10, 1):  # the lower limit is exceeded, so all rows are shuffled
        found = drop_repeats(df, ["pull_id", "row_pos"], limit)
        assert ("LeftAnti" in _plan(found)) == (limit == 10)
        assert sorted(str(tuple(r)) for r in found.collect()) == want


def test_restating_deals_rows_out_once_for_both_windows(spark):
    found = volume.restate_history(_rows(spark, 5).withColumnRenamed("cum_volume", "volume"))
    assert _plan(found).count("hashpartitioning(symbol") == 1
    assert {r.pull_id: (r.volume, r.reason) for r in found.collect()} == {1: (10, None), 2: (15, None), 3: (0, "raw_pull")}
