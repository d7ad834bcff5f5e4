"""Small made-up inputs for each exact rule: bucket edges, session bounds, scores, tags, gaps."""

import datetime as dt

from pyspark.sql import functions as F

from chainlens.functions.text import parse_cell_long, parse_decimal, parse_double, parse_expiry_date
from chainlens.functions.time import bucket_index, bucket_label_of, in_session
from chainlens.operators import activity

HIST = ("pull_id long, row_pos int, symbol string, contract_name string, download_ts timestamp_ntz, "
        "download_date date, volume long")


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _history(spark, pulls):
    rows = [(i, 0, "AB", "AB250321C00010000", _ts(t), _ts(t).date(), v) for i, (t, v) in enumerate(pulls)]
    return spark.createDataFrame(rows, HIST)


def test_bucket_edges(spark):
    times = ["2025-03-07 09:45:00", "2025-03-07 10:00:00", "2025-03-07 10:00:00.000001",
             "2025-03-07 16:15:00", "2025-03-07 16:15:01"]
    df = spark.createDataFrame([(_ts(t),) for t in times], "ts timestamp_ntz")
    b = bucket_index("ts")
    got = [r[0] for r in df.select(F.when(b.isNotNull(), bucket_label_of(b))).collect()]
    assert got == [None, "09:45:00", "10:00:00", "16:00:00", None]


def test_session_bounds(spark):
    times = ["2025-03-07 09:45:30", "2025-03-07 09:45:31", "2025-03-07 16:15:00", "2025-03-08 12:00:00"]
    df = spark.createDataFrame([(_ts(t),) for t in times], "ts timestamp_ntz")
    assert [r[0] for r in df.select(in_session("ts")).collect()] == [False, True, False, False]


def test_scores_against_peak(spark):
    h = _history(spark, [("2025-03-03 10:00:00", 100), ("2025-03-03 10:15:00", 25), ("2025-03-03 10:30:00", 0)])
    got = {r.bucket: (r.volume, r.score) for r in activity.activity_scores(h).collect()}
    assert len(got) == 26
    assert got["09:45:00"] == (100, 1.0) and got["10:00:00"] == (25, 0.5) and got["10:15:00"] == (0, 0.0)
    assert got["10:30:00"] == (None, -1.0)
    idle = _history(spark, [("2025-03-03 10:00:00", 0), ("2025-03-03 10:15:00", 0)])
    assert {r.score for r in activity.activity_scores(idle).collect()} == {-1.0}


def test_tags_count_active_pulls(spark):
    vols = [0, 5, 0, 0, 2, 1]
    h = _history(spark, [(f"2025-03-03 10:0{i}:00", v) for i, v in enumerate(vols)])
    assert [r.tag for r in activity.activity_tags(h).orderBy("download_ts").collect()] == [0, 1, 1, 1, 2, 3]


def test_gaps_between_active_pulls(spark):
    h = _history(spark, [("2025-03-03 10:00:00", 3), ("2025-03-03 10:02:00", 0),
                         ("2025-03-03 10:05:00", 1), ("2025-03-03 10:20:00", 4)])
    row = activity.activity_gaps(h).first()
    assert (row.min_gap_s, row.max_gap_s) == (300.0, 900.0)
    one = _history(spark, [("2025-03-03 10:00:00", 3), ("2025-03-03 10:02:00", 0)])
    row = activity.activity_gaps(one).first()
    assert row.min_gap_s is None and row.max_gap_s is None


def test_totals_and_counts_include_idle_pulls(spark):
    h = _history(spark, [("2025-03-03 10:00:00", 5), ("2025-03-03 10:05:00", 0), ("2025-03-03 17:00:00", None)])
    assert activity.eod_volume(h).first().volume == 5
    assert activity.pull_counts(h).first().pulls == 3


def test_cell_parsing(spark):
    df = spark.createDataFrame([("1,234",), ("-",), ("",), ("+1.25%",), ("31.40%",), (" 66.56 ",), (None,)], "t string")
    got = df.select(parse_cell_long("t"), parse_double("t"), parse_decimal("t")).collect()
    assert [r[0] for r in got] == [1234, None, None, None, None, None, None]
    assert [r[1] for r in got] == [1234.0, None, None, 1.25, 31.4, 66.56, None]
    assert [None if r[2] is None else str(r[2]) for r in got] == ["1234.0000", None, None, None, None, "66.5600", None]


def test_expiry_labels(spark):
    df = spark.createDataFrame([("March 21, 2025",), ("Mar 21, 2025",), ("21 March 2025",), ("",)], "l string")
    got = [r[0] for r in df.select(parse_expiry_date("l")).collect()]
    assert got == [dt.date(2025, 3, 21), None, None, None]
