"""Alerts for symbols that are no longer pulled."""

import datetime as dt
import os

import pyarrow as pa
from pyspark.sql import functions as F

from chainlens.schemas import OPTION_QUOTES
from chainlens.streaming import alerts, jobs, streams_sql
from chainlens.streaming.common import run_available
from oracle import assert_same


def test_alerts_equal_the_stalls_of_the_whole_table(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(jobs.stream_stall_alerts(spark, base), base, streams_sql.STREAM_STALL_ALERTS_SQL)


def test_a_silent_symbol_is_reported_after_a_restart(spark, tmp_path):
    at = lambda hour, minute: dt.datetime(2025, 3, 4, hour, minute)
    alerts.use_timers(spark)

    def pull(name, rows):
        """Made-up pulls as one file, read by a stream that starts, takes them and stops."""
        known = spark.createDataFrame(rows, "symbol string, download_ts timestamp_ntz")
        columns = [F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in OPTION_QUOTES]
        known.select(*columns).coalesce(1).write.parquet(f"{tmp_path}/in/{name}")
        stream = alerts.stall_alerts(spark.readStream.schema(OPTION_QUOTES).parquet(f"{tmp_path}/in/*"))
        run_available(stream.writeStream.format("parquet").option("path", f"{tmp_path}/out"), f"{tmp_path}/ckpt")
        return sorted(map(tuple, spark.read.parquet(f"{tmp_path}/out").collect())) if os.path.exists(f"{tmp_path}/out") else []

    assert pull("a", [("A", at(10, 0)), ("B", at(10, 0))]) == []
    silent = ("A", at(10, 0), at(10, 15))
    assert pull("b", [("B", at(10, 10)), ("B", at(10, 20)), ("B", at(10, 30))]) == [silent]  # no row of A
    # A comes back and is not reported twice; nothing is due after the session's end.
    assert pull("c", [("A", at(10, 40)), ("B", at(10, 41)), ("A", at(10, 50)), ("B", at(10, 55))]) == [silent]
    end = [(s, at(h, m)) for h in range(11, 17) for m in range(0, 60, 5) for s in "AB" if (h, m) < (16, 11)]
    found = pull("d", [("A", at(10, 55)), *end])
    assert found == [silent]
    assert pull("e", [("B", dt.datetime(2025, 3, 5, 10, 0))]) == [silent]


def test_rows_of_a_pull_are_joined_before_they_reach_the_state():
    pulls = pa.RecordBatch.from_pydict({"symbol": ["A", "B", "A", "A"], "download_ts": [1, 1, 1, 2]})
    found = [tuple(r.values()) for b in alerts.distinct_in_batches(iter([pulls])) for r in b.to_pylist()]
    assert sorted(found) == [("A", 1), ("A", 2), ("B", 1)]
