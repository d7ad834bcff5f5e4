"""Alerts for symbols that the running collector no longer pulls, raised without a new row of theirs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from chainlens.functions.time import SESSION_END_S, US_PER_DAY, US_PER_SECOND, epoch_us, in_session
from chainlens.session import ensure_importable
from chainlens.streaming.common import EVENT_TIME, with_event_time

ALERTS = "symbol string, last_pull timestamp_ntz, alert_at timestamp_ntz"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Spark keeps timers only in this store.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class StallWatch(StatefulProcessor):
    """Keeps a symbol's latest pull and a timer that runs out when the next one is overdue."""

    def __init__(self, limit_us: int):
        self._limit = limit_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._latest = handle.getValueState("latest", "at long, alerted boolean")

    def _overdue(self, at: int, until: int | None = None) -> bool:
        """Whether a pull is missing after ``at``, given the next one or none until the session's end."""
        end = at - at % US_PER_DAY + SESSION_END_S * US_PER_SECOND
        return min(until or end, end) - at > self._limit

    def _alert(self, symbol: str, at: int) -> Row:
        return Row(symbol=symbol, last_us=at, alert_us=at + self._limit)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        at, alerted = self._latest.get() if self._latest.exists() else (None, False)
        for pulled in sorted({r["pulled_us"] for r in rows}):
            if at is not None and pulled <= at:
                continue  # an earlier pull that came late
            if at is not None and not alerted and self._overdue(at, pulled):
                yield self._alert(key[0], at)
            at, alerted = pulled, False
        self._latest.update((at, alerted))
        for timer in self._handle.listTimers():
            self._handle.deleteTimer(timer)
        if not alerted and self._overdue(at):
            self._handle.registerTimer((at + self._limit) // 1000 + 1)

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        at, alerted = self._latest.get()
        if not alerted:
            yield self._alert(key[0], at)
            self._latest.update((at, True))

    def close(self) -> None:
        pass


def distinct_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drops repeated rows within each batch."""
    for batch in batches:
        yield from pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([]).to_batches()


def use_timers(spark: SparkSession) -> None:
    """Has the session's streams keep their state in the store that timers need."""
    spark.conf.set(STATE_STORE, ROCKSDB)


def stall_alerts(quotes: DataFrame, limit_s: int = 900, delay: str = "10 minutes") -> DataFrame:
    """One alert for every pull in the session that no other follows within ``limit_s``.

    Time is that of the pulls: other symbols' pulls move it on, so a silent symbol is reported once
    they are ``delay`` past its limit. The timers are part of the checkpoint and outlive a
    restart. A symbol that was never pulled on a day has none; :func:`~chainlens.streaming.stalls.current_stalls`
    finds that when it is read. Needs :func:`use_timers`.
    """
    ensure_importable(quotes.sparkSession)
    # A pull has a row for each of its contracts, all with one time: few of them need to reach the state.
    pulls = quotes.where(in_session("download_ts")).select("symbol", "download_ts").mapInArrow(
        distinct_in_batches, "symbol string, download_ts timestamp_ntz"
    )
    rows = with_event_time(pulls).withWatermark(EVENT_TIME, delay)
    found = rows.select("symbol", EVENT_TIME, epoch_us("download_ts").alias("pulled_us")).groupBy("symbol").transformWithState(
        StallWatch(limit_s * US_PER_SECOND), "symbol string, last_us long, alert_us long", "Append", "EventTime"
    )
    clock = lambda us: (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=(F.col(us) / US_PER_SECOND).cast("decimal(18,6)")))
    return found.select("symbol", clock("last_us").alias("last_pull"), clock("alert_us").alias("alert_at"))
