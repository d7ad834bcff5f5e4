"""History repair, closing chains, stalls and signals on small rows made up for the tests."""

import datetime as dt

from chainlens.operators import rankings, signals, volume
from chainlens.schemas import OPTION_QUOTES
from chainlens.streaming.jobs import stream_activity_heatmap, stream_collection_stalls, stream_in_universe

MONDAY = dt.datetime(2025, 3, 3)


def _rows(spark, schema, rows):
    """Rows given as dicts, with the columns they leave out null."""
    names = schema.fieldNames()
    whole = [{"symbol": "AB", "contract_name": "AB250321C00010000", "row_pos": 0, **r} for r in rows]
    for r in whole:
        r["download_date"] = r["download_ts"].date()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in whole], schema)


def _at(hour, minute=0, second=0, day=0):
    return MONDAY + dt.timedelta(days=day, hours=hour, minutes=minute, seconds=second)


def test_a_late_pull_splits_a_stall_after_a_restart(spark, tmp_path):
    source, work = str(tmp_path / "in"), str(tmp_path / "work")
    table = f"{source}/option_quotes.parquet"

    def add(*times):
        rows = [{"pull_id": n, "download_ts": t} for n, t in enumerate(times)]
        _rows(spark, OPTION_QUOTES, rows).coalesce(1).write.mode("append").parquet(table)
        found = stream_collection_stalls(spark, source, work).orderBy("stall_start").collect()
        return [(r.stall_start, r.stall_end, r.stall_s, r.open_ended) for r in found]

    end = _at(16, 15)
    # Exactly 15 minutes after the session's start is no stall; Saturday is no session.
    assert add(_at(10, 0, 30), _at(10, day=5)) == [(_at(10, 0, 30), end, 22470.0, True)]
    assert add(_at(13)) == [(_at(10, 0, 30), _at(13), 10770.0, False), (_at(13), end, 11700.0, True)]


def test_named_streams_resume_in_their_work_folder(spark, sf001, tmp_path):
    for stream in (stream_activity_heatmap, stream_in_universe):
        work = str(tmp_path / stream.__name__)
        first = sorted(map(str, stream(spark, sf001, work).collect()))
        assert first and sorted(map(str, stream(spark, sf001, work).collect())) == first


def test_put_share_needs_three_days_that_vary(spark):
    call, put = "AB250321C00010000", "AB250321P00010000"
    rows = []
    for day, (calls, puts, price) in enumerate([(3, 1, "1,00"), (1, 1, "110"), (1, 3, "132"), (1, 1, "171.6"), (1, 0, "-")]):
        for pos, (name, n) in enumerate([(call, calls), (put, puts)]):
            rows.append({"pull_id": day, "row_pos": pos, "contract_name": name, "download_ts": _at(12, day=day),
                         "cum_volume": n, "underlying_price": price})
    found = signals.put_share_next_move(_rows(spark, OPTION_QUOTES, rows)).first()
    assert (found.days, round(found.correlation, 9), round(found.mean_move, 9)) == (3, 1.0, 0.2)
    short = signals.put_share_next_move(_rows(spark, OPTION_QUOTES, rows[:4])).first()
    assert (short.days, short.correlation) == (1, None)


def test_gap_quantiles_of_a_symbol(spark):
    times = [_at(10), _at(10, 1), _at(10, 3), _at(10, 13)]
    rows = [{"pull_id": n, "download_ts": t} for n, t in enumerate(times)]
    found = rankings.approx_pull_gap_quantiles(_rows(spark, OPTION_QUOTES, rows + rows)).first()
    assert tuple(found) == ("AB", 3, 120.0, 600.0, 600.0)
