"""Property tests against brute-force versions written directly from the rules."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chainlens.operators import universe, volume

DAY = dt.date(2025, 3, 3)
SCHEMA = ("pull_id long, row_pos int, symbol string, contract_name string, "
          "download_ts timestamp_ntz, download_date date, cum_volume long")


def _brute_increments(values):
    out, best = [], None
    for v in values:
        if v is None:
            out.append(0)
            continue
        base = max(best, 0) if best is not None else 0
        out.append(max(0, v - base))
        best = v if best is None else max(best, v)
    return out


cum = st.one_of(st.none(), st.integers(min_value=0, max_value=500))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(cum, min_size=1, max_size=8), min_size=1, max_size=4), st.integers(1, 5))
def test_increments_match_brute_force(spark, contracts, parts):
    rows = []
    for c, values in enumerate(contracts):
        for i, v in enumerate(values):
            ts = dt.datetime(2025, 3, 3, 10, 0, 0) + dt.timedelta(minutes=i)
            rows.append((i, c, "AB", f"AB250321C{c:08d}", ts, DAY, v))
    # Made-up rows in shuffled order over several partitions: order must not matter.
    df = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(parts)
    got = {(r.pull_id, r.row_pos): r.volume for r in volume.incremental_volume(df).collect()}
    for c, values in enumerate(contracts):
        want = _brute_increments(values)
        assert [got[(i, c)] for i in range(len(values))] == want
        assert sum(want) == max([0] + [v for v in values if v is not None])


def _brute_shard(i, n, size):
    k = math.ceil(n / size)
    return 0 if i == 0 else (i * k - 1) // (n - 1)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(1, 60), st.sampled_from([5, 11, 15]))
def test_shards_are_contiguous_and_cover_all(spark, n, size):
    rows = [(f"S{i:03d}", DAY, 10 * i) for i in range(n)]
    df = spark.createDataFrame(rows, "symbol string, as_of date, ord long")
    got = [(r.position, r.shard) for r in universe.assign_shards(df, size).orderBy("position").collect()]
    assert [p for p, _ in got] == list(range(n))
    shards = [s for _, s in got]
    assert shards == [_brute_shard(i, n, size) for i in range(n)]
    assert shards == sorted(shards) and set(shards) == set(range(max(shards) + 1))
    assert max(shards) + 1 == math.ceil(n / size)
