"""Compare a Spark result with an independent SQL statement run by DuckDB over the same tables."""

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "option_quotes", "quote_history", "chain_pages", "fetch_log", "stage_timings",
    "index_pages", "symbol_history", "expiry_lists", "pull_arrivals", "quote_pages",
]


def run_sql(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(str(_norm(x)) if _norm(x) is not None else "∅" for x in rec))
    return sorted(out)


def assert_same(spark_df, base: str, sql: str):
    got = spark_df.toPandas()
    want = run_sql(base, sql)
    for field in spark_df.schema.fields:
        if field.dataType.typeName() == "date" and field.name in want.columns:
            want[field.name] = pd.to_datetime(want[field.name]).dt.date
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a, b = _rows(got, cols), _rows(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
