"""Independent SQL statements (DuckDB dialect) of what :mod:`chainlens.operators.planning` returns."""

_TOD = "(epoch_us(download_ts) - epoch_us(date_trunc('day', download_ts)))"

# Each frequency replayed on its own, against the collection with all pulls.
PULL_FREQUENCY_TRADEOFF_SQL = f"""
WITH times AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, download_date ORDER BY download_ts) AS n
  FROM (SELECT DISTINCT symbol, download_date, download_ts FROM option_quotes)),
kept AS (SELECT k.range AS k, t.* FROM times t JOIN range(1, 5) k ON t.n % k.range = 0),
vals AS (
  SELECT k, symbol, download_date, contract_name, download_ts, coalesce(max(cum_volume), 0) AS c
  FROM kept JOIN option_quotes USING (symbol, download_date, download_ts) GROUP BY ALL),
added AS (
  SELECT *, greatest(0, c - coalesce(max(c) OVER (PARTITION BY k, symbol, download_date, contract_name ORDER BY download_ts
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) AS v FROM vals),
buckets AS (
  SELECT k, symbol, download_date, ({_TOD} - 35100000000 - 1) // 900000000 AS b, sum(v) AS v
  FROM added WHERE {_TOD} > 35100000000 AND {_TOD} <= 58500000000 GROUP BY ALL),
compared AS (
  SELECT g.range AS k, a.symbol, a.v, greatest(0, a.v - coalesce(w.v, 0)) AS lost
  FROM (FROM buckets WHERE k = 1) a CROSS JOIN range(2, 5) g
  LEFT JOIN buckets w ON w.k = g.range AND w.symbol = a.symbol AND w.download_date = a.download_date AND w.b = a.b),
volumes AS (SELECT symbol, k, CAST(sum(v) AS BIGINT) AS volume, CAST(sum(lost) AS BIGINT) AS lost FROM compared GROUP BY ALL)
SELECT t.symbol, CAST(g.range AS INT) AS keep_every, count(*) AS pulls, count(*) FILTER (WHERE n % g.range = 0) AS kept_pulls,
       coalesce(any_value(volume), 0) AS volume, coalesce(any_value(lost), 0) AS misplaced_volume,
       any_value(lost) / nullif(any_value(volume), 0) AS misplaced_share
FROM times t CROSS JOIN range(2, 5) g LEFT JOIN volumes v ON v.symbol = t.symbol AND v.k = g.range
GROUP BY t.symbol, g.range
"""
