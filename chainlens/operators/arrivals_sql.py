"""Independent SQL statements (DuckDB dialect) of what :mod:`chainlens.operators.arrivals` returns."""

# At each arrival, the largest value so far of every contract, added up anew.
VOLUME_AS_KNOWN_SQL = """
WITH known AS (
  SELECT DISTINCT symbol, download_date, contract_name, arrived_ts, greatest(0, coalesce(cum_volume, 0)) AS v
  FROM option_quotes JOIN pull_arrivals USING (pull_id)),
moments AS (SELECT DISTINCT symbol, download_date, arrived_ts AS t FROM known),
contracts AS (
  SELECT m.symbol, m.download_date, m.t, k.contract_name, max(k.v) AS v
  FROM moments m JOIN known k ON k.symbol = m.symbol AND k.download_date = m.download_date AND k.arrived_ts <= m.t
  GROUP BY ALL),
totals AS (SELECT symbol, download_date, t, CAST(sum(v) AS BIGINT) AS volume FROM contracts GROUP BY ALL),
steps AS (SELECT *, lag(volume) OVER (PARTITION BY symbol, download_date ORDER BY t) AS before FROM totals)
SELECT symbol, download_date, t AS known_from,
       lead(t) OVER (PARTITION BY symbol, download_date ORDER BY t) AS known_until, volume
FROM steps WHERE before IS DISTINCT FROM volume
"""

# The exact quantiles, which the summaries come near to.
ARRIVAL_DELAYS_SQL = """
WITH delays AS (
  SELECT CAST(download_ts AS DATE) AS download_date, epoch_us(arrived_ts) / 1e6 - epoch_us(download_ts) / 1e6 AS d FROM pull_arrivals),
days AS (SELECT DISTINCT download_date AS day FROM delays)
SELECT day AS download_date, count(*) FILTER (WHERE download_date = day) AS pulls,
       quantile_disc(d, 0.99) FILTER (WHERE download_date = day) AS p99_s,
       count(*) AS total_pulls, quantile_disc(d, 0.99) AS total_p99_s
FROM days JOIN delays ON download_date <= day GROUP BY day
"""
