"""Independent SQL statements (DuckDB dialect) for the data-quality views of :mod:`chainlens.operators.quality`."""

_TOD = "(epoch_us(download_ts) - epoch_us(date_trunc('day', download_ts)))"
_IN_SESSION = f"({_TOD} > 35130000000 AND {_TOD} < 58500000000 AND isodow(download_ts) <= 5)"
_NUM = "TRY_CAST(trim(replace(underlying_price, ',', '')) AS DECIMAL(18,4))"

IN_SESSION_SQL = f"""
SELECT DISTINCT pull_id, symbol, download_ts FROM option_quotes WHERE {_IN_SESSION}
"""

LATE_PULLS_SQL = f"""
SELECT DISTINCT pull_id, symbol, download_ts,
       CASE WHEN isodow(download_ts) >= 6 THEN 'weekend'
            WHEN {_TOD} <= 35130000000 THEN 'before_open' ELSE 'after_close' END AS reason
FROM option_quotes WHERE NOT {_IN_SESSION}
"""

VOLUME_DIPS_SQL = """
WITH q AS (SELECT DISTINCT * FROM option_quotes),
d AS (SELECT *, coalesce(cum_volume < max(cum_volume) OVER (
          PARTITION BY download_date, contract_name ORDER BY download_ts, pull_id, row_pos
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS dip FROM q)
SELECT symbol, download_date, count(*) AS n_rows,
       count(*) FILTER (WHERE cum_volume IS NULL) AS null_rows,
       count(*) FILTER (WHERE dip) AS dip_rows,
       count(DISTINCT CASE WHEN dip THEN contract_name END) AS contracts_with_dips
FROM d GROUP BY ALL
"""

QUARANTINE_BAD_QUOTES_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM option_quotes),
r AS (SELECT pull_id, row_pos,
  CASE WHEN NOT (coalesce(starts_with(contract_name, symbol)
                   AND regexp_full_match(contract_name[length(symbol) + 1:], '[0-9]{{6}}[CP][0-9]{{8}}'), false)
              OR coalesce(starts_with(contract_name, resolved_symbol)
                   AND regexp_full_match(contract_name[length(resolved_symbol) + 1:], '[0-9]{{6}}[CP][0-9]{{8}}'), false))
         THEN 'bad_contract_name'
       WHEN underlying_price IS NOT NULL AND length(underlying_price) > 0 AND {_NUM} IS NULL THEN 'bad_price'
       WHEN cum_volume < 0 THEN 'negative_volume'
       WHEN min(row_pos) OVER (PARTITION BY pull_id, contract_name) < row_pos THEN 'duplicate_contract'
  END AS reason FROM q)
SELECT * FROM r WHERE reason IS NOT NULL
"""

DEDUPE_SNAPSHOTS_SQL = """
SELECT pull_id, contract_name, row_pos, symbol, download_ts, cum_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY pull_id, contract_name ORDER BY row_pos) AS rn
  FROM (SELECT DISTINCT * FROM option_quotes)) WHERE rn = 1
"""

_GAPS = """
t AS (SELECT DISTINCT symbol, download_date, download_ts FROM option_quotes),
g AS (SELECT *, (epoch_us(download_ts) - epoch_us(lag(download_ts) OVER (
          PARTITION BY symbol, download_date ORDER BY download_ts))) / 1e6 AS gap FROM t)
"""

PULL_CADENCE_SQL = f"""
WITH {_GAPS}
SELECT symbol, download_date, count(*) AS pulls, min(gap) AS min_gap_s, max(gap) AS max_gap_s,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(download_ts)) - epoch_us(min(download_ts))) / 1e6
                                   / (count(*) - 1) END AS mean_gap_s
FROM g GROUP BY ALL
"""

SYMBOL_RENAMES_SQL = """
SELECT symbol, resolved_symbol, min(download_ts) AS first_ts, max(download_ts) AS last_ts,
       count(DISTINCT pull_id) AS pulls
FROM option_quotes WHERE symbol <> resolved_symbol GROUP BY ALL
"""

PARSE_QUOTE_CELLS_SQL = f"""
SELECT DISTINCT pull_id, row_pos, {_NUM} AS underlying_price,
       TRY_CAST(trim(replace(replace(pct_change, '+', ''), '%', '')) AS DOUBLE) AS pct_change,
       TRY_CAST(trim(replace(implied_volatility, '%', '')) AS DOUBLE) AS implied_volatility,
       CAST(try_strptime(expiration_label, '%B %-d, %Y') AS DATE) AS expiration_date
FROM option_quotes
"""

UNDERLYING_PRICE_SERIES_SQL = f"""
SELECT pull_id, min(symbol) AS symbol, min(download_ts) AS download_ts,
       arg_min({_NUM}, row_pos) FILTER (WHERE {_NUM} IS NOT NULL) AS price,
       count(DISTINCT row_pos) AS n_rows
FROM option_quotes GROUP BY pull_id
"""

COLLECTION_THROUGHPUT_SQL = """
SELECT download_date, CAST(hour(download_ts) AS INTEGER) AS hour,
       count(DISTINCT (pull_id, row_pos)) AS rows, count(DISTINCT pull_id) AS pulls,
       count(DISTINCT symbol) AS symbols
FROM option_quotes GROUP BY ALL
"""

COLLECTION_STALLS_SQL = """
WITH pulls AS (
  SELECT DISTINCT symbol, download_date, download_ts FROM option_quotes
  WHERE isodow(download_ts) <= 5 AND CAST(download_ts AS TIME) > TIME '09:45:30' AND CAST(download_ts AS TIME) < TIME '16:15:00'),
marks AS (
  SELECT *, false AS is_end FROM pulls
  UNION ALL SELECT DISTINCT symbol, download_date, download_date + TIME '09:45:30', false FROM pulls
  UNION ALL SELECT DISTINCT symbol, download_date, download_date + TIME '16:15:00', true FROM pulls),
stretches AS (
  SELECT symbol, download_date, lag(download_ts) OVER (PARTITION BY symbol, download_date ORDER BY download_ts) AS stall_start,
         download_ts AS stall_end, is_end AS open_ended
  FROM marks)
SELECT symbol, download_date, stall_start, stall_end,
       (epoch_us(stall_end) - epoch_us(stall_start)) / 1000000.0 AS stall_s, open_ended
FROM stretches WHERE epoch_us(stall_end) - epoch_us(stall_start) > 900000000
"""
