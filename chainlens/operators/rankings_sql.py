"""Independent SQL statements (DuckDB dialect) for the rankings of :mod:`chainlens.operators.rankings`."""

_DAY_MAX = """SELECT symbol, download_date, contract_name, max(cum_volume) AS day_volume
              FROM option_quotes GROUP BY ALL"""

TOP_CONTRACTS_BY_VOLUME_SQL = f"""
SELECT symbol, download_date, CAST(rank AS INTEGER) AS rank, contract_name, day_volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, download_date
                               ORDER BY day_volume DESC, contract_name) AS rank
  FROM ({_DAY_MAX}) WHERE day_volume IS NOT NULL) WHERE rank <= 5
"""

TOP_SYMBOLS_BY_VOLUME_SQL = f"""
SELECT download_date, CAST(rank AS INTEGER) AS rank, symbol, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY download_date ORDER BY volume DESC, symbol) AS rank
  FROM (SELECT symbol, download_date, CAST(sum(day_volume) AS BIGINT) AS volume
        FROM ({_DAY_MAX}) WHERE day_volume IS NOT NULL GROUP BY ALL)) WHERE rank <= 10
"""

EXPIRY_VOLUME_PROFILE_SQL = f"""
WITH c AS (SELECT DISTINCT symbol, download_date, contract_name, expiration_label FROM option_quotes)
SELECT c.symbol, c.download_date, c.expiration_label,
       CAST(try_strptime(c.expiration_label, '%B %-d, %Y') AS DATE) AS expiration_date,
       CAST(coalesce(sum(d.day_volume), 0) AS BIGINT) AS volume,
       count(DISTINCT c.contract_name) AS contracts
FROM c JOIN ({_DAY_MAX}) d USING (symbol, download_date, contract_name) GROUP BY ALL
"""

PUT_CALL_VOLUME_SQL = f"""
WITH d AS (SELECT *, regexp_extract(contract_name, '([CP])[0-9]{{8}}$', 1) AS side FROM ({_DAY_MAX}))
SELECT symbol, download_date,
       CAST(coalesce(sum(day_volume) FILTER (WHERE side = 'C'), 0) AS BIGINT) AS call_volume,
       CAST(coalesce(sum(day_volume) FILTER (WHERE side = 'P'), 0) AS BIGINT) AS put_volume,
       CASE WHEN coalesce(sum(day_volume) FILTER (WHERE side = 'C'), 0) <> 0
            THEN coalesce(sum(day_volume) FILTER (WHERE side = 'P'), 0)
                 / sum(day_volume) FILTER (WHERE side = 'C') END AS put_call_ratio
FROM d GROUP BY ALL
"""

# Exact counterparts of the approximate statistics, used to bound their error.
EXACT_DISTINCT_CONTRACTS_SQL = """
SELECT download_date, count(DISTINCT contract_name) AS contracts FROM option_quotes GROUP BY ALL
"""
