"""Independent SQL statements (DuckDB dialect) for :mod:`chainlens.operators.chains`."""

_LABEL_DATE = "CAST(try_strptime(expiration_label, '%B %d, %Y') AS DATE)"
_PRICE = "TRY_CAST(replace(underlying_price, ',', '') AS DECIMAL(18,4))"
_VOLATILITY = "TRY_CAST(replace(implied_volatility, '%', '') AS DOUBLE)"

END_OF_DAY_CHAIN_SQL = f"""
SELECT symbol, download_date, contract_name,
       CASE WHEN regexp_matches(contract_name, 'C[0-9]{{8}}$') THEN 'Call'
            WHEN regexp_matches(contract_name, 'P[0-9]{{8}}$') THEN 'Put' END AS side,
       {_LABEL_DATE} AS expiration_date, strike, download_ts AS quoted_ts, last_price, bid, ask,
       day_volume, open_interest, {_VOLATILITY} AS implied_volatility, {_PRICE} AS underlying_price
FROM (SELECT *, max(cum_volume) OVER (PARTITION BY symbol, download_date, contract_name) AS day_volume
      FROM option_quotes)
QUALIFY row_number() OVER (PARTITION BY symbol, download_date, contract_name
                           ORDER BY download_ts DESC, pull_id DESC, row_pos) = 1
"""

VOLATILITY_TERM_STRUCTURE_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM option_quotes),
prices AS (SELECT pull_id, arg_min({_PRICE}, row_pos) AS price FROM q WHERE {_PRICE} IS NOT NULL GROUP BY 1),
latest AS (
  SELECT symbol, download_date, expiration_label, pull_id, price FROM q JOIN prices USING (pull_id)
  QUALIFY row_number() OVER (PARTITION BY symbol, download_date, expiration_label
                             ORDER BY download_ts DESC, pull_id DESC, row_pos) = 1),
listed AS (
  SELECT l.*, q.strike, {_VOLATILITY.replace('implied', 'q.implied')} AS v FROM latest l
  JOIN q ON q.pull_id = l.pull_id AND q.expiration_label = l.expiration_label
  WHERE v IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.pull_id, l.expiration_label, q.contract_name ORDER BY q.row_pos) = 1),
atm AS (
  SELECT symbol, download_date, expiration_label, strike, avg(v) AS v FROM listed GROUP BY 1, 2, 3, 4
  QUALIFY row_number() OVER (PARTITION BY symbol, download_date, expiration_label
                             ORDER BY abs(CAST(strike AS DECIMAL(18,4)) - any_value(price)), strike) = 1)
SELECT k.symbol, k.download_date, k.expiration_label,
       CAST({_LABEL_DATE.replace('expiration_label', 'k.expiration_label')} - k.download_date AS INTEGER) AS days_to_expiry,
       latest.price AS underlying_price, atm.strike AS atm_strike, atm.v AS atm_volatility
FROM (SELECT DISTINCT symbol, download_date, expiration_label FROM option_quotes) k
LEFT JOIN latest USING (symbol, download_date, expiration_label)
LEFT JOIN atm USING (symbol, download_date, expiration_label)
"""

OPENED_POSITIONS_SQL = """
WITH latest AS (
  SELECT symbol, download_date, contract_name, open_interest FROM option_quotes WHERE open_interest IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, download_date, contract_name ORDER BY download_ts DESC, pull_id DESC, row_pos) = 1),
days AS (SELECT symbol, download_date, contract_name, max(cum_volume) AS volume FROM option_quotes GROUP BY ALL),
both_values AS (SELECT * FROM days LEFT JOIN latest USING (symbol, download_date, contract_name)),
following AS (
  SELECT symbol, contract_name, a.download_date, min(b.download_date) AS next_date
  FROM days a JOIN days b USING (symbol, contract_name) WHERE b.download_date > a.download_date GROUP BY ALL)
SELECT d.symbol, d.download_date, d.contract_name, d.volume, d.open_interest, f.next_date,
       n.open_interest - d.open_interest AS interest_change,
       CASE WHEN d.volume > 0 THEN (n.open_interest - d.open_interest) / d.volume END AS opened_share
FROM both_values d LEFT JOIN following f USING (symbol, contract_name, download_date)
LEFT JOIN both_values n ON n.symbol = d.symbol AND n.contract_name = d.contract_name AND n.download_date = f.next_date
"""
