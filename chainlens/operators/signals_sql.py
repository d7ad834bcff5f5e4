"""Independent SQL statements (DuckDB dialect) for :mod:`chainlens.operators.signals`."""

from chainlens.operators.volume_sql import RECORD_VOLUME_INCREMENTS_SQL

UNUSUAL_VOLUME_SQL = f"""
WITH rows AS (
  SELECT symbol, download_date, download_ts, volume FROM quote_history
  UNION ALL SELECT symbol, download_date, download_ts, volume FROM ({RECORD_VOLUME_INCREMENTS_SQL})),
starts AS (SELECT TIME '09:45:00' + INTERVAL (15 * i) MINUTE AS s FROM range(26) t(i)),
buckets AS (
  SELECT symbol, download_date, strftime(DATE '2000-01-01' + s, '%H:%M:%S') AS bucket,
         CAST(coalesce(sum(volume), 0) AS BIGINT) AS volume
  FROM rows JOIN starts ON CAST(download_ts AS TIME) > s AND CAST(download_ts AS TIME) <= s + INTERVAL 15 MINUTE
  GROUP BY ALL),
compared AS (
  SELECT *, CAST(count(*) OVER w AS INTEGER) AS days, avg(volume) OVER w AS usual FROM buckets
  WINDOW w AS (PARTITION BY symbol, bucket ORDER BY download_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT *, CASE WHEN usual <> 0 THEN volume / usual END AS ratio FROM compared
"""

PUT_SHARE_NEXT_MOVE_SQL = r"""
WITH q AS (
  SELECT *, TRY_CAST(regexp_replace(underlying_price, '[,\s]', '', 'g') AS DOUBLE) AS price,
         regexp_extract(contract_name, '([CP])[0-9]{8}$', 1) AS side
  FROM option_quotes),
volumes AS (
  SELECT symbol, download_date, side, max(cum_volume) AS v FROM q WHERE side <> ''
  GROUP BY symbol, download_date, side, contract_name),
shares AS (
  SELECT symbol, download_date, coalesce(sum(v) FILTER (side = 'P'), 0) / nullif(sum(v), 0) AS put_share
  FROM volumes GROUP BY ALL),
closes AS (
  SELECT symbol, download_date, price FROM q WHERE price > 0
  QUALIFY row_number() OVER (PARTITION BY symbol, download_date ORDER BY download_ts DESC, pull_id DESC, row_pos) = 1),
days AS (
  SELECT d.symbol, put_share,
         lead(price) OVER (PARTITION BY d.symbol ORDER BY d.download_date) / price - 1 AS move
  FROM (SELECT DISTINCT symbol, download_date FROM option_quotes) d
  LEFT JOIN shares USING (symbol, download_date) LEFT JOIN closes USING (symbol, download_date)),
counted AS (SELECT * FROM days WHERE put_share IS NOT NULL AND move IS NOT NULL)
SELECT s.symbol, count(c.move) AS days,
       CASE WHEN count(c.move) >= 3 AND min(put_share) < max(put_share) AND min(move) < max(move)
            THEN corr(put_share, move) END AS correlation,
       avg(move) AS mean_move
FROM (SELECT DISTINCT symbol FROM option_quotes) s LEFT JOIN counted c USING (symbol) GROUP BY s.symbol
"""
