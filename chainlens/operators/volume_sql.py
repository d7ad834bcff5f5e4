"""Independent SQL statements (DuckDB dialect) for the volume conversions of :mod:`chainlens.operators.volume`."""

_EARLIER_MAX = """max(cum_volume) OVER (PARTITION BY symbol, download_date, contract_name
                   ORDER BY download_ts, pull_id, row_pos
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

_STORED = """SELECT symbol, download_date, contract_name, CAST(sum(volume) AS BIGINT) AS s
             FROM quote_history WHERE volume IS NOT NULL GROUP BY ALL"""

INCREMENTAL_VOLUME_SQL = f"""
SELECT pull_id, row_pos, symbol, contract_name, download_ts, download_date, cum_volume,
       CAST(CASE WHEN cum_volume IS NULL THEN 0
            ELSE greatest(0, cum_volume - greatest(0, coalesce({_EARLIER_MAX}, 0))) END AS BIGINT) AS volume
FROM option_quotes
"""

RECORD_VOLUME_INCREMENTS_SQL = f"""
SELECT q.pull_id, q.row_pos, q.symbol, q.contract_name, q.download_ts, q.download_date,
       CAST(CASE WHEN q.cum_volume IS NULL THEN 0
            ELSE greatest(0, q.cum_volume - greatest(coalesce(h.s, 0), coalesce(q.m, 0))) END AS BIGINT) AS volume
FROM (SELECT *, {_EARLIER_MAX} AS m FROM option_quotes) q
LEFT JOIN ({_STORED}) h USING (symbol, download_date, contract_name)
"""

RECORDED_VOLUME_SQL = """
SELECT symbol, download_date, contract_name, CAST(sum(volume) AS BIGINT) AS recorded, count(*) AS n_rows
FROM quote_history WHERE volume IS NOT NULL GROUP BY ALL
"""

APPLY_SNAPSHOT_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM option_quotes),
e AS (SELECT *, max(cum_volume) OVER (PARTITION BY pull_id, contract_name ORDER BY row_pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e FROM q)
SELECT e.pull_id, e.row_pos, e.symbol, e.contract_name, e.download_date,
       coalesce(h.s, 0) AS baseline,
       CAST(CASE WHEN e.cum_volume IS NULL THEN 0
            ELSE greatest(0, e.cum_volume - greatest(coalesce(h.s, 0), coalesce(e.e, 0))) END AS BIGINT) AS volume
FROM e LEFT JOIN ({_STORED}) h USING (symbol, download_date, contract_name)
"""

CONTRACT_DAY_VOLUME_SQL = """
SELECT symbol, download_date, contract_name, max(cum_volume) AS day_volume,
       count(DISTINCT pull_id) AS pulls,
       count(DISTINCT CASE WHEN cum_volume IS NULL THEN pull_id END) AS null_pulls,
       min(download_ts) AS first_ts, max(download_ts) AS last_ts
FROM option_quotes GROUP BY ALL
"""

HISTORY_OVERCOUNT_CHECK_SQL = f"""
SELECT h.symbol, h.download_date, h.contract_name, h.s AS stored, q.mx AS snapshot_max,
       CAST(greatest(h.s - q.mx, 0) AS BIGINT) AS overcount, h.s - q.mx > 0 AS flagged
FROM ({_STORED}) h
JOIN (SELECT symbol, download_date, contract_name, max(cum_volume) AS mx FROM option_quotes
      WHERE cum_volume IS NOT NULL GROUP BY ALL) q USING (symbol, download_date, contract_name)
"""

COMBINED_HISTORY_SQL = """
SELECT * FROM (SELECT * FROM quote_history) UNION ALL BY NAME (SELECT * FROM option_quotes)
"""

MERGE_INCREMENTS_INTO_HISTORY_SQL = f"""
WITH q AS (SELECT DISTINCT * FROM option_quotes),
stored AS (SELECT symbol, download_date, contract_name, CAST(sum(volume) AS BIGINT) AS s
           FROM (SELECT DISTINCT * FROM quote_history h
                 WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.pull_id = h.pull_id AND q.row_pos = h.row_pos))
           WHERE volume IS NOT NULL GROUP BY ALL),
new_rows AS (
  SELECT q.pull_id, q.row_pos, q.symbol, q.contract_name, q.download_ts, q.download_date,
         CAST(CASE WHEN q.cum_volume IS NULL THEN 0
              ELSE greatest(0, q.cum_volume - greatest(coalesce(h.s, 0), coalesce(q.m, 0))) END AS BIGINT) AS volume
  FROM (SELECT *, {_EARLIER_MAX} AS m FROM q) q
  LEFT JOIN stored h USING (symbol, download_date, contract_name)),
old_rows AS (SELECT DISTINCT pull_id, row_pos, symbol, contract_name, download_ts, download_date, volume
             FROM quote_history)
SELECT * FROM old_rows o WHERE NOT EXISTS (
  SELECT 1 FROM new_rows n WHERE n.pull_id = o.pull_id AND n.row_pos = o.row_pos)
UNION ALL SELECT * FROM new_rows
"""

RESTATE_HISTORY_SQL = """
WITH RECURSIVE kept AS (
  SELECT DISTINCT pull_id, row_pos, symbol, contract_name, download_ts, download_date, volume AS stored FROM quote_history),
rows AS (
  SELECT *, bool_or(stored IS NULL) OVER (PARTITION BY pull_id) AS raw,
         max(stored) OVER same AS e, count(*) OVER same > 0 AS again,
         row_number() OVER (PARTITION BY symbol, download_date, contract_name ORDER BY download_ts, pull_id, row_pos) AS n
  FROM kept
  WINDOW same AS (PARTITION BY pull_id, symbol, contract_name ORDER BY row_pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
walk AS (
  SELECT *, greatest(0, coalesce(stored, 0)) AS volume, greatest(0, coalesce(stored, 0)) AS t FROM rows WHERE n = 1
  UNION ALL
  SELECT r.*, greatest(0, coalesce(r.stored, 0) - CASE WHEN r.raw THEN w.t ELSE coalesce(r.e, 0) END) AS v, w.t + v
  FROM walk w JOIN rows r ON r.symbol = w.symbol AND r.download_date = w.download_date
   AND r.contract_name = w.contract_name AND r.n = w.n + 1)
SELECT pull_id, row_pos, symbol, contract_name, download_ts, download_date, stored AS stored_volume, volume,
       CASE WHEN raw THEN 'raw_pull' WHEN again THEN 'listed_twice' END AS reason
FROM walk
"""
