"""Independent SQL statements (DuckDB dialect) for the symbol-list operators of :mod:`chainlens.operators.universe`."""

_TOD = "(epoch_us(download_ts) - epoch_us(date_trunc('day', download_ts)))"
_BUCKET = f"""CASE WHEN {_TOD} > 35100000000 AND {_TOD} <= 58500000000
               THEN ({_TOD} - 35100000000 - 1) // 900000000 END"""

LATEST_UNIVERSE_SQL = """
SELECT symbol, as_of, first_ord, row_number() OVER (ORDER BY first_ord, symbol) - 1 AS position
FROM (SELECT symbol, as_of, min(ord) AS first_ord FROM symbol_history
      WHERE as_of = (SELECT max(as_of) FROM symbol_history) GROUP BY ALL)
"""

_SHARDS = f"""
SELECT symbol, position,
       CAST(CASE WHEN position = 0 THEN 0
            ELSE (position * ((n + 14) // 15) - 1) // (n - 1) END AS INTEGER) AS shard
FROM (SELECT *, count(*) OVER () AS n FROM ({LATEST_UNIVERSE_SQL}))
"""

ASSIGN_SHARDS_SQL = _SHARDS

SELECT_SHARD_SQL = f"SELECT symbol, position FROM ({_SHARDS}) WHERE shard = 0"

RESTRICT_TO_SYMBOLS_SQL = """
SELECT pull_id, row_pos, symbol, contract_name, download_ts, volume FROM quote_history
WHERE symbol IN (SELECT symbol FROM symbol_history WHERE as_of = (SELECT max(as_of) FROM symbol_history))
"""

ATTACH_SHARDS_SQL = f"""
SELECT e.symbol, e.download_date, e.volume, s.shard
FROM (SELECT symbol, download_date, CAST(sum(volume) AS BIGINT) AS volume FROM quote_history GROUP BY ALL) e
LEFT JOIN ({_SHARDS}) s USING (symbol)
"""

SHARD_OUTAGES_SQL = f"""
WITH s AS ({_SHARDS}),
pulled AS (SELECT DISTINCT h.download_date, s.shard, {_BUCKET} AS b
           FROM quote_history h JOIN s USING (symbol) WHERE {_BUCKET} IS NOT NULL),
grid AS (SELECT d.download_date, sh.shard, g.range AS b
         FROM (SELECT DISTINCT download_date FROM quote_history) d,
              (SELECT DISTINCT shard FROM s) sh, range(26) g)
SELECT download_date, shard,
       printf('%02d:%02d:00', (35100 + b * 900) // 3600, ((35100 + b * 900) % 3600) // 60) AS bucket
FROM grid WHERE NOT EXISTS (SELECT 1 FROM pulled p WHERE p.download_date = grid.download_date
                            AND p.shard = grid.shard AND p.b = grid.b)
"""

UNIVERSE_FRESHNESS_SQL = """
SELECT max(as_of) AS last_as_of, coalesce(max(as_of) = DATE '2025-03-03', false) AS is_fresh
FROM symbol_history
"""

UNIVERSE_CHANGES_SQL = """
WITH m AS (SELECT DISTINCT as_of, symbol FROM symbol_history),
d AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS prev FROM (SELECT DISTINCT as_of FROM m))
SELECT d.as_of, m.symbol, 'added' AS change FROM d JOIN m ON m.as_of = d.as_of
WHERE d.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m p WHERE p.as_of = d.prev AND p.symbol = m.symbol)
UNION ALL
SELECT d.as_of, m.symbol, 'removed' FROM d JOIN m ON m.as_of = d.prev
WHERE NOT EXISTS (SELECT 1 FROM m c WHERE c.as_of = d.as_of AND c.symbol = m.symbol)
"""

SELECT_QUOTES_SQL = """
SELECT pull_id, row_pos, symbol, contract_name, download_ts, volume FROM quote_history
WHERE download_date = DATE '2025-02-27' AND volume IS NOT NULL
  AND symbol IN (SELECT symbol FROM symbol_history WHERE as_of = DATE '2025-02-27')
"""
