"""Independent SQL statements (DuckDB dialect) of the final results of the streaming queries.

A stream's final result, once every row has arrived, equals a batch query over the
whole table; these statements give that batch result.
"""

from chainlens.operators.activity_sql import ACTIVITY_SCORES_SQL, VOLUME_BY_BUCKET_SQL
from chainlens.operators.fetch_sql import PULL_OUTCOMES_SQL
from chainlens.operators.quality_sql import COLLECTION_STALLS_SQL
from chainlens.operators.volume_sql import INCREMENTAL_VOLUME_SQL

STREAM_INCREMENTAL_VOLUME_SQL = f"""
SELECT pull_id, row_pos, symbol, contract_name, download_date, volume FROM ({INCREMENTAL_VOLUME_SQL})
"""

STREAM_VOLUME_BY_BUCKET_SQL = f"""
SELECT symbol, download_date, bucket, volume FROM ({VOLUME_BY_BUCKET_SQL})
"""

STREAM_ACTIVITY_HEATMAP_SQL = ACTIVITY_SCORES_SQL

STREAM_PULL_OUTCOMES_SQL = PULL_OUTCOMES_SQL

STREAM_DEDUPE_SNAPSHOTS_SQL = """
SELECT DISTINCT pull_id, row_pos, symbol, contract_name, download_ts, cum_volume FROM option_quotes
"""

STREAM_IN_UNIVERSE_SQL = """
WITH m AS (SELECT d.download_date, max(s.as_of) AS as_of
           FROM (SELECT DISTINCT download_date FROM option_quotes) d
           JOIN (SELECT DISTINCT as_of FROM symbol_history) s ON s.as_of <= d.download_date
           GROUP BY d.download_date)
SELECT q.pull_id, q.row_pos, q.symbol, q.contract_name, q.download_ts, q.cum_volume
FROM option_quotes q JOIN m USING (download_date)
WHERE EXISTS (SELECT 1 FROM symbol_history h WHERE h.as_of = m.as_of AND h.symbol = q.symbol)
"""

# Stalls that begin with a pull, not with the session; an alert is due 15 minutes after it. A
# symbol's latest pull is only reported once pulls of others are 10 minutes further.
STREAM_STALL_ALERTS_SQL = f"""
WITH stalls AS ({COLLECTION_STALLS_SQL}),
pulls AS (
  SELECT symbol, download_ts AS t FROM option_quotes
  WHERE isodow(download_ts) <= 5 AND CAST(download_ts AS TIME) > TIME '09:45:30' AND CAST(download_ts AS TIME) < TIME '16:15:00'),
latest AS (SELECT symbol, max(t) AS latest, max(max(t)) OVER () AS newest FROM pulls GROUP BY symbol)
SELECT symbol, stall_start AS last_pull, stall_start + INTERVAL 15 MINUTE AS alert_at
FROM stalls JOIN latest USING (symbol)
WHERE CAST(stall_start AS TIME) > TIME '09:45:30' AND (stall_start < latest OR stall_start + INTERVAL 25 MINUTE < newest)
"""
