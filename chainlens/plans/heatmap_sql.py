"""Independent SQL statements (DuckDB dialect) for the daily activity heat map of :mod:`chainlens.plans.heatmap`."""

from chainlens.operators.activity_sql import ACTIVITY_SCORES_SQL
from chainlens.operators.universe_sql import ASSIGN_SHARDS_SQL
from chainlens.operators.volume_sql import RESTATE_HISTORY_SQL

DAILY_ACTIVITY_HEATMAP_SQL = f"""
SELECT a.symbol, a.download_date, a.bucket, a.volume, a.score, s.shard
FROM ({ACTIVITY_SCORES_SQL}) a LEFT JOIN ({ASSIGN_SHARDS_SQL}) s USING (symbol)
ORDER BY s.shard NULLS LAST, a.symbol, a.download_date, a.bucket
"""

# Both heat maps computed in full; the symbol-days in which they differ.
REPAIR_HEATMAP_SQL = f"""
WITH old AS ({ACTIVITY_SCORES_SQL}),
repaired AS ({RESTATE_HISTORY_SQL}),
new AS ({ACTIVITY_SCORES_SQL.replace("quote_history", "repaired")}),
both_maps AS (
  SELECT symbol, download_date, bucket, old.volume AS old_volume, old.score AS old_score, new.volume, new.score
  FROM old JOIN new USING (symbol, download_date, bucket))
SELECT * FROM both_maps WHERE (symbol, download_date) IN (
  SELECT (symbol, download_date) FROM both_maps WHERE old_volume IS DISTINCT FROM volume)
"""
