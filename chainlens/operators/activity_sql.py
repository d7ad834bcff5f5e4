"""Independent SQL statements (DuckDB dialect) stating what the activity statistics return.

Each constant is an independent statement of one result over the stored tables,
used by the tests to check the Spark jobs of :mod:`chainlens.operators.activity`.
"""

# Time of day in microseconds and the right-closed 15-minute bucket (0..25) of a time.
_TOD = "(epoch_us(download_ts) - epoch_us(date_trunc('day', download_ts)))"
_BUCKET = f"""CASE WHEN {_TOD} > 35100000000 AND {_TOD} <= 58500000000
               THEN ({_TOD} - 35100000000 - 1) // 900000000 END"""
_LABEL = "printf('%02d:%02d:00', (35100 + b * 900) // 3600, ((35100 + b * 900) % 3600) // 60)"
_BUCKETS = "(SELECT range AS b FROM range(26))"

PULL_VOLUME_SQL = """
SELECT symbol, download_date, download_ts, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS n_rows
FROM quote_history GROUP BY ALL
"""

ASSIGN_BUCKET_SQL = f"""
SELECT symbol, download_date, download_ts,
       CASE WHEN b IS NOT NULL THEN {_LABEL} END AS bucket
FROM (SELECT DISTINCT symbol, download_date, download_ts, {_BUCKET} AS b FROM quote_history)
"""

VOLUME_BY_BUCKET_SQL = f"""
WITH pulls AS (
  SELECT symbol, download_date, download_ts, {_BUCKET} AS b, sum(volume) AS volume
  FROM quote_history GROUP BY ALL)
SELECT symbol, download_date, {_LABEL} AS bucket, CAST(sum(volume) AS BIGINT) AS volume,
       count(*) AS pulls
FROM pulls WHERE b IS NOT NULL GROUP BY symbol, download_date, b
"""

_BUCKET_VOLUMES = f"""
  SELECT symbol, download_date, {_BUCKET} AS b, CAST(sum(volume) AS BIGINT) AS v
  FROM quote_history WHERE {_BUCKET} IS NOT NULL GROUP BY ALL
"""

HEATMAP_WIDE_SQL = f"""
WITH bv AS ({_BUCKET_VOLUMES})
SELECT symbol, download_date,
""" + ",\n".join(
    f"  max(v) FILTER (WHERE b = {i}) AS b{(35100 + i * 900) // 3600:02d}{(35100 + i * 900) % 3600 // 60:02d}"
    for i in range(26)
) + "\nFROM bv GROUP BY symbol, download_date"

ACTIVITY_SCORES_SQL = f"""
WITH bv AS ({_BUCKET_VOLUMES}),
days AS (SELECT symbol, download_date, max(v) AS p FROM bv GROUP BY ALL),
grid AS (SELECT d.symbol, d.download_date, d.p, g.b FROM days d, {_BUCKETS} g)
SELECT g.symbol, g.download_date, {_LABEL.replace('b *', 'g.b *')} AS bucket, bv.v AS volume,
       CASE WHEN bv.v IS NULL OR g.p IS NULL OR g.p = 0 THEN -1.0
            ELSE sqrt(bv.v::DOUBLE) / sqrt(g.p::DOUBLE) END AS score
FROM grid g LEFT JOIN bv USING (symbol, download_date, b)
"""

EOD_VOLUME_SQL = """
SELECT symbol, download_date, CAST(sum(volume) AS BIGINT) AS volume
FROM quote_history GROUP BY ALL
"""

PULL_COUNTS_SQL = """
SELECT symbol, download_date, count(DISTINCT download_ts) AS pulls
FROM quote_history GROUP BY ALL
"""

ACTIVITY_TAGS_SQL = """
WITH pulls AS (SELECT symbol, download_date, download_ts, CAST(sum(volume) AS BIGINT) AS volume
               FROM quote_history GROUP BY ALL)
SELECT *, CAST(sum(CASE WHEN volume <> 0 THEN 1 ELSE 0 END) OVER (
         PARTITION BY symbol, download_date ORDER BY download_ts
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS tag
FROM pulls
"""

_ACTIVE_GAPS = """
pulls AS (SELECT symbol, download_date, download_ts, sum(volume) AS volume
          FROM quote_history GROUP BY ALL),
active AS (SELECT symbol, download_date,
                  (epoch_us(download_ts) - epoch_us(lag(download_ts) OVER (
                      PARTITION BY symbol, download_date ORDER BY download_ts))) / 1e6 AS gap
           FROM pulls WHERE volume > 0)
"""

ACTIVITY_GAPS_SQL = f"""
WITH {_ACTIVE_GAPS}
SELECT p.symbol, p.download_date, min(a.gap) AS min_gap_s, max(a.gap) AS max_gap_s
FROM (SELECT DISTINCT symbol, download_date FROM quote_history) p
LEFT JOIN active a USING (symbol, download_date) GROUP BY ALL
"""

DAILY_SYMBOL_STATISTICS_SQL = f"""
WITH {_ACTIVE_GAPS},
totals AS (SELECT symbol, download_date, CAST(sum(volume) AS BIGINT) AS total_volume,
                  count(*) AS pulls, count(*) FILTER (WHERE volume > 0) AS active_pulls
           FROM pulls GROUP BY ALL),
gaps AS (SELECT symbol, download_date, min(gap) AS min_gap_s, max(gap) AS max_gap_s
         FROM active GROUP BY ALL)
SELECT t.*, g.min_gap_s, g.max_gap_s FROM totals t LEFT JOIN gaps g USING (symbol, download_date)
"""

BUCKET_COVERAGE_SQL = f"""
SELECT symbol, download_date,
       CAST(count(DISTINCT {_BUCKET}) AS INTEGER) AS covered_buckets,
       count(DISTINCT CASE WHEN {_BUCKET} IS NOT NULL THEN download_ts END) AS bucket_pulls,
       min(download_ts) AS first_ts, max(download_ts) AS last_ts
FROM quote_history GROUP BY ALL
"""

INTRADAY_VOLUME_PROFILE_SQL = f"""
WITH bv AS (SELECT download_date, {_BUCKET} AS b, coalesce(sum(volume), 0) AS v
            FROM quote_history WHERE {_BUCKET} IS NOT NULL GROUP BY ALL),
days AS (SELECT download_date, sum(v) AS total FROM bv GROUP BY ALL)
SELECT d.download_date, {_LABEL.replace('b *', 'g.b *')} AS bucket,
       CAST(coalesce(bv.v, 0) AS BIGINT) AS volume,
       CASE WHEN d.total <> 0 THEN coalesce(bv.v, 0) / d.total END AS share
FROM days d CROSS JOIN {_BUCKETS} g LEFT JOIN bv ON bv.download_date = d.download_date AND bv.b = g.b
"""

HALF_VOLUME_TIME_SQL = f"""
WITH bv AS (SELECT symbol, download_date, {_BUCKET} AS b, coalesce(sum(volume), 0) AS v
            FROM quote_history WHERE {_BUCKET} IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(v) OVER (PARTITION BY symbol, download_date ORDER BY b) AS run,
             sum(v) OVER (PARTITION BY symbol, download_date) AS total FROM bv)
SELECT symbol, download_date, CAST(min(total) AS BIGINT) AS bucket_volume,
       printf('%02d:%02d:00', (35100 + min(b) * 900) // 3600, ((35100 + min(b) * 900) % 3600) // 60) AS half_volume_bucket
FROM r WHERE total > 0 AND run * 2 >= total GROUP BY symbol, download_date
"""

# All 300 ways to cut a day, compared in whole numbers: 5354228880 is divisible by 1 to 24.
TRADING_DAY_PHASES_SQL = f"""
WITH bv AS ({_BUCKET_VOLUMES}),
days AS (SELECT symbol, download_date FROM bv GROUP BY ALL HAVING max(v) > 0),
cells AS (SELECT d.*, g.b, coalesce(bv.v, 0) AS v FROM days d CROSS JOIN {_BUCKETS} g LEFT JOIN bv USING (symbol, download_date, b)),
cuts AS (SELECT s.range AS s, t.range AS t FROM range(1, 25) s JOIN range(2, 26) t ON s.range < t.range),
phases AS (
  SELECT symbol, download_date, s, t, CASE WHEN b < s THEN 1 WHEN b < t THEN 2 ELSE 3 END AS phase,
         min(b) AS a, max(b) AS z, sum(v)::HUGEINT AS volume, count(*) AS n
  FROM cells CROSS JOIN cuts GROUP BY ALL),
scored AS (SELECT *, sum(volume * volume * (5354228880 // n)) OVER (PARTITION BY symbol, download_date, s, t) AS spread FROM phases),
best AS (SELECT * FROM scored QUALIFY rank() OVER (PARTITION BY symbol, download_date ORDER BY spread DESC, s, t) = 1)
SELECT symbol, download_date, phase, {_LABEL.replace("b *", "a *")} AS first_bucket, {_LABEL.replace("b *", "z *")} AS last_bucket,
       CAST(volume AS BIGINT) AS volume, CAST(volume AS DOUBLE) / n AS mean_volume
FROM best
"""
