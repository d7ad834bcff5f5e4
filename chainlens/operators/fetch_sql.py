"""Independent SQL statements (DuckDB dialect) for the request-log operators of :mod:`chainlens.operators.fetch`."""

_EXACT = "coalesce(landed_url = requested_url, false)"

ACCEPTED_PAGES_SQL = f"""
SELECT pull_id, requested_url, arg_min(fetch_id, (attempt, fetch_id)) AS fetch_id, min(attempt) AS attempt
FROM fetch_log WHERE {_EXACT} AND attempt <= 4 GROUP BY ALL
"""

RESOLVE_SYMBOLS_SQL = """
WITH f AS (SELECT pull_id, arg_min(symbol, (fetched_at, fetch_id)) AS symbol,
                  arg_min(coalesce(landed_url = requested_url, false), (fetched_at, fetch_id)) AS first_ok,
                  arg_min(lookup_result_url, (fetched_at, fetch_id)) FILTER (WHERE contains(lookup_result_url, 'quote')) AS ren,
                  bool_or(lookup_result_url IS NOT NULL) AS looked
           FROM fetch_log GROUP BY pull_id)
SELECT pull_id, symbol,
       CASE WHEN ren IS NOT NULL THEN 'renamed' WHEN looked THEN 'not_found'
            WHEN NOT first_ok THEN '404' ELSE 'ok' END AS status,
       CASE WHEN ren IS NOT NULL THEN
                 CASE WHEN regexp_matches(ren, '[?&]p=') THEN regexp_extract(ren, '[?&]p=([^&#]*)', 1) END
            WHEN NOT looked AND first_ok THEN symbol END AS resolved_symbol
FROM f
"""

_PAGES = f"""
SELECT pull_id, requested_url, min(symbol) AS symbol, count(*) AS requests, bool_or({_EXACT}) AS landed,
       bool_or(coalesce(lookup_result_url IS NOT NULL AND NOT contains(lookup_result_url, '/quote/'), false)) AS nf,
       bool_or(coalesce(has_options = false, false)) AS nopt, min(fetched_at) AS first_at
FROM fetch_log GROUP BY ALL
"""

PULL_OUTCOMES_SQL = f"""
SELECT pull_id, min(symbol) AS symbol,
       CASE WHEN bool_or(nf) THEN 'not_found' WHEN bool_or(nopt) THEN 'no_option_data'
            WHEN bool_or(contains(requested_url, '&date=') AND NOT landed) THEN 'tries_exhausted'
            ELSE 'ok' END AS outcome,
       count(*) FILTER (WHERE contains(requested_url, '&date=') AND landed) AS pages_ok,
       CAST(sum(requests) AS BIGINT) AS requests
FROM ({_PAGES}) GROUP BY pull_id
"""

FETCH_RETRY_SUMMARY_SQL = f"""
WITH r AS (SELECT CAST(fetched_at AS DATE) AS fetch_date, count(*) AS requests,
                  count(*) FILTER (WHERE NOT {_EXACT}) AS failed FROM fetch_log GROUP BY ALL),
p AS (SELECT CAST(first_at AS DATE) AS fetch_date, count(*) FILTER (WHERE requests > 1) AS retried_pages,
             count(*) FILTER (WHERE NOT landed) AS exhausted_pages FROM ({_PAGES}) GROUP BY ALL)
SELECT coalesce(r.fetch_date, p.fetch_date) AS fetch_date, coalesce(requests, 0) AS requests,
       coalesce(failed, 0) AS failed, coalesce(retried_pages, 0) AS retried_pages,
       coalesce(exhausted_pages, 0) AS exhausted_pages
FROM r FULL JOIN p ON r.fetch_date = p.fetch_date
"""

PLAN_CHAIN_PAGES_SQL = """
WITH k AS (SELECT symbol, listed_on,
                  list_filter(expiries, lambda e: e.label IS NOT NULL AND length(trim(e.label)) > 0) AS kept
           FROM expiry_lists WHERE expiries IS NOT NULL),
u AS (SELECT symbol, listed_on, unnest(kept) AS e, generate_subscripts(kept, 1) AS i FROM k)
SELECT symbol, listed_on, CAST(i - 1 AS INTEGER) AS pos, e.key AS expiration_key,
       trim(e.label) AS expiration_label,
       'https://quotes.example.test/quote/' || symbol || '/options?p=' || symbol || '&date=' || e.key AS url
FROM u
"""

STAGE_TIMING_SUMMARY_SQL = """
SELECT stage, count(*) AS n, sum(seconds) AS total_s, min(seconds) AS min_s, avg(seconds) AS mean_s,
       max(seconds) AS max_s
FROM stage_timings GROUP BY stage
"""

EXPIRY_COVERAGE_SQL = """
WITH l AS (SELECT DISTINCT symbol, listed_on, e.key AS expiration_key FROM (
             SELECT symbol, listed_on, unnest(list_filter(expiries, lambda e: e.label IS NOT NULL
                                                   AND length(trim(e.label)) > 0)) AS e
             FROM expiry_lists WHERE expiries IS NOT NULL)),
d AS (SELECT DISTINCT symbol, listed_on FROM expiry_lists WHERE expiries IS NOT NULL),
p AS (SELECT DISTINCT symbol, CAST(download_ts AS DATE) AS listed_on, expiration_key
      FROM chain_pages WHERE landed_url = requested_url)
SELECT d.symbol, d.listed_on, count(l.expiration_key) AS listed_expiries,
       count(p.expiration_key) AS loaded_expiries,
       count(l.expiration_key) - count(p.expiration_key) AS missing_expiries
FROM d LEFT JOIN l USING (symbol, listed_on)
LEFT JOIN p ON p.symbol = l.symbol AND p.listed_on = l.listed_on AND p.expiration_key = l.expiration_key
GROUP BY d.symbol, d.listed_on
"""

FAILING_REQUEST_PATHS_SQL = """
WITH steps AS (
  SELECT *, CASE WHEN contains(lookup_result_url, '/quote/') THEN 'renamed' WHEN lookup_result_url IS NOT NULL THEN 'not_found'
                 WHEN NOT has_options THEN 'no_options' WHEN landed_url = requested_url THEN 'loaded'
                 WHEN landed_url IS NULL THEN 'no_answer' ELSE 'wrong_page' END AS step
  FROM fetch_log),
kept AS (
  SELECT * FROM steps QUALIFY NOT (step = 'loaded' AND coalesce(lag(step) OVER (PARTITION BY pull_id ORDER BY fetched_at, fetch_id), '') = 'loaded')),
paths AS (SELECT pull_id, string_agg(step, ' > ' ORDER BY fetched_at, fetch_id) AS path FROM kept GROUP BY ALL),
missing AS (
  SELECT DISTINCT pull_id FROM (
    SELECT pull_id, requested_url FROM fetch_log WHERE contains(requested_url, '&date=')
    GROUP BY ALL HAVING NOT bool_or(coalesce(landed_url = requested_url, false)))),
outcomes AS (
  SELECT pull_id, min(symbol) AS symbol,
         CASE WHEN bool_or(coalesce(NOT contains(lookup_result_url, '/quote/'), false)) THEN 'not_found'
              WHEN bool_or(coalesce(NOT has_options, false)) THEN 'no_option_data'
              WHEN pull_id IN (FROM missing) THEN 'tries_exhausted' END AS outcome
  FROM fetch_log GROUP BY pull_id)
SELECT outcome, path, count(*) AS pulls, count(DISTINCT symbol) AS symbols
FROM outcomes JOIN paths USING (pull_id) WHERE outcome IS NOT NULL GROUP BY ALL
"""
