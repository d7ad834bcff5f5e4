"""Independent SQL statement (DuckDB dialect) of what :mod:`chainlens.operators.turnover` estimates."""

CONTRACT_TURNOVER_SQL = """
WITH quoted AS (
  SELECT DISTINCT download_date AS d, contract_name AS c FROM option_quotes
  UNION SELECT DISTINCT download_date, contract_name FROM quote_history),
sizes AS (SELECT d, count(*) AS n FROM quoted GROUP BY d),
shared AS (SELECT a.d AS f, b.d AS t, count(*) AS kept FROM quoted a JOIN quoted b ON a.c = b.c AND a.d < b.d GROUP BY ALL)
SELECT f.d AS from_date, t.d AS to_date, coalesce(kept, 0) AS kept,
       f.n - coalesce(kept, 0) AS gone, t.n - coalesce(kept, 0) AS added
FROM sizes f JOIN sizes t ON f.d < t.d LEFT JOIN shared s ON s.f = f.d AND s.t = t.d
"""
