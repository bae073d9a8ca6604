-- Count, mean and p95 per transaction, environment and release, against the previous release.
-- DuckDB SQL over the landed tables, each registered as a view under its table name.
WITH v AS (
  SELECT transaction_name, environment, release, duration_ms AS d FROM timings
  WHERE environment IN ('production', 'staging') AND duration_ms IS NOT NULL AND isfinite(duration_ms)
), g AS (
  SELECT transaction_name, environment, release, count(*) AS n, sum(d) AS s, greatest(max(d), 0.0) AS mx, count(*) FILTER (WHERE d <= 50) AS c50, count(*) FILTER (WHERE d <= 100) AS c100, count(*) FILTER (WHERE d <= 250) AS c250, count(*) FILTER (WHERE d <= 500) AS c500, count(*) FILTER (WHERE d <= 1000) AS c1000, count(*) FILTER (WHERE d <= 2500) AS c2500, count(*) FILTER (WHERE d <= 5000) AS c5000, count(*) FILTER (WHERE d <= 10000) AS c10000
  FROM v GROUP BY transaction_name, environment, release
), p AS (
  SELECT transaction_name, environment, release, n AS request_count, s / n AS mean_ms, CASE WHEN c50 * 100 >= n * 95 THEN 50.0 WHEN c100 * 100 >= n * 95 THEN 100.0 WHEN c250 * 100 >= n * 95 THEN 250.0 WHEN c500 * 100 >= n * 95 THEN 500.0 WHEN c1000 * 100 >= n * 95 THEN 1000.0 WHEN c2500 * 100 >= n * 95 THEN 2500.0 WHEN c5000 * 100 >= n * 95 THEN 5000.0 WHEN c10000 * 100 >= n * 95 THEN 10000.0 ELSE mx END AS p95_ms
  FROM g
), l AS (
  SELECT *, lag(release) OVER w AS prev_release, lag(p95_ms) OVER w AS prev_p95
  FROM p WHERE release IS NOT NULL
  WINDOW w AS (PARTITION BY transaction_name, environment ORDER BY release)
)
SELECT transaction_name, environment, release, request_count, mean_ms, p95_ms, prev_release,
       CASE WHEN prev_p95 <> 0 THEN p95_ms / prev_p95 END AS p95_ratio
FROM l
UNION ALL
SELECT transaction_name, environment, release, request_count, mean_ms, p95_ms, NULL, NULL FROM p WHERE release IS NULL
