-- Each delivery attempt's label and failure streak, with its record count and time.
-- DuckDB SQL over the landed tables, each registered as a view under its table name.
WITH o AS (
  SELECT *, CASE WHEN status BETWEEN 200 AND 299 THEN 'delivered'
                 WHEN status BETWEEN 400 AND 499 AND status NOT IN (408, 429) THEN 'rejected'
                 ELSE 'failed' END AS outcome
  FROM attempts
), g AS (
  SELECT *, sum(CASE WHEN outcome <> 'failed' THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_id, kind ORDER BY seq ROWS UNBOUNDED PRECEDING) AS island
  FROM o
), n AS (
  SELECT *, sum(CASE WHEN outcome = 'failed' THEN 1 ELSE 0 END)
              OVER (PARTITION BY source_id, kind, island ORDER BY seq ROWS UNBOUNDED PRECEDING) AS in_streak
  FROM g
)
SELECT source_id, kind, seq,
  CASE WHEN outcome <> 'failed' THEN outcome
       WHEN kind IN ('samples', 'metrics', 'infrastructure') THEN
         CASE WHEN (in_streak - 1) % 5 + 1 = 5 THEN 'dropped' ELSE 'retained' END
       WHEN kind = 'event' THEN 'retained'
       ELSE 'dropped' END AS label,
  CAST(CASE WHEN outcome <> 'failed' THEN 0
       WHEN kind IN ('samples', 'metrics', 'infrastructure') THEN (in_streak - 1) % 5 + 1
       WHEN kind = 'event' THEN in_streak
       ELSE 1 END AS INTEGER) AS streak,
  n_records, attempted_at
FROM n
