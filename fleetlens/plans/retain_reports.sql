-- Spool retention at the newest modification time: 7 days, newest 20 per install.
-- DuckDB SQL over the landed tables, each registered as a view under its table name.
WITH f AS (
  SELECT path, source_id, modified_at FROM spool_files
  WHERE regexp_matches(path, '(\.json|(^|/)signal-[0-9]+-[0-9]+\.txt)$')
), a AS (
  SELECT *, (modified_at IS NULL OR modified_at >= (SELECT max(modified_at) FROM spool_files) - INTERVAL 7 DAY) AS alive
  FROM f
), r AS (
  SELECT *, row_number() OVER (PARTITION BY source_id, alive ORDER BY modified_at DESC NULLS LAST, path DESC) AS nr,
         count(*) OVER (PARTITION BY source_id, alive) AS cnt
  FROM a
)
SELECT path, source_id, alive AND nr <= 20 AS keep,
       CAST(CASE WHEN alive AND nr <= 20 THEN least(cnt, 20) - nr + 1 END AS INTEGER) AS rank
FROM r
