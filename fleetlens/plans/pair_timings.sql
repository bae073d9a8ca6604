-- Durations of timed work: earliest start to the first finish at or after it.
-- DuckDB SQL over the landed tables, each registered as a view under its table name.
WITH s AS (
  SELECT op_id, ts, name, environment, release,
         row_number() OVER (PARTITION BY op_id ORDER BY ts, name, environment, release) AS r
  FROM marks WHERE phase = 'start'
), first_start AS (SELECT * FROM s WHERE r = 1),
f AS (
  SELECT m.op_id, m.ts, m.status,
         row_number() OVER (PARTITION BY m.op_id ORDER BY m.ts, m.status NULLS LAST) AS r
  FROM marks m JOIN first_start fs ON m.op_id = fs.op_id
  WHERE m.phase = 'finish' AND m.ts >= fs.ts
)
SELECT fs.op_id, fs.name, fs.environment, fs.release, fs.ts AS started_at,
       (epoch_us(f.ts) - epoch_us(fs.ts)) / 1000.0 AS duration_ms, CAST(f.status AS INTEGER) AS status
FROM first_start fs JOIN f ON fs.op_id = f.op_id AND f.r = 1
