-- Timings from enabled environments, unchanged.
-- DuckDB SQL over the landed tables, each registered as a view under its table name.
SELECT source_id, run_id, ts, transaction_name, duration_ms, environment, release
FROM timings WHERE environment IN ('production', 'staging')
