-- Every span of traces whose root took at least 1000 ms.
-- DuckDB SQL over the landed tables, each registered as a view under its table name.
SELECT DISTINCT s.trace_id, s.span_id FROM raw_spans s
WHERE s.trace_id IN (SELECT trace_id FROM raw_spans WHERE is_root AND duration_ms >= 1000)
