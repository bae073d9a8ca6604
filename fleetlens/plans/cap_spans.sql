-- The root and the 499 first children to complete of each trace.
-- DuckDB SQL over the landed tables, each registered as a view under its table name.
WITH s AS (SELECT DISTINCT trace_id, span_id, seq, is_root FROM raw_spans),
r AS (SELECT trace_id, min(seq) AS root_seq FROM s WHERE is_root GROUP BY trace_id),
c AS (
  SELECT s.trace_id, s.span_id, s.seq, row_number() OVER (PARTITION BY s.trace_id ORDER BY s.seq) AS rn
  FROM s JOIN r ON s.trace_id = r.trace_id WHERE NOT s.is_root AND s.seq < r.root_seq
)
SELECT trace_id, span_id, seq FROM c WHERE rn <= 499
UNION ALL
SELECT trace_id, span_id, seq FROM s WHERE is_root
