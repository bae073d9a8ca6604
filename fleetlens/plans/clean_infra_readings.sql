-- Valid infrastructure readings; a null host falls back to the server name.
-- DuckDB SQL over the landed tables, each registered as a view under its table name.
SELECT metric_name, v AS value, h AS hostname, recorded_at FROM (
  SELECT metric_name, CASE WHEN regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS v, coalesce(hostname, server_name) AS h, recorded_at
  FROM metrics WHERE kind = 'infrastructure'
) WHERE v IS NOT NULL AND h IS NOT NULL AND h <> ''
