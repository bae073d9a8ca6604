-- Valid custom metric captures; a capture without a value counts as 1.
-- DuckDB SQL over the landed tables, each registered as a view under its table name.
SELECT metric_name, v AS value, environment, release, recorded_at FROM (
  SELECT metric_name, CASE WHEN value IS NULL THEN 1.0 ELSE CASE WHEN regexp_full_match(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') AND isfinite(TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)) THEN TRY_CAST(trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END END AS v,
         environment, release, recorded_at
  FROM metrics WHERE kind = 'custom' AND environment IN ('production', 'staging')
) WHERE v IS NOT NULL
