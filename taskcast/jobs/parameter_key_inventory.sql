-- Every top-level JSON key of the request parameters with counts per value kind.
WITH r AS (
  SELECT submit_time,
    CASE WHEN json_valid(task_parameters)
         THEN CASE WHEN json_type(task_parameters) = 'OBJECT' THEN task_parameters END END AS j
  FROM task_requests
), e AS (
  SELECT submit_time, j, unnest(list_distinct(json_keys(j))) AS key FROM r WHERE j IS NOT NULL
), t AS (
  SELECT submit_time, key, json_type(j, '$."' || key || '"') AS kind FROM e
)
SELECT key,
  count(*) AS n_rows,
  count(*) FILTER (WHERE kind = 'VARCHAR') AS n_string,
  count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
  count(*) FILTER (WHERE kind = 'NULL') AS n_null,
  count(*) FILTER (WHERE kind IN ('ARRAY', 'OBJECT', 'BOOLEAN')) AS n_other,
  min(submit_time) AS first_submit,
  max(submit_time) AS last_submit
FROM t
GROUP BY key
