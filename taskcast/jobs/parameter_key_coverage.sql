-- Per used JSON key: how often it is missing, JSON null, the text 'None', a number, text or other.
WITH r AS (
  SELECT CASE WHEN json_valid(task_parameters)
              THEN CASE WHEN json_type(task_parameters) = 'OBJECT' THEN task_parameters END END AS j
  FROM task_requests
), k AS (
  SELECT unnest(['taskName', 'userName', 'workingGroup', 'prodSourceLabel', 'processingType',
                 'architecture', 'transPath', 'transUses', 'coreCount', 'ramCount', 'ramUnit',
                 'taskPriority']) AS key
), t AS (
  SELECT k.key, r.j, CASE WHEN r.j IS NOT NULL THEN json_type(r.j, '$."' || k.key || '"') END AS kind,
         CASE WHEN r.j IS NOT NULL THEN json_extract_string(r.j, '$."' || k.key || '"') END AS val
  FROM k, r
)
SELECT key,
  count(*) AS rows,
  count(*) FILTER (WHERE j IS NULL) AS bad_json,
  count(*) FILTER (WHERE j IS NOT NULL AND kind IS NULL) AS missing,
  count(*) FILTER (WHERE kind = 'NULL') AS json_null,
  count(*) FILTER (WHERE kind = 'VARCHAR' AND val = 'None') AS none_text,
  count(*) FILTER (WHERE kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS number,
  count(*) FILTER (WHERE kind = 'VARCHAR' AND val <> 'None') AS text,
  count(*) FILTER (WHERE kind IN ('ARRAY', 'OBJECT', 'BOOLEAN')) AS other,
  count(*) FILTER (WHERE kind IS NOT NULL AND kind <> 'NULL') AS present
FROM t
GROUP BY key
