-- Task ids with two or more rows in a table, with the number of distinct row versions.
WITH c AS (
  SELECT 'task_requests' AS source, taskid, count(*) AS n_rows FROM task_requests GROUP BY taskid
  UNION ALL SELECT 'task_production', taskid, count(*) FROM task_production GROUP BY taskid
  UNION ALL SELECT 'task_runs', taskid, count(*) FROM task_runs GROUP BY taskid
), v AS (
  SELECT 'task_requests' AS source, taskid, count(*) AS n_versions
  FROM (SELECT DISTINCT * FROM task_requests) GROUP BY taskid
  UNION ALL SELECT 'task_production', taskid, count(*)
  FROM (SELECT DISTINCT * FROM task_production) GROUP BY taskid
  UNION ALL SELECT 'task_runs', taskid, count(*) FROM (SELECT DISTINCT * FROM task_runs) GROUP BY taskid
)
SELECT c.source, c.taskid, CAST(c.n_rows AS INTEGER) AS n_rows,
  CAST(v.n_versions AS INTEGER) AS n_versions, v.n_versions = 1 AS exact_only
FROM c JOIN v ON c.source = v.source AND c.taskid = v.taskid
WHERE c.n_rows >= 2
