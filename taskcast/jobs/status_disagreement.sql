-- Task ids with two or more distinct status texts across the three tables.
WITH s AS (
  SELECT taskid, status FROM task_requests WHERE status IS NOT NULL
  UNION SELECT taskid, status FROM task_production WHERE status IS NOT NULL
  UNION SELECT taskid, status FROM task_runs WHERE status IS NOT NULL
)
SELECT taskid, list_sort(list(status)) AS statuses, CAST(count(*) AS INTEGER) AS n_statuses,
  bool_or(status IN ('done', 'finished')) AS completed_somewhere
FROM s
GROUP BY taskid
HAVING count(*) >= 2
