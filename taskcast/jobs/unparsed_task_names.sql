-- Rows per table whose task name yields no project or step, by cause.
WITH n AS (
  SELECT 'task_requests' AS source, taskname FROM task_requests
  UNION ALL SELECT 'task_production', taskname FROM task_production
  UNION ALL SELECT 'task_runs', taskname FROM task_runs
), r AS (
  SELECT source,
    CASE WHEN taskname IS NULL THEN 'null_name'
         WHEN strpos(taskname, '.') = 0 THEN 'no_dot'
         WHEN length(taskname) - length(replace(taskname, '.', '')) < 4 THEN 'no_step'
         WHEN split_part(taskname, '.', 1) = '' OR split_part(taskname, '.', 4) = '' THEN 'empty_field'
    END AS reason
  FROM n
)
SELECT source, reason, count(*) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
