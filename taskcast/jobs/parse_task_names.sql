-- Distinct non-null task names of the three tables with project and production step.
WITH n AS (
  SELECT taskname FROM task_requests WHERE taskname IS NOT NULL
  UNION SELECT taskname FROM task_production WHERE taskname IS NOT NULL
  UNION SELECT taskname FROM task_runs WHERE taskname IS NOT NULL
)
SELECT taskname,
  CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
  CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
       THEN split_part(taskname, '.', 4) END AS productionstep
FROM n
