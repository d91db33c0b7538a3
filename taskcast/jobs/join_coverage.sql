-- Distinct task ids by which of the three tables hold them, with analysis tasks counted.
WITH ids AS (
  SELECT taskid FROM task_requests UNION SELECT taskid FROM task_production
  UNION SELECT taskid FROM task_runs
), f AS (
  SELECT ids.taskid,
    ids.taskid IN (SELECT taskid FROM task_requests) AS in_requests,
    ids.taskid IN (SELECT taskid FROM task_production) AS in_production,
    ids.taskid IN (SELECT taskid FROM task_runs) AS in_runs,
    ids.taskid IN (SELECT taskid FROM task_runs
                   WHERE starts_with(taskname, 'user.') OR starts_with(taskname, 'group.')) AS analysis
  FROM ids
)
SELECT in_requests, in_production, in_runs, count(*) AS n_tasks,
  count(*) FILTER (WHERE analysis) AS analysis
FROM f
GROUP BY ALL
