-- Open production tasks (current request row) per project and status with their age.
WITH cur AS (
  SELECT * FROM task_requests
  QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY updated_time DESC NULLS LAST,
    status DESC NULLS LAST, taskname DESC NULLS LAST, submit_time DESC NULLS LAST,
    start_time DESC NULLS LAST, task_parameters DESC NULLS LAST) = 1
)
SELECT CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
  status, count(*) AS n_tasks, min(submit_time) AS oldest_submit,
  avg((1798761600000 - submit_time) / 3600000.0) AS mean_age_h,
  count(*) FILTER (WHERE submit_time >= 1798675200000) AS submitted_last_day
FROM cur
WHERE status IS NOT NULL AND status NOT IN ('aborted', 'done', 'finished', 'obsolete')
  AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
GROUP BY ALL
