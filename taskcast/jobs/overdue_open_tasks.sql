-- Open tasks of the last 30 days whose age exceeds their group's 95th-percentile run time.
WITH s AS (
  SELECT
    CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
         THEN split_part(taskname, '.', 4) END AS productionstep,
    workinggroup, endtime - starttime AS duration
  FROM task_runs
  WHERE starttime >= 1798761600000 - 180 * 86400000::BIGINT AND starttime < 1798761600000
    AND endtime IS NOT NULL AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), th AS (
  SELECT concat_ws('.', coalesce(project, 'None'), coalesce(productionstep, 'None'),
                   coalesce(workinggroup, 'None')) AS group_key,
    CAST(trunc(round(quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.95), 6)) AS BIGINT) AS threshold_s
  FROM s GROUP BY 1
), cur AS (
  SELECT * FROM task_requests
  QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY updated_time DESC NULLS LAST,
    status DESC NULLS LAST, taskname DESC NULLS LAST, submit_time DESC NULLS LAST,
    start_time DESC NULLS LAST, task_parameters DESC NULLS LAST) = 1
), o AS (
  SELECT taskid, submit_time,
    CASE WHEN json_valid(task_parameters)
         THEN CASE WHEN json_type(task_parameters) = 'OBJECT' THEN task_parameters END END AS j
  FROM cur
  WHERE status IS NOT NULL AND status NOT IN ('aborted', 'done', 'finished', 'obsolete')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
    AND submit_time >= 1798761600000 - 30 * 86400000::BIGINT AND submit_time < 1798761600000
), k AS (
  SELECT taskid, submit_time, json_extract_string(j, '$.taskName') AS n,
    json_extract_string(j, '$.workingGroup') AS wg
  FROM o
), g AS (
  SELECT taskid,
    concat_ws('.',
      coalesce(CASE WHEN strpos(n, '.') > 0 THEN split_part(n, '.', 1) END, 'None'),
      coalesce(CASE WHEN length(n) - length(replace(n, '.', '')) >= 4 THEN split_part(n, '.', 4) END, 'None'),
      coalesce(wg, 'None')) AS group_key,
    CAST(trunc((1798761600000 - submit_time) / 1000) AS BIGINT) AS age_s
  FROM k
)
SELECT g.taskid, g.group_key, g.age_s, th.threshold_s, g.age_s - th.threshold_s AS overdue_s
FROM g JOIN th ON g.group_key = th.group_key
WHERE g.age_s > th.threshold_s
