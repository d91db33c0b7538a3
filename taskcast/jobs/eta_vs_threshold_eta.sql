-- Newest run's model ETA beside the threshold-based ETA of the same task.
WITH l AS (
  SELECT line_id, run_time, string_split(line, ',') AS f FROM prediction_lines WHERE strpos(line, ',') > 0
), p AS (
  SELECT line_id, run_time, CAST(trim(f[1]) AS BIGINT) AS taskid,
    CAST(trim(f[2]) AS DOUBLE) AS submittime, CAST(trim(f[3]) AS DOUBLE) AS prediction
  FROM l
), e AS (
  SELECT run_time, taskid, submittime,
    CAST(trunc((submittime + prediction) / 1000) AS BIGINT) AS eta_s
  FROM p
), r AS (
  SELECT run_time, taskid, arg_max(submittime, (submittime, eta_s)) AS submittime,
    arg_max(eta_s, (submittime, eta_s)) AS eta_s
  FROM e GROUP BY run_time, taskid
)
, s AS (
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
  SELECT taskid,
    CASE WHEN json_valid(task_parameters)
         THEN CASE WHEN json_type(task_parameters) = 'OBJECT' THEN task_parameters END END AS j
  FROM task_requests
  QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY updated_time DESC NULLS LAST,
    status DESC NULLS LAST, taskname DESC NULLS LAST, submit_time DESC NULLS LAST,
    start_time DESC NULLS LAST, task_parameters DESC NULLS LAST) = 1
), k AS (
  SELECT taskid, json_extract_string(j, '$.taskName') AS n, json_extract_string(j, '$.workingGroup') AS wg
  FROM cur
), g AS (
  SELECT taskid, concat_ws('.',
      coalesce(CASE WHEN strpos(n, '.') > 0 THEN split_part(n, '.', 1) END, 'None'),
      coalesce(CASE WHEN length(n) - length(replace(n, '.', '')) >= 4 THEN split_part(n, '.', 4) END, 'None'),
      coalesce(wg, 'None')) AS group_key
  FROM k
), latest AS (
  SELECT * FROM r WHERE run_time = (SELECT max(run_time) FROM prediction_lines)
), x AS (
  SELECT latest.taskid, latest.eta_s, latest.submittime, coalesce(g.group_key, 'None.None.None') AS group_key
  FROM latest LEFT JOIN g ON latest.taskid = g.taskid
)
SELECT x.taskid, x.eta_s, x.group_key, th.threshold_s,
  CAST(trunc((x.submittime + 1000.0 * th.threshold_s) / 1000) AS BIGINT) AS threshold_eta_s,
  x.eta_s - CAST(trunc((x.submittime + 1000.0 * th.threshold_s) / 1000) AS BIGINT) AS diff_s
FROM x LEFT JOIN th ON x.group_key = th.group_key
