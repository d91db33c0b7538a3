-- Published ETA against the actual end of predicted tasks that have since completed.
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
, c AS (
  SELECT taskid, arg_max(eta_s, run_time) AS eta_s, max(run_time) AS run_time FROM r GROUP BY taskid
), d AS (
  SELECT taskid, max(endtime) AS endtime FROM task_runs
  WHERE status IN ('done', 'finished') AND endtime IS NOT NULL GROUP BY taskid
)
SELECT c.taskid, c.run_time, c.eta_s, CAST(trunc(d.endtime / 1000) AS BIGINT) AS actual_end_s,
  CAST(trunc(d.endtime / 1000) AS BIGINT) - c.eta_s AS miss_s
FROM c JOIN d ON c.taskid = d.taskid
