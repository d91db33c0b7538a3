-- How each task's ETA moved across the scoring runs that held it.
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
  SELECT taskid, run_time, eta_s,
    abs(eta_s - lag(eta_s) OVER (PARTITION BY taskid ORDER BY run_time)) AS step
  FROM r
)
SELECT taskid, min(run_time) AS first_run, max(run_time) AS last_run,
  arg_min(eta_s, run_time) AS first_eta_s, arg_max(eta_s, run_time) AS last_eta_s,
  CAST(count(*) AS INTEGER) AS n_runs,
  arg_max(eta_s, run_time) - arg_min(eta_s, run_time) AS change_s,
  CAST(coalesce(max(step), 0) AS BIGINT) AS max_step_s
FROM s GROUP BY taskid
