-- Per project and step: share of tasks that ended after their published ETA and the size of the miss.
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
  SELECT taskid, arg_max(endtime, (endtime, taskname)) AS endtime, arg_max(taskname, (endtime, taskname)) AS taskname
  FROM task_runs WHERE status IN ('done', 'finished') AND endtime IS NOT NULL GROUP BY taskid
), m AS (
  SELECT CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
         THEN split_part(taskname, '.', 4) END AS productionstep,
    CAST(trunc(d.endtime / 1000) AS BIGINT) - c.eta_s AS miss_s
  FROM c JOIN d ON c.taskid = d.taskid
)
SELECT project, productionstep, count(*) AS n,
  avg(CASE WHEN miss_s > 0 THEN 1.0 ELSE 0.0 END) AS late_share,
  avg(CAST(miss_s AS DOUBLE)) AS mean_miss_s,
  quantile_cont(abs(miss_s), 0.5) AS p50_abs_miss_s,
  quantile_cont(abs(miss_s), 0.9) AS p90_abs_miss_s
FROM m GROUP BY ALL
