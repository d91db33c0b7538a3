-- Error of published ETAs with and without the group's median queue time.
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
), c AS (
  SELECT taskid, arg_max(eta_s, run_time) AS eta_s FROM r GROUP BY taskid
), d AS (
  SELECT taskid, max(endtime) AS endtime FROM task_runs
  WHERE status IN ('done', 'finished') AND endtime IS NOT NULL GROUP BY taskid
), n AS (
  SELECT taskid, max(taskname) AS taskname FROM task_production GROUP BY taskid
), names AS (
  SELECT taskname, status, submit_time, start_time,
    CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
         THEN split_part(taskname, '.', 4) END AS productionstep
  FROM task_production
), q AS (
  SELECT project, productionstep, quantile_cont(CAST(start_time - submit_time AS DOUBLE) / 1000, 0.5) AS p50_s
  FROM names
  WHERE submit_time >= 1797811200000 - 180 * 86400000::BIGINT AND submit_time < 1797811200000
    AND start_time IS NOT NULL AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
  GROUP BY ALL
), t AS (
  SELECT c.eta_s, CAST(trunc(d.endtime / 1000) AS BIGINT) AS actual_end_s,
    CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
         THEN split_part(taskname, '.', 4) END AS productionstep
  FROM c JOIN d ON d.taskid = c.taskid LEFT JOIN n ON n.taskid = c.taskid
), u AS (
  SELECT t.*, q.p50_s, coalesce(q.p50_s, 0) AS queue_s
  FROM t LEFT JOIN q ON t.project IS NOT DISTINCT FROM q.project
    AND t.productionstep IS NOT DISTINCT FROM q.productionstep
), v AS (
  SELECT 'group' AS level, * FROM u
  UNION ALL
  SELECT 'all', eta_s, actual_end_s, NULL, NULL, p50_s, queue_s FROM u
), w AS (
  SELECT level, project, productionstep, count(*) AS n, count(*) FILTER (WHERE p50_s IS NULL) AS n_no_queue,
    avg(queue_s) AS mean_queue_s, avg(CAST(abs(actual_end_s - eta_s) AS DOUBLE)) AS mae_s,
    avg(abs(actual_end_s - (eta_s + queue_s))) AS mae_with_queue_s
  FROM v GROUP BY level, project, productionstep
)
SELECT *, CASE WHEN mae_s <> 0 THEN mae_with_queue_s / mae_s END AS error_left FROM w
