-- Submit-to-end time of completed production tasks per project and step, in seconds.
WITH p AS (
  SELECT taskid, submit_time, taskname,
    CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
         THEN split_part(taskname, '.', 4) END AS productionstep
  FROM task_production
  WHERE submit_time >= 1798761600000 - 180 * 86400000::BIGINT AND submit_time < 1798761600000
    AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), f AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY submit_time, taskname) = 1
), e AS (
  SELECT taskid, max(endtime) AS endtime FROM task_runs WHERE status IN ('done', 'finished') AND endtime IS NOT NULL GROUP BY taskid
), l AS (
  SELECT project, productionstep, CAST(e.endtime - f.submit_time AS DOUBLE) / 1000 AS lead
  FROM f JOIN e ON f.taskid = e.taskid
)
SELECT project, productionstep, count(*) AS n, quantile_cont(lead, 0.5) AS p50_s,
  quantile_cont(lead, 0.95) AS p95_s, max(lead) AS max_s
FROM l GROUP BY ALL
