-- Mean absolute and root-mean-square errors (s) of both estimates and who was closer.
WITH p AS (
  SELECT taskid, taskname, ttcr_timestamp - submit_time AS durationttcr,
         ttcj_timestamp - submit_time AS durationttcj
  FROM task_production
  WHERE submit_time >= 1798761600000 - 28 * 86400000::BIGINT
    AND submit_time < 1798761600000 - 14 * 86400000::BIGINT
    AND ttcr_timestamp IS NOT NULL AND ttcj_timestamp IS NOT NULL
    AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), u AS (
  SELECT taskid, endtime - starttime AS duration
  FROM task_runs
  WHERE creationdate >= 1798761600000 - 28 * 86400000::BIGINT
    AND creationdate < 1798761600000 - 14 * 86400000::BIGINT
    AND starttime IS NOT NULL AND endtime IS NOT NULL
    AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), b AS (
  SELECT p.taskid, u.duration, durationttcr, durationttcj,
    CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
         THEN split_part(taskname, '.', 4) END AS productionstep
  FROM p JOIN u ON p.taskid = u.taskid
)
, e AS (
  SELECT project, productionstep, CAST(durationttcr - duration AS DOUBLE) / 1000 AS er,
         CAST(durationttcj - duration AS DOUBLE) / 1000 AS ej
  FROM b
)
SELECT project, productionstep, count(*) AS n,
  avg(abs(er)) AS mae_ttcr, avg(abs(ej)) AS mae_ttcj,
  sqrt(avg(er * er)) AS rmse_ttcr, sqrt(avg(ej * ej)) AS rmse_ttcj,
  avg(CASE WHEN abs(ej) < abs(er) THEN 1.0 ELSE 0.0 END) AS ttcj_closer
FROM e
GROUP BY ALL
