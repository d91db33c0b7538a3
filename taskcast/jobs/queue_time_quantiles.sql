-- Submit-to-start time of completed production tasks per project and step, in seconds.
WITH q AS (
  SELECT
    CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
         THEN split_part(taskname, '.', 4) END AS productionstep,
    CAST(start_time - submit_time AS DOUBLE) / 1000 AS q
  FROM task_production
  WHERE submit_time >= 1798761600000 - 180 * 86400000::BIGINT AND submit_time < 1798761600000
    AND start_time IS NOT NULL AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
)
SELECT project, productionstep, count(*) AS n, quantile_cont(q, 0.5) AS p50_s,
  quantile_cont(q, 0.95) AS p95_s, max(q) AS max_s
FROM q GROUP BY ALL
