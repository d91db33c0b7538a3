-- Run-time distribution per project, step and working group, in seconds.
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
)
SELECT project, productionstep, workinggroup, count(*) AS n,
  quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.5) AS p50,
  quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.9) AS p90,
  quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.95) AS p95,
  quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.99) AS p99,
  min(CAST(duration AS DOUBLE) / 1000) AS min_s,
  max(CAST(duration AS DOUBLE) / 1000) AS max_s
FROM s GROUP BY ALL
