-- Kaplan-Meier median and 95th percentile of run times; running tasks count as not yet ended.
WITH named AS (
  SELECT *, concat_ws('.',
    coalesce(CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END, 'None'),
    coalesce(CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4 THEN split_part(taskname, '.', 4) END, 'None'),
    coalesce(workinggroup, 'None')) AS group_key
  FROM task_runs
), history AS (
  SELECT group_key, endtime - starttime AS duration FROM named
  WHERE starttime >= 1798761600000 - 180 * 86400000::BIGINT AND starttime < 1798761600000
    AND endtime IS NOT NULL AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), running AS (
  SELECT * FROM (
    SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY
      endtime DESC NULLS LAST, taskname DESC NULLS LAST, status DESC NULLS LAST, workinggroup DESC NULLS LAST,
      creationdate DESC NULLS LAST, starttime DESC NULLS LAST) = 1)
  WHERE status = 'running' AND endtime IS NULL AND starttime < 1798761600000
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
)
, times AS (
  SELECT group_key, duration AS t, 1 AS ended FROM history
  UNION ALL
  SELECT group_key, 1798761600000 - starttime, 0 FROM running WHERE starttime >= 1798761600000 - 180 * 86400000::BIGINT
), risk AS (
  SELECT group_key, t, sum(ended) AS d, sum(count(*)) OVER (PARTITION BY group_key ORDER BY t DESC) AS r FROM times GROUP BY group_key, t
), survival AS (
  SELECT group_key, t, d, product(1 - d / r) OVER (PARTITION BY group_key ORDER BY t) AS s FROM risk
), counted AS (
  SELECT group_key, CAST(sum(ended) AS BIGINT) AS n_ended, CAST(sum(1 - ended) AS BIGINT) AS n_running FROM times GROUP BY group_key
)
SELECT group_key, n_ended, n_running,
  CAST(trunc(min(t) FILTER (d > 0 AND s <= 0.5 + 1e-9) / 1000) AS BIGINT) AS median_s,
  CAST(trunc(min(t) FILTER (d > 0 AND s <= 0.05 + 1e-9) / 1000) AS BIGINT) AS p95_s
FROM survival JOIN counted USING (group_key) GROUP BY ALL
