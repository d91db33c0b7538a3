-- Ends of running tasks from the longer run times of their group.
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
, longer AS (
  SELECT taskid, r.group_key, starttime, 1798761600000 - starttime AS elapsed, count(duration) AS n_group,
    count(*) FILTER (duration > 1798761600000 - starttime) AS n_longer,
    quantile_cont(CAST(duration AS DOUBLE), [0.5, 0.95]) FILTER (duration > 1798761600000 - starttime) AS p
  FROM running r LEFT JOIN history h ON r.group_key = h.group_key GROUP BY ALL
)
SELECT taskid, group_key, elapsed // 1000 AS elapsed_s, n_group, n_longer,
  CAST(trunc(round((starttime + p[1]) / 1000, 6)) AS BIGINT) AS eta_s,
  CAST(trunc(round((starttime + p[2]) / 1000, 6)) AS BIGINT) AS latest_s
FROM longer
