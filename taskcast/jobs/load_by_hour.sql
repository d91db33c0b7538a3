-- Waiting, running and started tasks for each hour of 180 days, by comparing every task with every hour.
WITH r AS (
  SELECT * FROM task_runs QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY
    endtime DESC NULLS LAST, taskname DESC NULLS LAST, status DESC NULLS LAST, workinggroup DESC NULLS LAST,
    creationdate DESC NULLS LAST, starttime DESC NULLS LAST) = 1
), hours AS (SELECT unnest(range(1798761600000 - 180 * 86400000::BIGINT, 1798761600000, 3600000)) AS h)
SELECT h AS hour_start,
  count(*) FILTER (creationdate <= h AND (starttime > h OR starttime IS NULL AND status NOT IN ('aborted', 'done', 'finished', 'obsolete'))) AS waiting,
  count(*) FILTER (starttime <= h AND (endtime > h OR endtime IS NULL AND status = 'running')) AS running,
  count(*) FILTER (starttime >= h AND starttime < h + 3600000) AS started,
  quantile_cont((starttime - creationdate) / 1000.0::DOUBLE, 0.5) FILTER (starttime >= h AND starttime < h + 3600000) AS queue_p50_s
FROM hours LEFT JOIN r ON true GROUP BY h
