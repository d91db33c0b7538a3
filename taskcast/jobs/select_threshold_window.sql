-- How the thresholds of 26 weekly refreshes, from 30, 90 or 180 days, held the runs of the week after.
WITH s AS (
  SELECT concat_ws('.',
      coalesce(CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END, 'None'),
      coalesce(CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4 THEN split_part(taskname, '.', 4) END, 'None'),
      coalesce(workinggroup, 'None')) AS group_key,
    starttime, endtime, endtime - starttime AS duration
  FROM task_runs
  WHERE starttime IS NOT NULL AND endtime IS NOT NULL AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), c AS (
  SELECT days, 1798761600000 - k * 604800000 AS refresh
  FROM (SELECT unnest([30, 90, 180]) AS days), (SELECT unnest(range(1, 27)) AS k)
), thresholds AS (
  SELECT days, refresh, group_key,
    trunc(round(quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.95), 6)) AS threshold_s
  FROM c JOIN s ON starttime >= refresh - days * 86400000::BIGINT AND starttime < refresh AND endtime < refresh
  GROUP BY ALL
), tested AS (
  SELECT c.days, count(duration) AS n, count(duration) FILTER (threshold_s IS NULL) AS n_without,
    avg(CAST(duration <= 1000 * threshold_s AS INTEGER)) AS hold_rate, avg(threshold_s) AS mean_threshold_s
  FROM c LEFT JOIN s ON starttime >= refresh AND starttime < refresh + 604800000
    LEFT JOIN thresholds t ON t.days = c.days AND t.refresh = c.refresh AND t.group_key = s.group_key
  GROUP BY c.days
)
SELECT *, coalesce(row_number() OVER (ORDER BY round(abs(hold_rate - 0.95), 9) NULLS LAST, days) = 1 AND hold_rate IS NOT NULL, false) AS chosen
FROM tested
