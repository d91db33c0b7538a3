-- This week's thresholds beside last week's per group key, with group sizes.
WITH k AS (SELECT unnest([0, 1]) AS k), s AS (
  SELECT k.k,
    concat_ws('.',
      coalesce(CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END, 'None'),
      coalesce(CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
                    THEN split_part(taskname, '.', 4) END, 'None'),
      coalesce(workinggroup, 'None')) AS group_key,
    endtime - starttime AS duration
  FROM task_runs, k
  WHERE starttime >= 1798761600000 - k.k * 604800000 - 180 * 86400000::BIGINT
    AND starttime < 1798761600000 - k.k * 604800000
    AND endtime IS NOT NULL AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), t AS (
  SELECT k, group_key, count(*) AS n,
    CAST(trunc(round(quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.95), 6)) AS BIGINT) AS threshold_s
  FROM s GROUP BY 1, 2
), a AS (SELECT * FROM t WHERE k = 0), b AS (SELECT * FROM t WHERE k = 1)
SELECT coalesce(a.group_key, b.group_key) AS group_key, a.threshold_s AS threshold_now,
  b.threshold_s AS threshold_before, a.threshold_s - b.threshold_s AS change_s,
  coalesce(a.n, 0) AS n_now, coalesce(b.n, 0) AS n_before
FROM a FULL OUTER JOIN b ON a.group_key = b.group_key
