-- Thresholds as each of the last 26 weekly refreshes would have computed them.
WITH k AS (SELECT unnest(range(26)) AS k), s AS (
  SELECT 1798761600000 - k.k * 604800000 AS refresh_ms,
    CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
         THEN split_part(taskname, '.', 4) END AS productionstep,
    workinggroup, endtime - starttime AS duration
  FROM task_runs, k
  WHERE starttime >= 1798761600000 - k.k * 604800000 - 180 * 86400000::BIGINT
    AND starttime < 1798761600000 - k.k * 604800000
    AND endtime IS NOT NULL AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
)
SELECT refresh_ms,
  concat_ws('.', coalesce(project, 'None'), coalesce(productionstep, 'None'),
            coalesce(workinggroup, 'None')) AS group_key,
  CAST(trunc(round(quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.95), 6)) AS BIGINT) AS threshold_s,
  count(*) AS n
FROM s GROUP BY 1, 2
