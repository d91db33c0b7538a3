-- Whole-second exact 95th percentile of run time per project.step.workinggroup key.
WITH s AS (
  SELECT
    CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
         THEN split_part(taskname, '.', 4) END AS productionstep,
    workinggroup,
    endtime - starttime AS duration
  FROM task_runs
  WHERE starttime >= 1798761600000 - 180 * 86400000::BIGINT AND starttime < 1798761600000
    AND endtime IS NOT NULL
    AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
)
SELECT
  concat_ws('.', coalesce(project, 'None'), coalesce(productionstep, 'None'),
            coalesce(workinggroup, 'None')) AS group_key,
  CAST(trunc(round(quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.95), 6)) AS BIGINT) AS threshold_s
FROM s
GROUP BY 1
