-- Completed production runs of the 180 days before 2027-01-01 with group fields and run time (ms).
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
