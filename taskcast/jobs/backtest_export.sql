-- Actual run time beside both stored estimates, as text, for completed tasks of the
-- two weeks ending 14 days before 2027-01-01, ordered by task id as text.
WITH p AS (
  SELECT taskid, taskname, ttcr_timestamp - submit_time AS durationttcr,
         ttcj_timestamp - submit_time AS durationttcj
  FROM task_production
  WHERE submit_time >= 1798761600000 - 28 * 86400000::BIGINT AND submit_time < 1798761600000 - 14 * 86400000::BIGINT
    AND ttcr_timestamp IS NOT NULL AND ttcj_timestamp IS NOT NULL
    AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), u AS (
  SELECT taskid, endtime - starttime AS duration
  FROM task_runs
  WHERE creationdate >= 1798761600000 - 28 * 86400000::BIGINT AND creationdate < 1798761600000 - 14 * 86400000::BIGINT
    AND starttime IS NOT NULL AND endtime IS NOT NULL
    AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
)
SELECT CAST(p.taskid AS VARCHAR) AS taskid, CAST(u.duration AS VARCHAR) AS duration,
  CAST(durationttcr AS VARCHAR) AS durationttcr, CAST(durationttcj AS VARCHAR) AS durationttcj,
  CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
  CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
       THEN split_part(taskname, '.', 4) END AS productionstep
FROM p JOIN u ON p.taskid = u.taskid
ORDER BY CAST(p.taskid AS VARCHAR)
