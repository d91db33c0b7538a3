-- Completed analysis tasks that started in the last 90 days.
SELECT taskid, taskname, workinggroup, starttime, endtime
FROM task_runs
WHERE starttime >= 1798761600000 - 90 * 86400000::BIGINT
  AND starttime < 1798761600000
  AND (starts_with(taskname, 'user.') OR starts_with(taskname, 'group.'))
  AND status IN ('done', 'finished')
  AND endtime IS NOT NULL
