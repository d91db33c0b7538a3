-- Run rows with an end but no start, or with zero or negative run time.
SELECT taskid, status, starttime, endtime, endtime - starttime AS duration,
  CASE WHEN starttime IS NULL THEN 'end_without_start'
       WHEN endtime = starttime THEN 'zero' ELSE 'negative' END AS reason
FROM task_runs
WHERE endtime IS NOT NULL AND (starttime IS NULL OR endtime <= starttime)
