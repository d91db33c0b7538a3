-- Open tasks submitted 1 to 10 days ago that no three-field prediction line names.
WITH cur AS (
  SELECT * FROM task_requests
  QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY updated_time DESC NULLS LAST,
    status DESC NULLS LAST, taskname DESC NULLS LAST, submit_time DESC NULLS LAST,
    start_time DESC NULLS LAST, task_parameters DESC NULLS LAST) = 1
), scored AS (
  SELECT TRY_CAST(trim(string_split(line, ',')[1]) AS BIGINT) AS taskid
  FROM prediction_lines WHERE len(string_split(line, ',')) = 3
)
SELECT taskid, submit_time, status, CAST(trunc((1798761600000 - submit_time) / 1000) AS BIGINT) AS age_s
FROM cur
WHERE status IS NOT NULL AND status NOT IN ('aborted', 'done', 'finished', 'obsolete')
  AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
  AND submit_time >= 1798761600000 - 10 * 86400000::BIGINT
  AND submit_time < 1798761600000 - 86400000
  AND taskid NOT IN (SELECT taskid FROM scored WHERE taskid IS NOT NULL)
