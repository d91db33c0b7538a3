-- Requests whose JSON taskName differs from the name column, with both parsings.
WITH r AS (
  SELECT taskid, taskname,
    json_extract_string(CASE WHEN json_valid(task_parameters)
         THEN CASE WHEN json_type(task_parameters) = 'OBJECT' THEN task_parameters END END,
         '$.taskName') AS json_taskname
  FROM task_requests
)
SELECT taskid, taskname, json_taskname,
  CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
  CASE WHEN strpos(json_taskname, '.') > 0 THEN split_part(json_taskname, '.', 1) END AS json_project,
  CASE WHEN length(taskname) - length(replace(taskname, '.', '')) >= 4
       THEN split_part(taskname, '.', 4) END AS productionstep,
  CASE WHEN length(json_taskname) - length(replace(json_taskname, '.', '')) >= 4
       THEN split_part(json_taskname, '.', 4) END AS json_productionstep
FROM r
WHERE taskname IS NOT NULL AND json_taskname IS NOT NULL AND taskname <> json_taskname
