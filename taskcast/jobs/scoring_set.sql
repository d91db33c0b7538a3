-- Open production tasks submitted in the last day, with age and the 14 task attributes.
WITH r AS (
  SELECT taskid, submit_time, updated_time,
    CASE WHEN json_valid(task_parameters)
         THEN CASE WHEN json_type(task_parameters) = 'OBJECT' THEN task_parameters END END AS j
  FROM task_requests
  WHERE submit_time >= 1798761600000 - 86400000 AND submit_time < 1798761600000
    AND status IS NOT NULL AND status NOT IN ('aborted', 'done', 'finished', 'obsolete')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), p AS (
  SELECT taskid, output_formats
  FROM task_production
  WHERE submit_time >= 1798761600000 - 86400000 AND submit_time < 1798761600000
    AND status IS NOT NULL AND status NOT IN ('aborted', 'done', 'finished', 'obsolete')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), x AS (
  SELECT r.*, json_extract_string(j, '$.taskName') AS jname, p.output_formats
  FROM r JOIN p ON r.taskid = p.taskid
)
SELECT taskid, submit_time AS submittime, updated_time - submit_time AS duration,
  CASE WHEN strpos(jname, '.') > 0 THEN split_part(jname, '.', 1) END AS project,
  CASE WHEN length(jname) - length(replace(jname, '.', '')) >= 4
       THEN split_part(jname, '.', 4) END AS productionstep,
  json_extract_string(j, '$.userName') AS username,
  json_extract_string(j, '$.workingGroup') AS workinggroup,
  json_extract_string(j, '$.prodSourceLabel') AS prodsourcelabel,
  json_extract_string(j, '$.processingType') AS processingtype,
  json_extract_string(j, '$.architecture') AS architecture,
  json_extract_string(j, '$.transPath') AS transpath,
  json_extract_string(j, '$.transUses') AS transuses,
  json_extract_string(j, '$.coreCount') AS corecount,
  json_extract_string(j, '$.ramCount') AS ramcount,
  json_extract_string(j, '$.ramUnit') AS ramunit,
  json_extract_string(j, '$.taskPriority') AS priority,
  output_formats AS outputformats
FROM x
