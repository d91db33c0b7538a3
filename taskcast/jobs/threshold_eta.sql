-- Threshold-based ETA of every scoring-set row: submit time plus its group's p95 run time.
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
), sc AS (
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
), ts AS (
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
), th AS (
SELECT
  concat_ws('.', coalesce(project, 'None'), coalesce(productionstep, 'None'),
            coalesce(workinggroup, 'None')) AS group_key,
  CAST(trunc(round(quantile_cont(CAST(duration AS DOUBLE) / 1000, 0.95), 6)) AS BIGINT) AS threshold_s
FROM ts
GROUP BY 1
), g AS (
  SELECT taskid, submittime, concat_ws('.', coalesce(project, 'None'), coalesce(productionstep, 'None'),
                                        coalesce(workinggroup, 'None')) AS group_key
  FROM sc
)
SELECT g.taskid, g.submittime, g.group_key, th.threshold_s,
  CAST(trunc((g.submittime + 1000 * th.threshold_s) / 1000) AS BIGINT) AS eta_s
FROM g LEFT JOIN th ON g.group_key = th.group_key
