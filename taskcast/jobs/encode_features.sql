-- Scoring rows encoded into the 14-slot feature vector with the training domains.
WITH sc AS (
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
), tr AS (
WITH r AS (
  SELECT taskid,
    CASE WHEN json_valid(task_parameters)
         THEN CASE WHEN json_type(task_parameters) = 'OBJECT' THEN task_parameters END END AS j
  FROM task_requests
  WHERE start_time >= 1798761600000 - 180 * 86400000::BIGINT AND start_time < 1798761600000
    AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), p AS (
  SELECT taskid, output_formats
  FROM task_production
  WHERE start_time >= 1798761600000 - 180 * 86400000::BIGINT AND start_time < 1798761600000
    AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
), u AS (
  SELECT taskid, taskname, endtime - starttime AS duration
  FROM task_runs
  WHERE starttime >= 1798761600000 - 180 * 86400000::BIGINT AND starttime < 1798761600000
    AND endtime IS NOT NULL
    AND status IN ('done', 'finished')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
)
SELECT r.taskid, u.duration,
  CASE WHEN strpos(u.taskname, '.') > 0 THEN split_part(u.taskname, '.', 1) END AS project,
  CASE WHEN length(u.taskname) - length(replace(u.taskname, '.', '')) >= 4
       THEN split_part(u.taskname, '.', 4) END AS productionstep,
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
  p.output_formats AS outputformats
FROM r JOIN p ON r.taskid = p.taskid JOIN u ON r.taskid = u.taskid
), lf AS (
  UNPIVOT (SELECT project, productionstep, username, workinggroup, prodsourcelabel, processingtype, architecture, transpath, transuses, corecount, ramunit, outputformats FROM tr) ON project, productionstep, username, workinggroup, prodsourcelabel, processingtype, architecture, transpath, transuses, corecount, ramunit, outputformats INTO NAME feature VALUE value
), d AS (
  SELECT feature, value, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT feature, value FROM lf WHERE value IS NOT NULL)
)
SELECT sc.taskid, sc.submittime, coalesce(CAST(sc.duration AS DOUBLE), 0.0) AS label,
  [CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'project' AND d.value = sc.project), (SELECT count(*) FROM d WHERE d.feature = 'project')) AS DOUBLE),
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'productionstep' AND d.value = sc.productionstep), (SELECT count(*) FROM d WHERE d.feature = 'productionstep')) AS DOUBLE),
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'username' AND d.value = sc.username), (SELECT count(*) FROM d WHERE d.feature = 'username')) AS DOUBLE),
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'workinggroup' AND d.value = sc.workinggroup), (SELECT count(*) FROM d WHERE d.feature = 'workinggroup')) AS DOUBLE),
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'prodsourcelabel' AND d.value = sc.prodsourcelabel), (SELECT count(*) FROM d WHERE d.feature = 'prodsourcelabel')) AS DOUBLE),
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'processingtype' AND d.value = sc.processingtype), (SELECT count(*) FROM d WHERE d.feature = 'processingtype')) AS DOUBLE),
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'architecture' AND d.value = sc.architecture), (SELECT count(*) FROM d WHERE d.feature = 'architecture')) AS DOUBLE),
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'transpath' AND d.value = sc.transpath), (SELECT count(*) FROM d WHERE d.feature = 'transpath')) AS DOUBLE),
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'transuses' AND d.value = sc.transuses), (SELECT count(*) FROM d WHERE d.feature = 'transuses')) AS DOUBLE),
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'corecount' AND d.value = sc.corecount), (SELECT count(*) FROM d WHERE d.feature = 'corecount')) AS DOUBLE),
   CASE WHEN sc.ramcount IS NULL OR sc.ramcount = 'None' THEN 0.0 ELSE CAST(sc.ramcount AS DOUBLE) END,
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'ramunit' AND d.value = sc.ramunit), (SELECT count(*) FROM d WHERE d.feature = 'ramunit')) AS DOUBLE),
   CASE WHEN sc.priority IS NULL OR sc.priority = 'None' THEN 0.0 ELSE CAST(sc.priority AS DOUBLE) END,
   CAST(coalesce((SELECT idx FROM d WHERE d.feature = 'outputformats' AND d.value = sc.outputformats), (SELECT count(*) FROM d WHERE d.feature = 'outputformats')) AS DOUBLE)] AS features
FROM sc
