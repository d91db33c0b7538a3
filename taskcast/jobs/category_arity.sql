-- Categories each categorical feature can take: distinct training values plus one.
WITH tr AS (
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
), s AS (
  SELECT * FROM (VALUES ('project', 0), ('productionstep', 1), ('username', 2), ('workinggroup', 3), ('prodsourcelabel', 4), ('processingtype', 5), ('architecture', 6), ('transpath', 7), ('transuses', 8), ('corecount', 9), ('ramunit', 11), ('outputformats', 13)) AS v(feature, slot)
)
SELECT s.feature, CAST(s.slot AS INTEGER) AS slot,
  CAST(coalesce((SELECT count(*) FROM d WHERE d.feature = s.feature), 0) + 1 AS INTEGER) AS arity
FROM s
