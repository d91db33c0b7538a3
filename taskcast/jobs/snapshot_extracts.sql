-- Rows each Avro snapshot of the training sources holds: the filtered rows of its source.
SELECT 'task_requests' AS source, count(*) AS rows FROM task_requests
WHERE start_time >= 1798761600000 - 180 * 86400000::BIGINT AND start_time < 1798761600000
  AND status IN ('done', 'finished') AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
UNION ALL
SELECT 'task_production', count(*) FROM task_production
WHERE start_time >= 1798761600000 - 180 * 86400000::BIGINT AND start_time < 1798761600000
  AND status IN ('done', 'finished') AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
UNION ALL
SELECT 'task_runs', count(*) FROM task_runs
WHERE starttime >= 1798761600000 - 180 * 86400000::BIGINT AND starttime < 1798761600000
  AND endtime IS NOT NULL
  AND status IN ('done', 'finished') AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
