-- One row per task: of its rows in each table the latest counts; unreadable parameters are null.
WITH q AS (
  SELECT * FROM task_requests QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY
    updated_time DESC NULLS LAST, taskname DESC NULLS LAST, status DESC NULLS LAST, submit_time DESC NULLS LAST,
    start_time DESC NULLS LAST, task_parameters DESC NULLS LAST) = 1
), p AS (
  SELECT * FROM task_production QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY
    taskname DESC NULLS LAST, status DESC NULLS LAST, submit_time DESC NULLS LAST, start_time DESC NULLS LAST,
    output_formats DESC NULLS LAST) = 1
), r AS (
  SELECT * FROM task_runs QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY
    endtime DESC NULLS LAST, taskname DESC NULLS LAST, status DESC NULLS LAST, workinggroup DESC NULLS LAST,
    creationdate DESC NULLS LAST, starttime DESC NULLS LAST) = 1
), ids AS (SELECT taskid FROM q UNION SELECT taskid FROM p UNION SELECT taskid FROM r)
SELECT taskid, coalesce(q.taskname, p.taskname, r.taskname) AS taskname,
  q.status AS request_status, p.status AS production_status, r.status AS run_status,
  coalesce(q.submit_time, p.submit_time) AS submit_time, r.starttime, r.endtime, r.workinggroup, p.output_formats,
  CASE WHEN json_valid(q.task_parameters) THEN
    CASE WHEN json_type(q.task_parameters) = 'OBJECT' THEN q.task_parameters END END AS task_parameters
FROM ids LEFT JOIN q USING (taskid) LEFT JOIN p USING (taskid) LEFT JOIN r USING (taskid)
