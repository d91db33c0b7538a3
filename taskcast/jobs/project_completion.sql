-- Open tasks per project by the origin of their estimate, and when the last one ends.
WITH l AS (
  SELECT line_id, run_time, string_split(line, ',') AS f FROM prediction_lines WHERE strpos(line, ',') > 0
), p AS (
  SELECT line_id, run_time, CAST(trim(f[1]) AS BIGINT) AS taskid,
    CAST(trim(f[2]) AS DOUBLE) AS submittime, CAST(trim(f[3]) AS DOUBLE) AS prediction
  FROM l
), e AS (
  SELECT run_time, taskid, submittime,
    CAST(trunc((submittime + prediction) / 1000) AS BIGINT) AS eta_s
  FROM p
), r AS (
  SELECT run_time, taskid, arg_max(submittime, (submittime, eta_s)) AS submittime,
    arg_max(eta_s, (submittime, eta_s)) AS eta_s
  FROM e GROUP BY run_time, taskid
), m AS (
  SELECT taskid, arg_max(eta_s, run_time) AS eta_s FROM r GROUP BY taskid
), s AS (
  SELECT taskid, CAST(trunc(max(ttcr_timestamp) / 1000) AS BIGINT) AS stored_s
  FROM task_production GROUP BY taskid
), cur AS (
  SELECT * FROM task_requests
  QUALIFY row_number() OVER (PARTITION BY taskid ORDER BY updated_time DESC NULLS LAST,
    status DESC NULLS LAST, taskname DESC NULLS LAST) = 1
), t AS (
  SELECT CASE WHEN strpos(taskname, '.') > 0 THEN split_part(taskname, '.', 1) END AS project,
    m.eta_s, s.stored_s, coalesce(m.eta_s, s.stored_s) AS best
  FROM cur LEFT JOIN m ON m.taskid = cur.taskid LEFT JOIN s ON s.taskid = cur.taskid
  WHERE status IS NOT NULL AND status NOT IN ('aborted', 'done', 'finished', 'obsolete')
    AND (starts_with(taskname, 'data') OR starts_with(taskname, 'mc'))
)
SELECT project, count(*) AS n_open, count(eta_s) AS n_model,
  count(*) FILTER (WHERE eta_s IS NULL AND stored_s IS NOT NULL) AS n_threshold,
  count(*) FILTER (WHERE best IS NULL) AS n_none,
  count(*) FILTER (WHERE best < 1798761600) AS n_overdue,
  count(*) FILTER (WHERE best >= 1798761600 AND best < 1798761600 + 86400) AS n_due_day,
  max(best) AS last_eta_s
FROM t GROUP BY project
