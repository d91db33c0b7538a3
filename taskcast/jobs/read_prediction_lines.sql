-- Prediction lines as typed rows; comma-free lines are skipped.
WITH l AS (
  SELECT line_id, run_time, string_split(line, ',') AS f FROM prediction_lines WHERE strpos(line, ',') > 0
), p AS (
  SELECT line_id, run_time, CAST(trim(f[1]) AS BIGINT) AS taskid,
    CAST(trim(f[2]) AS DOUBLE) AS submittime, CAST(trim(f[3]) AS DOUBLE) AS prediction
  FROM l
)
SELECT * FROM p
