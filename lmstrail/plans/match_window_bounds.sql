-- Each real submission key with the inclusive band of explaining logs.
WITH real AS (
  SELECT * FROM lms_submissions
  WHERE workflow_state IN ('submitted', 'graded') AND submission_type IS NOT NULL
), keys AS (SELECT DISTINCT user_id, assignment_id, submitted_at FROM real)
SELECT user_id, assignment_id, submitted_at,
  submitted_at - INTERVAL 20 MINUTE AS low, submitted_at + INTERVAL 20 MINUTE AS high
FROM keys
