-- Absolute gap of each candidate pair in microseconds and seconds.
WITH real AS (
  SELECT * FROM lms_submissions
  WHERE workflow_state IN ('submitted', 'graded') AND submission_type IS NOT NULL
), keys AS (SELECT DISTINCT user_id, assignment_id, submitted_at FROM real), pairs AS (
  SELECT k.user_id, k.assignment_id, k.submitted_at,
         l.timestamp AS log_time, l.remote_ip, l.url, l.session_id, l.http_method, l.http_status,
         l.user_agent, l.web_application_controller AS controller, l.web_application_action AS action,
         l.web_application_context_type AS context_type, l.web_application_context_id AS context_id,
         l.assignment_id AS log_assignment_id, l.participated
  FROM keys k
  JOIN lms_web_logs l
    ON l.user_id = k.user_id
   AND l.timestamp BETWEEN k.submitted_at - INTERVAL 20 MINUTE AND k.submitted_at + INTERVAL 20 MINUTE
)
SELECT user_id, assignment_id, submitted_at, log_time,
  abs(date_diff('microsecond', submitted_at, log_time)) AS distance_us,
  abs(date_diff('microsecond', submitted_at, log_time)) / 1e6 AS distance_s
FROM pairs
