-- Every real submission key paired with each same-user log within 20 minutes, unmatched keys kept.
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
SELECT k.user_id, k.assignment_id, k.submitted_at, p.log_time, p.remote_ip, p.url, p.session_id, p.http_method,
  p.http_status, p.user_agent, p.controller, p.action, p.context_type, p.context_id, p.log_assignment_id, p.participated
FROM keys k LEFT JOIN pairs p
  ON p.user_id = k.user_id AND p.assignment_id = k.assignment_id AND p.submitted_at = k.submitted_at
