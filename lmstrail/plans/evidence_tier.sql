-- Every band pair graded 1, 2 or 3; keys without logs get tier 3.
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
), scored AS (
  SELECT *,
    coalesce(log_assignment_id = assignment_id, false)
      OR coalesce(context_type = 'Assignment' AND context_id = assignment_id, false)
      OR coalesce(contains(url, '/assignments/' || CAST(assignment_id AS VARCHAR)), false) AS refers,
    coalesce(controller IN ('submissions', 'assignment_submissions', 'quiz_submissions')
      AND action IN ('create', 'update', 'submit', 'finish', 'complete')
      AND http_method IN ('POST', 'PUT'), false) AS submit_route,
    abs(date_diff('microsecond', submitted_at, log_time)) AS distance_us
  FROM pairs
),
tiered AS (
  SELECT *,
    CASE WHEN submit_route AND refers THEN 1
         WHEN coalesce(participated = 1, false) AND refers THEN 2
         ELSE 3 END AS tier
  FROM scored
)
SELECT k.user_id, k.assignment_id, k.submitted_at, t.log_time, t.url, coalesce(t.tier, 3) AS tier
FROM keys k LEFT JOIN tiered t
  ON t.user_id = k.user_id AND t.assignment_id = k.assignment_id AND t.submitted_at = k.submitted_at
