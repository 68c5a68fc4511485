-- Every real submission row with the match of its key.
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
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, assignment_id, submitted_at
    ORDER BY tier, distance_us, log_time NULLS LAST, remote_ip NULLS LAST, url NULLS LAST,
      http_method NULLS LAST, http_status NULLS LAST, controller NULLS LAST, action NULLS LAST,
      user_agent NULLS LAST, session_id NULLS LAST) AS rn
  FROM tiered
), best AS (
  SELECT k.user_id, k.assignment_id, k.submitted_at, r.log_time, r.remote_ip, r.url, r.session_id,
         r.http_method, r.http_status, r.controller, r.action, r.user_agent, r.distance_us,
         coalesce(r.tier, 3) AS match_tier
  FROM keys k
  LEFT JOIN ranked r
    ON r.rn = 1 AND r.user_id = k.user_id AND r.assignment_id = k.assignment_id
   AND r.submitted_at = k.submitted_at
)
SELECT s.user_id, s.assignment_id, s.attempt, s.submitted_at, s.workflow_state, s.submission_type, s.score,
  s.graded_at, b.log_time, b.remote_ip, b.url, b.distance_us, coalesce(b.match_tier, 3) AS match_tier
FROM real s LEFT JOIN best b
  ON b.user_id = s.user_id AND b.assignment_id = s.assignment_id AND b.submitted_at IS NOT DISTINCT FROM s.submitted_at
