-- Every active student's assignments: first opened, handed in, and when.
WITH opened AS (
  SELECT user_id, coalesce(assignment_id, CASE WHEN web_application_context_type = 'Assignment' THEN web_application_context_id END,
      try_cast(regexp_extract(url, '/assignments/([0-9]+)', 1) AS BIGINT)) AS named, min(timestamp) AS opened_at
  FROM lms_web_logs WHERE http_method = 'GET' GROUP BY ALL
), handed AS (
  SELECT user_id, assignment_id, min(submitted_at) AS submitted_at
  FROM lms_submissions WHERE workflow_state IN ('submitted', 'graded') AND submission_type IS NOT NULL GROUP BY ALL
)
SELECT w.*, o.opened_at, h.user_id IS NOT NULL AS handed_in, h.submitted_at
FROM (
  SELECT DISTINCT e.user_id, e.course_id, a.id AS assignment_id
  FROM lms_enrollments e JOIN lms_assignments a ON a.context_id = e.course_id AND a.context_type = 'Course'
  JOIN lms_courses c ON c.id = e.course_id
  WHERE e.type = 'StudentEnrollment' AND e.workflow_state = 'active'
) w
LEFT JOIN opened o ON o.user_id = w.user_id AND o.named = w.assignment_id
LEFT JOIN handed h ON h.user_id = w.user_id AND h.assignment_id = w.assignment_id
