-- Submit requests without a real submission of their assignment within twenty minutes.
WITH requests AS (
  SELECT DISTINCT user_id, timestamp, coalesce(assignment_id, CASE WHEN web_application_context_type = 'Assignment' THEN web_application_context_id END,
      try_cast(regexp_extract(url, '/assignments/([0-9]+)', 1) AS BIGINT)) AS assignment_id, http_status, remote_ip, url
  FROM lms_web_logs
  WHERE user_id IS NOT NULL
    AND web_application_controller IN ('submissions', 'assignment_submissions', 'quiz_submissions')
    AND web_application_action IN ('create', 'update', 'submit', 'finish', 'complete') AND http_method IN ('POST', 'PUT')
), nearby AS (
  SELECT r.user_id, r.timestamp, r.assignment_id,
    bool_or(s.workflow_state IN ('submitted', 'graded') AND s.submission_type IS NOT NULL) AS was_real,
    list_sort(list_distinct(list(s.workflow_state))) AS states
  FROM requests r JOIN lms_submissions s ON s.user_id = r.user_id AND s.assignment_id = r.assignment_id
    AND s.submitted_at BETWEEN r.timestamp - INTERVAL 20 MINUTE AND r.timestamp + INTERVAL 20 MINUTE
  GROUP BY ALL
)
SELECT r.*, coalesce(n.states, []) AS states
FROM requests r LEFT JOIN nearby n USING (user_id, timestamp, assignment_id)
WHERE r.assignment_id IS NOT NULL AND NOT coalesce(n.was_real, false)
