-- The last submission or participation of every student in every course.
WITH acts AS (
  SELECT s.user_id, a.context_id AS course_id, s.submitted_at AS moment
  FROM lms_submissions s JOIN lms_assignments a ON a.id = s.assignment_id AND a.context_type = 'Course'
  WHERE s.workflow_state IN ('submitted', 'graded') AND s.submission_type IS NOT NULL
    AND lower(s.submission_type) NOT IN ('external_tool', 'basic_lti_launch')
  UNION ALL
  SELECT user_id, course_id, timestamp FROM lms_web_logs WHERE participated = 1
)
SELECT e.user_id, e.course_id, max(moment) AS last_at,
  CAST(max(moment) AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York' AS DATE) AS last_date
FROM (SELECT DISTINCT user_id, course_id FROM lms_enrollments WHERE type = 'StudentEnrollment') e
LEFT JOIN acts ON acts.user_id = e.user_id AND acts.course_id = e.course_id
GROUP BY e.user_id, e.course_id
