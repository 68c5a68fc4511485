-- Course-placed submissions, one row per active student enrollment.
WITH real AS (
  SELECT * FROM lms_submissions
  WHERE workflow_state IN ('submitted', 'graded') AND submission_type IS NOT NULL
), placed AS (
  SELECT s.*, a.title AS assignment, c.id AS course_id, c.sis_source_id AS course_sis_id, c.name AS course_name
  FROM real s
  JOIN lms_assignments a ON a.id = s.assignment_id AND a.context_type = 'Course'
  JOIN lms_courses c ON c.id = a.context_id
),
enrolled AS (
  SELECT p.* FROM placed p
  JOIN lms_enrollments e
    ON e.user_id = p.user_id AND e.course_id = p.course_id
   AND e.type = 'StudentEnrollment' AND e.workflow_state = 'active'
)
SELECT user_id, assignment_id, attempt, submitted_at, course_id FROM enrolled
