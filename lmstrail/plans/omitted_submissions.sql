-- Submission rows that no audit can report, with the first rule that leaves them out.
SELECT * FROM (
  SELECT s.user_id, s.assignment_id, s.attempt, s.submitted_at, s.workflow_state, s.submission_type,
    CASE
      WHEN s.workflow_state NOT IN ('submitted', 'graded') OR s.submission_type IS NULL THEN 'not_handed_in'
      WHEN s.submitted_at IS NULL THEN 'no_time'
      WHEN a.id IS NULL THEN 'no_assignment'
      WHEN a.context_type <> 'Course' THEN 'not_in_course'
      WHEN NOT EXISTS (SELECT 1 FROM lms_courses c WHERE c.id = a.context_id) THEN 'no_course'
      WHEN NOT EXISTS (
        SELECT 1 FROM lms_enrollments e
        WHERE e.user_id = s.user_id AND e.course_id = a.context_id
          AND e.type = 'StudentEnrollment' AND e.workflow_state = 'active') THEN 'not_active_student'
      WHEN NOT EXISTS (SELECT 1 FROM lms_pseudonyms p WHERE p.user_id = s.user_id) THEN 'no_login'
    END AS reason
  FROM lms_submissions s LEFT JOIN lms_assignments a ON a.id = s.assignment_id
) WHERE reason IS NOT NULL
