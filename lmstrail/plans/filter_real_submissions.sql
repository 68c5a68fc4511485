-- Submissions that were handed in: submitted or graded with a known type.
WITH real AS (
  SELECT * FROM lms_submissions
  WHERE workflow_state IN ('submitted', 'graded') AND submission_type IS NOT NULL
)
SELECT * FROM real
