-- Each submission paired with every login row of its user.
SELECT s.user_id, p.unique_id, s.assignment_id, s.attempt, s.submitted_at
FROM lms_submissions s JOIN lms_pseudonyms p ON p.user_id = s.user_id
