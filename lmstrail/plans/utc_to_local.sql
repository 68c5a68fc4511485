-- Each distinct submission time with its New York wall time.
SELECT DISTINCT submitted_at, timezone('America/New_York', timezone('UTC', submitted_at)) AS local FROM lms_submissions WHERE submitted_at IS NOT NULL
