-- Each distinct submission time as printed in a report.
SELECT DISTINCT submitted_at, coalesce(strftime(timezone('America/New_York', timezone('UTC', submitted_at)), '%m/%d/%Y at %I:%M %p'), '') AS text
FROM lms_submissions
