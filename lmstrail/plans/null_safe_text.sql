-- Assignment titles as printed in reports.
SELECT id, coalesce(title, '') AS text FROM lms_assignments
