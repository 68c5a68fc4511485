-- The distinct web-request rows over all columns.
SELECT DISTINCT * FROM lms_web_logs
