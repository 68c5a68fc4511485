-- Hourly requests and distinct users per course.
SELECT course_id, date_trunc('hour', timestamp) AS hour_start, count(*) AS requests, count(DISTINCT user_id) AS users
FROM lms_web_logs WHERE course_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL
