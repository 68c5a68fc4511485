-- Per course and New York day: requests, users and participations.
SELECT course_id, CAST(timezone('America/New_York', timezone('UTC', timestamp)) AS DATE) AS local_date, count(*) AS requests,
  count(DISTINCT user_id) AS users, count(*) FILTER (WHERE participated = 1) AS participations
FROM lms_web_logs WHERE course_id IS NOT NULL GROUP BY ALL
