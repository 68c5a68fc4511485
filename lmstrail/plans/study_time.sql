-- Active time per user, course and New York week, from pauses of at most twenty minutes.
WITH requests AS (
  SELECT user_id, timestamp AS moment, max(course_id) AS course_id
  FROM lms_web_logs WHERE user_id IS NOT NULL GROUP BY ALL
), pauses AS (
  SELECT *, date_diff('microsecond', moment, lead(moment) OVER (PARTITION BY user_id ORDER BY moment)) AS pause FROM requests
)
SELECT user_id, course_id,
  CAST(date_trunc('week', moment AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York') AS DATE) AS week_start,
  CAST(sum(CASE WHEN pause <= 1200000000 THEN pause ELSE 0 END) AS BIGINT) AS active_us
FROM pauses GROUP BY ALL
