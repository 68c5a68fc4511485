-- Per browser session and user: requests, IPs, first and last time.
SELECT session_id, user_id, count(*) AS requests,
  count(DISTINCT remote_ip) FILTER (WHERE remote_ip <> '') AS ips, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM lms_web_logs WHERE session_id IS NOT NULL GROUP BY session_id, user_id
