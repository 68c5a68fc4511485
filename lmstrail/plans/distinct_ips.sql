-- Distinct non-null log IPs with their row counts.
SELECT remote_ip AS ip, count(*) AS rows FROM lms_web_logs WHERE remote_ip IS NOT NULL GROUP BY remote_ip
