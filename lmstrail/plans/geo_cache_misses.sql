-- Usable log IPs with no cache entry.
SELECT DISTINCT remote_ip AS ip FROM lms_web_logs
WHERE remote_ip IS NOT NULL AND remote_ip <> '' AND remote_ip NOT IN (SELECT ip FROM lms_geo_cache)
