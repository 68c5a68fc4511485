-- Location of each distinct usable log IP, from the cache or the responses.
WITH geo_json AS (
  SELECT ip, provider, status, CASE WHEN json_valid(body) THEN body END AS jbody FROM lms_geo_responses
),
geo_norm AS (
  SELECT ip, provider,
    CASE WHEN provider = 'primary' THEN coalesce(status = 200 AND json_type(jbody) = 'OBJECT', false)
         ELSE coalesce(status = 200 AND json_type(jbody) = 'OBJECT'
                       AND json_type(jbody, '$.success') = 'BOOLEAN' AND json_extract_string(jbody, '$.success') = 'true', false)
    END AS accepted,
    jbody AS body
  FROM geo_json
),
geo_fields AS (
  SELECT ip, provider, accepted,
    CASE WHEN accepted THEN CASE WHEN provider = 'primary' THEN json_extract_string(body, '$.country') ELSE json_extract_string(body, '$.country_code') END END AS country,
    CASE WHEN accepted THEN json_extract_string(body, '$.region') END AS region,
    CASE WHEN accepted THEN json_extract_string(body, '$.city') END AS city,
    CASE WHEN accepted THEN CASE WHEN provider = 'primary' THEN json_extract_string(body, '$.org')
      WHEN json_type(body, '$.connection') = 'OBJECT'
      THEN coalesce(nullif(json_extract_string(body, '$.connection.isp'), ''), json_extract_string(body, '$.connection.org'))
      END END AS isp
  FROM geo_norm
),
resolved AS (
  SELECT i.ip,
    CASE WHEN p.accepted THEN p.country WHEN f.accepted THEN f.country END AS country,
    CASE WHEN p.accepted THEN p.region WHEN f.accepted THEN f.region END AS region,
    CASE WHEN p.accepted THEN p.city WHEN f.accepted THEN f.city END AS city,
    CASE WHEN p.accepted THEN p.isp WHEN f.accepted THEN f.isp END AS isp,
    CASE WHEN p.accepted THEN 'primary' WHEN f.accepted THEN 'fallback' END AS provider
  FROM (SELECT DISTINCT ip FROM lms_geo_responses) i
  LEFT JOIN geo_fields p ON p.ip = i.ip AND p.provider = 'primary'
  LEFT JOIN geo_fields f ON f.ip = i.ip AND f.provider = 'fallback'
),
log_ips AS (SELECT DISTINCT remote_ip AS ip FROM lms_web_logs WHERE remote_ip IS NOT NULL AND remote_ip <> ''),
located AS (
  SELECT ip, country, region, city, isp, provider FROM lms_geo_cache
  UNION ALL
  SELECT m.ip, r.country, r.region, r.city, r.isp, r.provider
  FROM log_ips m LEFT JOIN resolved r ON r.ip = m.ip
  WHERE m.ip NOT IN (SELECT ip FROM lms_geo_cache)
)
SELECT l.* FROM located l WHERE l.ip IN (SELECT ip FROM log_ips)
