-- Neighbouring requests of a user that lie too far apart for the time between them.
WITH bodies AS (
  SELECT ip, provider, CASE WHEN status = 200 AND json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT' THEN body END AS body
  FROM lms_geo_responses
), usable AS (
  SELECT ip, provider, body FROM bodies
  WHERE body IS NOT NULL AND (provider = 'primary'
    OR (json_type(body, '$.success') = 'BOOLEAN' AND json_extract_string(body, '$.success') = 'true'))
), chosen AS (
  SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY ip ORDER BY provider DESC) = 1
), placed AS (
  SELECT ip,
    try_cast(CASE WHEN provider = 'primary' THEN split_part(json_extract_string(body, '$.loc'), ',', 1)
      WHEN json_type(body, '$.latitude') NOT IN ('VARCHAR', 'NULL') THEN json_extract_string(body, '$.latitude') END AS DOUBLE) AS lat,
    try_cast(CASE WHEN provider = 'primary' THEN split_part(json_extract_string(body, '$.loc'), ',', 2)
      WHEN json_type(body, '$.longitude') NOT IN ('VARCHAR', 'NULL') THEN json_extract_string(body, '$.longitude') END AS DOUBLE) AS lon
  FROM chosen
), stops AS (
  SELECT DISTINCT l.user_id, l.timestamp AS moment, l.remote_ip AS ip, lat, lon
  FROM lms_web_logs l JOIN placed p ON p.ip = l.remote_ip
  WHERE l.user_id IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
), moves AS (
  SELECT user_id, lag(moment) OVER w AS from_time, lag(ip) OVER w AS from_ip, moment AS to_time, ip AS to_ip,
    2 * 6371 * asin(sqrt(least(1, sin(radians(lat - lag(lat) OVER w) / 2) ** 2
      + cos(radians(lat)) * cos(radians(lag(lat) OVER w)) * sin(radians(lon - lag(lon) OVER w) / 2) ** 2))) AS distance_km
  FROM stops WINDOW w AS (PARTITION BY user_id ORDER BY moment, ip)
)
SELECT * FROM moves
WHERE distance_km >= 100 AND distance_km > 1000 * date_diff('microsecond', from_time, to_time) / 3.6e9
