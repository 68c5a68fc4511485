-- Per valid request, log and submission rows in its half-open UTC range.
WITH parsed AS (
  SELECT request_id, username,
    regexp_replace(start_local, '^\s+|\s+$', '', 'g') AS s_txt,
    regexp_replace(end_local, '^\s+|\s+$', '', 'g') AS e_txt
  FROM lms_requests
),
walls AS (
  SELECT request_id, username,
    CASE WHEN regexp_full_match(s_txt, '(\d{4})-(\d{1,2})-(\d{1,2})([ T](\d{1,2}):(\d{1,2}):(\d{1,2}))?')
          AND coalesce(CAST(nullif(regexp_extract(s_txt, '[ T]\d{1,2}:\d{1,2}:(\d{1,2})$', 1), '') AS INTEGER), 0) < 60
         THEN try_strptime(
           regexp_extract(s_txt, '^(\d{4})', 1) || '-' || lpad(regexp_extract(s_txt, '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' ||
           lpad(regexp_extract(s_txt, '^\d{4}-\d{1,2}-(\d{1,2})', 1), 2, '0') || ' ' ||
           lpad(coalesce(nullif(regexp_extract(s_txt, '[ T](\d{1,2}):', 1), ''), '0'), 2, '0') || ':' ||
           lpad(coalesce(nullif(regexp_extract(s_txt, '[ T]\d{1,2}:(\d{1,2}):', 1), ''), '0'), 2, '0') || ':' ||
           lpad(coalesce(nullif(regexp_extract(s_txt, '[ T]\d{1,2}:\d{1,2}:(\d{1,2})$', 1), ''), '0'), 2, '0'),
           '%Y-%m-%d %H:%M:%S') END AS start_wall,
    CASE WHEN regexp_full_match(e_txt, '(\d{4})-(\d{1,2})-(\d{1,2})([ T](\d{1,2}):(\d{1,2}):(\d{1,2}))?')
          AND coalesce(CAST(nullif(regexp_extract(e_txt, '[ T]\d{1,2}:\d{1,2}:(\d{1,2})$', 1), '') AS INTEGER), 0) < 60
         THEN try_strptime(
           regexp_extract(e_txt, '^(\d{4})', 1) || '-' || lpad(regexp_extract(e_txt, '^\d{4}-(\d{1,2})', 1), 2, '0') || '-' ||
           lpad(regexp_extract(e_txt, '^\d{4}-\d{1,2}-(\d{1,2})', 1), 2, '0') || ' ' ||
           lpad(coalesce(nullif(regexp_extract(e_txt, '[ T](\d{1,2}):', 1), ''), '0'), 2, '0') || ':' ||
           lpad(coalesce(nullif(regexp_extract(e_txt, '[ T]\d{1,2}:(\d{1,2}):', 1), ''), '0'), 2, '0') || ':' ||
           lpad(coalesce(nullif(regexp_extract(e_txt, '[ T]\d{1,2}:\d{1,2}:(\d{1,2})$', 1), ''), '0'), 2, '0'),
           '%Y-%m-%d %H:%M:%S') END AS end_wall
  FROM parsed
),
validated AS (
  SELECT request_id, username, start_wall, end_wall,
    CASE WHEN timezone('America/New_York', timezone('UTC', start_wall + INTERVAL 4 HOUR)) = start_wall THEN start_wall + INTERVAL 4 HOUR ELSE start_wall + INTERVAL 5 HOUR END AS start_utc,
    CASE WHEN timezone('America/New_York', timezone('UTC', end_wall + INTERVAL 4 HOUR)) = end_wall THEN end_wall + INTERVAL 4 HOUR ELSE end_wall + INTERVAL 5 HOUR END AS end_utc,
    CASE WHEN start_wall IS NULL AND end_wall IS NULL THEN 'start and end do not parse'
         WHEN start_wall IS NULL THEN 'start does not parse'
         WHEN end_wall IS NULL THEN 'end does not parse'
         WHEN end_wall <= start_wall THEN 'end is not after start' END AS error
  FROM walls
),
valid AS (SELECT * FROM validated WHERE error IS NULL)
SELECT v.request_id,
  (SELECT count(*) FROM lms_web_logs l WHERE l.timestamp >= v.start_utc AND l.timestamp < v.end_utc) AS log_rows,
  (SELECT count(*) FROM lms_submissions s WHERE s.submitted_at >= v.start_utc AND s.submitted_at < v.end_utc) AS submission_rows
FROM valid v
