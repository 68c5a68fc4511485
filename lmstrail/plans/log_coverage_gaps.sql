-- Stretches without any logged request, and the submissions that fall into them.
WITH times AS (SELECT DISTINCT timestamp AS moment FROM lms_web_logs WHERE timestamp IS NOT NULL),
gaps AS (
  SELECT lag(moment) OVER (ORDER BY moment) AS gap_start, moment AS gap_end FROM times
  UNION ALL SELECT max(moment), NULL FROM times
)
SELECT gap_start, gap_end, (
  SELECT count(*) FROM lms_submissions s
  WHERE s.workflow_state IN ('submitted', 'graded') AND s.submission_type IS NOT NULL AND s.submitted_at IS NOT NULL
    AND (g.gap_start IS NULL OR s.submitted_at > g.gap_start + INTERVAL 20 MINUTE)
    AND (g.gap_end IS NULL OR s.submitted_at < g.gap_end - INTERVAL 20 MINUTE)) AS submissions
FROM gaps g
WHERE gap_start IS NULL OR gap_end IS NULL OR gap_end - gap_start > INTERVAL 40 MINUTE
