-- Quiz attempts, cut after each finish and at pauses of more than a day, with the pages opened elsewhere meanwhile.
WITH logs AS (
  SELECT DISTINCT * FROM lms_web_logs WHERE user_id IS NOT NULL
), events AS (
  SELECT *, web_application_controller IN ('submissions', 'assignment_submissions', 'quiz_submissions')
    AND web_application_action IN ('create', 'update', 'submit', 'finish', 'complete') AND http_method IN ('POST', 'PUT') AS finish
  FROM logs WHERE quiz_id IS NOT NULL
), moments AS (
  SELECT user_id, quiz_id, timestamp, coalesce(bool_or(finish), false) AS finish,
    count(*) FILTER (web_application_action = 'record_answer') AS answers, list(remote_ip) FILTER (remote_ip <> '') AS ips
  FROM events WHERE finish OR web_application_action = 'record_answer' GROUP BY ALL
), marked AS (
  SELECT *, coalesce(lag(finish) OVER w OR timestamp > lag(timestamp) OVER w + INTERVAL 24 HOUR, true) AS begins
  FROM moments WINDOW w AS (PARTITION BY user_id, quiz_id ORDER BY timestamp)
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY user_id, quiz_id ORDER BY timestamp) AS attempt FROM marked
), attempts AS (
  SELECT user_id, quiz_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, bool_or(finish) AS finished,
    sum(answers)::BIGINT AS answers, coalesce(list_sort(list_distinct(flatten(list(ips) FILTER (ips IS NOT NULL)))), []) AS ips
  FROM numbered GROUP BY user_id, quiz_id, attempt
)
SELECT a.*, (SELECT count(*) FROM logs l WHERE l.user_id = a.user_id AND l.timestamp BETWEEN a.started_at AND a.ended_at
    AND l.http_method = 'GET' AND l.quiz_id IS DISTINCT FROM a.quiz_id) AS elsewhere
FROM attempts a
