-- Each web request flagged as a submission route.
SELECT timestamp, user_id, url, web_application_controller, web_application_action, http_method,
  coalesce(web_application_controller IN ('submissions', 'assignment_submissions', 'quiz_submissions')
    AND web_application_action IN ('create', 'update', 'submit', 'finish', 'complete')
    AND http_method IN ('POST', 'PUT'), false) AS submit_route
FROM lms_web_logs
