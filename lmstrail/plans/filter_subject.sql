-- Each request's login resolved to the user ids it names.
SELECT DISTINCT r.request_id, p.user_id
FROM lms_requests r JOIN lms_pseudonyms p ON p.unique_id = r.username
