-- Each distinct submission type with whether it runs in an external tool.
SELECT DISTINCT submission_type, coalesce(lower(submission_type) IN ('external_tool', 'basic_lti_launch'), false) AS external
FROM lms_submissions
