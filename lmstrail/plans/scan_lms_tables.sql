-- Row counts of the nine platform relations.
SELECT 'lms_web_logs' AS table_name, count(*) AS rows FROM lms_web_logs
UNION ALL SELECT 'lms_submissions', count(*) FROM lms_submissions
UNION ALL SELECT 'lms_pseudonyms', count(*) FROM lms_pseudonyms
UNION ALL SELECT 'lms_assignments', count(*) FROM lms_assignments
UNION ALL SELECT 'lms_courses', count(*) FROM lms_courses
UNION ALL SELECT 'lms_enrollments', count(*) FROM lms_enrollments
UNION ALL SELECT 'lms_quizzes', count(*) FROM lms_quizzes
UNION ALL SELECT 'lms_conversations', count(*) FROM lms_conversations
UNION ALL SELECT 'lms_discussion_topics', count(*) FROM lms_discussion_topics
