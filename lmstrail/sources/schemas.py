"""Declared schemas of the platform relations and of the audit results.

Identifiers are 64-bit integers, flags and small counts are 32-bit integers,
and every timestamp is ``TIMESTAMP_NTZ`` holding UTC. Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}


def struct(spec: str) -> T.StructType:
    """Build a StructType from ``"name type, name type, ..."`` text."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


WEB_LOGS = struct(
    "timestamp timestamp_ntz, user_id bigint, remote_ip string, user_agent string, "
    "http_method string, http_status int, session_id string, url string, "
    "web_application_controller string, web_application_action string, "
    "web_application_context_type string, web_application_context_id bigint, "
    "assignment_id bigint, quiz_id bigint, conversation_id bigint, "
    "discussion_id bigint, course_id bigint, participated int"
)
SUBMISSIONS = struct(
    "user_id bigint, assignment_id bigint, attempt int, submitted_at timestamp_ntz, "
    "workflow_state string, submission_type string, score double, graded_at timestamp_ntz"
)
PSEUDONYMS = struct("user_id bigint, unique_id string")
COURSES = struct("id bigint, sis_source_id string, name string")
ASSIGNMENTS = struct("id bigint, title string, context_type string, context_id bigint")
QUIZZES = struct("id bigint, title string")
DISCUSSION_TOPICS = struct("id bigint, title string")
CONVERSATIONS = struct("id bigint, subject string")
ENROLLMENTS = struct("user_id bigint, course_id bigint, type string, workflow_state string")
GEO_RESPONSES = struct("ip string, provider string, status int, body string")
GEO_CACHE = struct(
    "ip string, country string, region string, city string, isp string, provider string"
)
REQUESTS = struct("request_id string, username string, start_local string, end_local string")

# Relation name -> declared schema. The nine platform relations come first.
RELATIONS: dict[str, T.StructType] = {
    "web_logs": WEB_LOGS,
    "submissions": SUBMISSIONS,
    "pseudonyms": PSEUDONYMS,
    "assignments": ASSIGNMENTS,
    "courses": COURSES,
    "enrollments": ENROLLMENTS,
    "quizzes": QUIZZES,
    "conversations": CONVERSATIONS,
    "discussion_topics": DISCUSSION_TOPICS,
    "geo_responses": GEO_RESPONSES,
    "geo_cache": GEO_CACHE,
    "requests": REQUESTS,
}
PLATFORM_RELATIONS = list(RELATIONS)[:9]

GEO_FIELDS = ["country", "region", "city", "isp"]

# Result column orders (after the leading request_id).
ACTIVITY_COLUMNS = [
    "timestamp_est", "username", "ip", "user_agent", "http_method", "http_status",
    "session_id", "url", "controller", "action", "context_type", "context_id",
    "discussion_topic", "conversation_subject", "assignment", "quiz",
    "course_sis_id", "course_name",
]
SUBMISSION_COLUMNS = [
    "timestamp_est", "username", "course_sis_id", "course_name", "assignment",
    "attempt", "workflow_state", "submission_type", "score", "graded_at",
    "ip_at_submit", "url_at_submit", "http_method", "http_status", "controller",
    "action", "user_agent", "log_time", "match_tier",
]
SUMMARY_LINE = struct("request_id string, line_no int, kind string, level int, style string, text string")
