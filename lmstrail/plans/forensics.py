"""Submission forensics: which web request best explains each submission.

For each valid audit request and its subject users, real submissions inside
the request's range are placed in their course (course assignments with an
existing course, users holding an active student enrollment there) and given
the best web request within the tolerance band: submit route first, then
participation, then any nearby request, and the nearest within a tier. The
match is computed once per distinct (user, assignment, time) key and joined
back to every row, so attempts sharing a key share a match. The matching log
may lie outside the request's range.

Row multiplicity follows the relational definition: one row per submission
row, qualifying enrollment row and (matching login rows) squared, since the
login is used both to find the user and to label the row. ``collapse_fanout``
gives one row per submission row instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.functions import times
from lmstrail.operators import context, geo, matching, scope
from lmstrail.session import is_broadcast, materialize_small
from lmstrail.sources.tables import LmsTables

TIMESTAMP_COLUMNS = ["timestamp_est", "graded_at", "log_time"]


def scoped_submissions(tables: LmsTables, validated: DataFrame) -> DataFrame:
    """Real submissions of each valid request's subjects inside its range."""
    subjects = scope.subject_scope(validated, tables.pseudonyms).select(
        "request_id", "username", "user_id", "start_utc", "end_utc", "login_rows"
    )
    real = matching.real_submissions(tables.submissions)
    return real.join(subjects, "user_id", "inner").where(
        (F.col("submitted_at") >= F.col("start_utc")) & (F.col("submitted_at") < F.col("end_utc"))
    )


def subject_logs(tables: LmsTables, validated: DataFrame, placed: DataFrame, tolerance_s: int) -> DataFrame:
    """Logs of the users that have placed submissions, time-bounded.

    The overall request range, padded by the tolerance, becomes a literal
    filter that reaches the Parquet scan; the semi-join keeps only subject
    users before the band join shuffles.
    """
    users = placed.select("user_id").distinct()
    if is_broadcast(placed):
        users = F.broadcast(users)
    bounds = scope.scope_bounds(validated.where("valid"), pad_seconds=tolerance_s)
    logs = scope.bounded(tables.web_logs, "timestamp", bounds)
    return logs.join(users, "user_id", "left_semi")


#: Result rows for each placed submission: one per enrollment row and pair of login rows.
COPIES = "enrollments * login_rows * login_rows"


def placed_submissions(tables: LmsTables, validated: DataFrame) -> DataFrame:
    """Scoped submissions in a course where their user is an active student."""
    subs = scoped_submissions(tables, validated)
    placed = context.course_context(subs, tables.assignments, tables.courses)
    return placed.join(context.active_student_enrollments(tables.enrollments), ["user_id", "course_id"], "inner")


def forensic_rows(
    tables: LmsTables,
    zone: str = times.DEFAULT_ZONE,
    tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS,
    strict_url: bool = False,
    collapse_fanout: bool = False,
) -> DataFrame:
    """Per-request submission rows with their match, all times still UTC."""
    validated = scope.validated_requests(tables.requests, zone)
    # It feeds both the match keys and the join-back, so it is written once.
    placed = materialize_small(placed_submissions(tables, validated), "placed_submissions")
    keys = matching.submission_keys(placed)
    logs = subject_logs(tables, validated, placed, tolerance_s)
    matches = matching.best_match(keys, logs, tolerance_s=tolerance_s, strict_url=strict_url)
    rows = matching.attach_best_match(placed, matches)
    if collapse_fanout:
        return rows
    rows = rows.withColumn("_copies", F.expr(COPIES))
    return context.replicate(rows, "_copies").drop("_copies")


def project_submissions(rows: DataFrame) -> DataFrame:
    """The 19 named forensic columns (times in UTC) after ``request_id``."""
    return rows.select(
        "request_id",
        F.col("submitted_at").alias("timestamp_est"),
        "username",
        "course_sis_id",
        "course_name",
        "assignment",
        "attempt",
        "workflow_state",
        "submission_type",
        "score",
        "graded_at",
        F.col("remote_ip").alias("ip_at_submit"),
        F.col("url").alias("url_at_submit"),
        "http_method",
        "http_status",
        "controller",
        "action",
        "user_agent",
        "log_time",
        "match_tier",
    )


def localize(frame: DataFrame, columns: list[str], zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Replace UTC instants by wall-clock time in ``zone``."""
    return frame.withColumns({c: times.to_local(c, zone) for c in columns if c in frame.columns})


def located_submissions(
    projected: DataFrame, locations: DataFrame, zone: str = times.DEFAULT_ZONE, small: bool = False
) -> DataFrame:
    """Add location after ``ip_at_submit`` and local times; keeps ``_utc``."""
    placed = geo.place_geo_columns(projected.withColumn("_utc", F.col("timestamp_est")), locations, small)
    return localize(placed, TIMESTAMP_COLUMNS, zone)


def forensic_result(
    tables: LmsTables,
    zone: str = times.DEFAULT_ZONE,
    tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS,
    strict_url: bool = False,
    collapse_fanout: bool = False,
) -> DataFrame:
    """The finished forensic rows, unordered, with the UTC time as ``_utc``."""
    projected = project_submissions(forensic_rows(tables, zone, tolerance_s, strict_url, collapse_fanout))
    projected = materialize_small(projected, "forensic_rows")
    small = is_broadcast(projected)
    locations = geo.lookup(
        geo.ips_to_locate(projected, "ip_at_submit"), tables.geo_cache, tables.geo_responses, small=small
    )
    return located_submissions(projected, locations, zone, small)


def build_submission_forensics(
    tables: LmsTables,
    zone: str = times.DEFAULT_ZONE,
    tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS,
    strict_url: bool = False,
    collapse_fanout: bool = False,
) -> DataFrame:
    """Forensic rows in UTC submission order per request.

    The order is a range-partitioned sort on (request_id, UTC time), so one
    huge request is spread over many partitions instead of one.
    """
    result = forensic_result(tables, zone, tolerance_s, strict_url, collapse_fanout)
    return result.orderBy(F.col("request_id"), F.col("_utc").asc_nulls_last()).drop("_utc")


def submission_forensics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per audit request, each real submission in range with its best web
    request, evidence tier, course context, local times and IP location."""
    return build_submission_forensics(LmsTables.from_dir(spark, tables_dir))


def project_submissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forensic rows before location and local time (UTC instants)."""
    return project_submissions(forensic_rows(LmsTables.from_dir(spark, tables_dir)))


STRICT_COLUMNS = [
    "request_id", "timestamp_est", "username", "course_name", "assignment", "attempt",
    "ip_at_submit", "url_at_submit", "log_time", "match_tier",
]
COLLAPSED_COLUMNS = [
    "request_id", "timestamp_est", "username", "course_name", "assignment", "attempt",
    "ip_at_submit", "log_time", "match_tier",
]


def strict_url_forensics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forensics where a url names an assignment only when the id is not
    followed by another digit."""
    return build_submission_forensics(LmsTables.from_dir(spark, tables_dir), strict_url=True).select(*STRICT_COLUMNS)


def collapsed_fanout_forensics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forensics with one row per qualifying submission row per request."""
    return build_submission_forensics(LmsTables.from_dir(spark, tables_dir), collapse_fanout=True).select(
        *COLLAPSED_COLUMNS
    )


# --- Institution-wide forensics -------------------------------------------------

def build_institution_forensics(
    tables: LmsTables,
    tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS,
    strict_url: bool = False,
) -> DataFrame:
    """Every placed real submission with its match, times in UTC.

    One row per submission row and qualifying enrollment row.
    """
    real = matching.real_submissions(tables.submissions)
    placed = context.course_context(real, tables.assignments, tables.courses)
    placed = context.join_active_enrollment(placed, tables.enrollments)
    keys = matching.submission_keys(placed)
    matches = matching.best_match(keys, tables.web_logs, tolerance_s=tolerance_s, strict_url=strict_url)
    rows = matching.attach_best_match(placed, matches)
    return rows.select(
        "user_id", "assignment_id", "attempt", "submitted_at", "workflow_state", "submission_type",
        "score", "graded_at", "course_id",
        F.col("remote_ip").alias("ip_at_submit"),
        F.col("url").alias("url_at_submit"),
        "http_method", "http_status", "controller", "action", "user_agent", "log_time",
        "distance_us", "match_tier",
    )


def institution_forensics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submission forensics for every user at once, without logins or range."""
    return build_institution_forensics(LmsTables.from_dir(spark, tables_dir))
