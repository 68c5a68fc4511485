"""The steps of submission matching as jobs over all users and all time.

These expose each stage of the tiered nearest-event match (candidates,
evidence, ranking, winner) and the joins that place submissions in courses,
so every stage can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.functions import predicates, times
from lmstrail.operators import context, matching
from lmstrail.sources.tables import LmsTables

KEY = matching.KEY


def _keys_and_logs(spark: SparkSession, tables_dir: str):
    t = LmsTables.from_dir(spark, tables_dir)
    keys = matching.submission_keys(matching.real_submissions(t.submissions))
    return t, keys, matching.log_candidates(t.web_logs)


def filter_real_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions that were handed in: submitted or graded, with a type."""
    return matching.real_submissions(LmsTables.from_dir(spark, tables_dir).submissions)


def is_submit_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web request flagged as a submission route or not."""
    logs = LmsTables.from_dir(spark, tables_dir).web_logs
    return logs.select(
        "timestamp", "user_id", "url", "web_application_controller", "web_application_action", "http_method",
        predicates.is_submit_route().alias("submit_route"),
    )


def match_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each real submission key with the inclusive band of explaining logs."""
    _, keys, _ = _keys_and_logs(spark, tables_dir)
    return matching.window_bounds(keys)


def _pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, keys, logs = _keys_and_logs(spark, tables_dir)
    return matching.band_pairs(keys, logs)


def band_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (key, same-user log within the band) pair, plus unmatched keys."""
    t, keys, _ = _keys_and_logs(spark, tables_dir)
    pairs = matching.band_join_all(keys, t.web_logs)
    return pairs.select(
        *KEY, "log_time", "remote_ip", "url", "session_id", "http_method", "http_status", "user_agent",
        "controller", "action", "context_type", "context_id", "log_assignment_id", "participated",
    )


def time_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Absolute gap of each candidate pair in microseconds and seconds."""
    pairs = _pairs(spark, tables_dir)
    d = times.distance_us("log_time", "submitted_at")
    return pairs.select(*KEY, "log_time", d.alias("distance_us"), (d / F.lit(1e6)).alias("distance_s"))


def url_mentions_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each candidate's url names the assignment, loosely and strictly."""
    pairs = _pairs(spark, tables_dir)
    return pairs.select(
        *KEY, "log_time", "url",
        predicates.url_mentions_assignment("url", "assignment_id").alias("mentions"),
        predicates.url_mentions_assignment("url", "assignment_id", strict=True).alias("strict"),
    )


def refers_to_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each candidate refers to the assignment by id, context or url."""
    pairs = _pairs(spark, tables_dir)
    return pairs.select(*KEY, "log_time", "url", predicates.refers_to_assignment("assignment_id").alias("refers"))


def evidence_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every band pair graded 1, 2 or 3; keys without logs get tier 3."""
    t, keys, _ = _keys_and_logs(spark, tables_dir)
    scored = matching.with_evidence(matching.band_join_all(keys, t.web_logs))
    return scored.select(*KEY, "log_time", "url", "tier")


def rank_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's candidates numbered from best to worst evidence."""
    t, keys, _ = _keys_and_logs(spark, tables_dir)
    scored = matching.with_evidence(matching.band_join_all(keys, t.web_logs))
    # rows alike in these columns look the same in the result, so the other texts need not be shuffled
    ranked = matching.rank_candidates(scored, [*KEY, "_bucket"], ["log_time", "remote_ip", "url"])
    return ranked.select(*KEY, "log_time", "url", "tier", "distance_us", F.col("rn").cast("int").alias("rn"))


def best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tiered nearest-event match of every real submission key."""
    t, keys, _ = _keys_and_logs(spark, tables_dir)
    m = matching.best_match(keys, t.web_logs)
    return m.select(
        *KEY, "log_time", "remote_ip", "url", "session_id", "http_method", "http_status", "controller",
        "action", "user_agent", "distance_us", "match_tier",
    )


def attach_best_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every real submission row with the match of its key."""
    t = LmsTables.from_dir(spark, tables_dir)
    real = matching.real_submissions(t.submissions)
    m = matching.best_match(matching.submission_keys(real), t.web_logs)
    rows = matching.attach_best_match(real, m)
    return rows.select(
        "user_id", "assignment_id", "attempt", "submitted_at", "workflow_state", "submission_type", "score",
        "graded_at", "log_time", "remote_ip", "url", "distance_us", "match_tier",
    )


def join_identity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each submission paired with every login row of its user."""
    t = LmsTables.from_dir(spark, tables_dir)
    return t.submissions.join(t.pseudonyms, "user_id", "inner").select(
        "user_id", "unique_id", "assignment_id", "attempt", "submitted_at"
    )


def join_course_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real submissions placed in their course through course assignments."""
    t = LmsTables.from_dir(spark, tables_dir)
    placed = context.course_context(matching.real_submissions(t.submissions), t.assignments, t.courses)
    return placed.select(
        "user_id", "assignment_id", "attempt", "submitted_at", "assignment", "course_id", "course_sis_id", "course_name"
    )


def join_active_enrollment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course-placed submissions, one row per active student enrollment."""
    t = LmsTables.from_dir(spark, tables_dir)
    placed = context.course_context(matching.real_submissions(t.submissions), t.assignments, t.courses)
    return context.join_active_enrollment(placed, t.enrollments).select(
        "user_id", "assignment_id", "attempt", "submitted_at", "course_id"
    )
