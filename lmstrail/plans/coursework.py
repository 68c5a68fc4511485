"""Work that is missing: submit requests without a submission, and assignments never handed in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.functions import predicates, times
from lmstrail.operators import context, matching
from lmstrail.session import broadcast_like
from lmstrail.sources.tables import LmsTables

REQUEST = ["user_id", "timestamp", "assignment_id", "http_status", "remote_ip", "url"]


def naming_requests(logs: DataFrame) -> DataFrame:
    """Requests of a user that name an assignment, with the one they name as ``assignment_id``."""
    return logs.withColumn("assignment_id", predicates.named_assignment()).where(
        "user_id is not null and assignment_id is not null"
    )


def build_lost_submissions(tables: LmsTables, tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """Submit requests with no real submission of their assignment within the tolerance.

    ``states`` lists what was recorded instead, such as an attempt that was deleted later.
    """
    work = F.struct("user_id", "assignment_id").alias("work")
    requests = naming_requests(tables.web_logs.where(predicates.is_submit_route())).select(*REQUEST).distinct()
    recorded = tables.submissions.select(
        work, "submitted_at", "workflow_state", predicates.is_real_submission().alias("real")
    ).distinct()
    nearby = matching.band_pairs(
        requests.select(work, "timestamp").distinct(), recorded, "work", "timestamp", "submitted_at", tolerance_s
    )
    found = nearby.groupBy("work", "timestamp").agg(
        F.max("real").alias("real"), F.array_sort(F.collect_set("workflow_state")).alias("states")
    )
    explained = requests.join(found.select("work.*", "timestamp", "real", "states"), REQUEST[:3], "left")
    return explained.where(~F.coalesce("real", F.lit(False))).select(
        *REQUEST, F.coalesce("states", F.array().cast("array<string>")).alias("states")
    )


def lost_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submit requests, failed ones included, that left no real submission."""
    return build_lost_submissions(LmsTables.from_dir(spark, tables_dir))


def build_coursework_status(tables: LmsTables) -> DataFrame:
    """For every active student and assignment of their courses: first opened, handed in, and when."""
    stored = tables.dimension("assignments")
    courses = tables.courses.select(F.col("id").alias("course_id"))
    assignments = stored.where(F.col("context_type") == context.COURSE_CONTEXT).select(
        F.col("id").alias("assignment_id"), F.col("context_id").alias("course_id")
    )
    students = context.active_student_enrollments(tables.enrollments).drop("enrollments")
    work = students.join(courses, "course_id", "left_semi").join(broadcast_like(assignments, stored), "course_id")
    opened = (
        naming_requests(tables.web_logs.where("http_method = 'GET'"))
        .groupBy("user_id", "assignment_id")
        .agg(F.min("timestamp").alias("opened_at"))
    )
    handed_in = (
        matching.real_submissions(tables.submissions)
        .groupBy("user_id", "assignment_id")
        .agg(F.min("submitted_at").alias("submitted_at"), F.lit(True).alias("handed_in"))
    )
    key = ["user_id", "assignment_id"]
    return work.join(opened, key, "left").join(handed_in, key, "left").select(
        "user_id", "course_id", "assignment_id", "opened_at",
        F.coalesce("handed_in", F.lit(False)).alias("handed_in"), "submitted_at",
    )


def coursework_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which assignments each active student opened, handed in, or did neither."""
    return build_coursework_status(LmsTables.from_dir(spark, tables_dir))
