"""What an audit cannot show, and why: gaps in the logs and omitted submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.functions import predicates, times
from lmstrail.operators import context, matching
from lmstrail.operators.lookups import left_lookup
from lmstrail.operators.neighbours import with_previous
from lmstrail.operators.ranges import count_in_ranges
from lmstrail.session import broadcast_like, materialize
from lmstrail.sources.tables import LmsTables

FIRST_TIME = "timestamp_ntz'0001-01-01 00:00:00'"
LAST_TIME = "timestamp_ntz'9999-12-31 23:59:59.999999'"


def log_gaps(logs: DataFrame, tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """(gap_start, gap_end): the stretches longer than twice the tolerance
    between two successive log times, and those before the first and after the last.

    Times are first reduced to the earliest and latest of each slice as long as
    the tolerance, in which no gap can lie, so only slices are put in order.
    """
    slice_us = F.lit(tolerance_s * 1_000_000)
    slices = materialize(
        logs.where(F.col("timestamp").isNotNull())
        .groupBy(F.floor(times.epoch_micros("timestamp") / slice_us))
        .agg(F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")),
        "log_slices",
    ).select("first_at", "last_at")
    starts = with_previous(slices, [], F.to_date("first_at"), ["first_at"], ["last_at"])
    between = starts.select(F.col("previous.last_at").alias("gap_start"), F.col("first_at").alias("gap_end")).where(
        F.col("gap_start").isNull() | (F.col("gap_end") > times.shift_seconds("gap_start", 2 * tolerance_s))
    )
    after = slices.agg(F.max("last_at").alias("gap_start"))
    return between.unionByName(after.withColumn("gap_end", F.lit(None).cast("timestamp_ntz")))


def build_log_coverage_gaps(tables: LmsTables, tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS) -> DataFrame:
    """:func:`log_gaps` with the number of real submissions that no log can explain."""
    after_start = F.timestamp_add("MICROSECOND", F.lit(1), times.shift_seconds("gap_start", tolerance_s))
    gaps = materialize(log_gaps(tables.web_logs, tolerance_s), "log_gaps").select(
        F.struct("gap_start", "gap_end").alias("gap"),
        F.coalesce(after_start, F.expr(FIRST_TIME)).alias("start"),
        F.coalesce(times.shift_seconds("gap_end", -tolerance_s), F.expr(LAST_TIME)).alias("end"),
    )
    real = matching.real_submissions(tables.submissions)
    return count_in_ranges(real, "submitted_at", gaps, "gap", "start", "end", "submissions").select("gap.*", "submissions")


def log_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches without any logged request, where missing evidence says nothing about a student."""
    return build_log_coverage_gaps(LmsTables.from_dir(spark, tables_dir))


def build_omitted_submissions(tables: LmsTables) -> DataFrame:
    """Submission rows that no audit can report, each with the first rule that leaves it out."""
    stored, known = tables.dimension("assignments"), tables.dimension("courses")
    assignments = stored.select(F.col("id").alias("_assignment"), "context_type", "context_id")
    courses = known.select(F.col("id").alias("_course"), F.lit(True).alias("_has_course"))
    rows = left_lookup(tables.submissions, "assignment_id", broadcast_like(assignments, stored), "_assignment")
    rows = left_lookup(rows, "context_id", broadcast_like(courses, known), "_course")
    students = context.active_student_enrollments(tables.enrollments).select(
        "user_id", F.col("course_id").alias("context_id"), F.lit(True).alias("_student")
    )
    logins = tables.pseudonyms.select("user_id", F.lit(True).alias("_login")).distinct()
    rows = rows.join(students, ["user_id", "context_id"], "left").join(logins, "user_id", "left")
    reason = (
        F.when(~predicates.is_real_submission(), "not_handed_in")
        .when(F.col("submitted_at").isNull(), "no_time")
        .when(F.col("context_type").isNull(), "no_assignment")
        .when(F.col("context_type") != context.COURSE_CONTEXT, "not_in_course")
        .when(F.col("_has_course").isNull(), "no_course")
        .when(F.col("_student").isNull(), "not_active_student")
        .when(F.col("_login").isNull(), "no_login")
    )
    return rows.withColumn("reason", reason).where("reason is not null").select(
        "user_id", "assignment_id", "attempt", "submitted_at", "workflow_state", "submission_type", "reason"
    )


def omitted_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every submission record that no audit report can show, with the reason."""
    return build_omitted_submissions(LmsTables.from_dir(spark, tables_dir))
