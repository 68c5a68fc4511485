"""How students take part in their courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.functions import predicates, times
from lmstrail.operators import context, matching
from lmstrail.operators.lookups import left_lookup
from lmstrail.operators.neighbours import with_previous
from lmstrail.session import broadcast_like, materialize
from lmstrail.sources.tables import LmsTables


def build_last_academic_activity(tables: LmsTables, zone: str = times.DEFAULT_ZONE) -> DataFrame:
    """Per student and course, the last submission or participation.

    Withdrawn students are included. Work in a third-party tool is left out,
    since its time is only the grade's arrival; so are mere page views.
    """
    students = tables.enrollments.where(F.col("type") == context.ACTIVE_STUDENT[0]).select("user_id", "course_id").distinct()
    stored = tables.dimension("assignments")
    in_course = stored.where(F.col("context_type") == context.COURSE_CONTEXT).select(
        F.col("id").alias("_assignment"), F.col("context_id").alias("course_id")
    )
    submissions = matching.real_submissions(tables.submissions).where(~predicates.is_external_tool())
    handed_in = left_lookup(submissions, "assignment_id", broadcast_like(in_course, stored), "_assignment").select(
        "user_id", "course_id", F.col("submitted_at").alias("at")
    )
    took_part = tables.web_logs.where("participated = 1").select("user_id", "course_id", F.col("timestamp").alias("at"))
    last = (
        handed_in.unionByName(took_part)
        .where("user_id is not null and course_id is not null")
        .groupBy("user_id", "course_id")
        .agg(F.max("at").alias("last_at"))
    )
    return students.join(last, ["user_id", "course_id"], "left").select(
        "user_id", "course_id", "last_at", F.to_date(times.to_local("last_at", zone)).alias("last_date")
    )


def last_academic_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each student last took part academically in each course, if ever."""
    return build_last_academic_activity(LmsTables.from_dir(spark, tables_dir))


def build_study_time(tables: LmsTables, zone: str = times.DEFAULT_ZONE, longest_pause_s: int = 20 * 60) -> DataFrame:
    """Active microseconds per user, course and local week, from the time between requests.

    The time up to the next request counts for the course and week of the
    request before it, unless the pause is too long to be activity.
    """
    requests = materialize(
        tables.web_logs.where("user_id is not null and timestamp is not null")
        .groupBy("user_id", "timestamp")
        .agg(F.max("course_id").alias("course_id")),
        "requests_by_time",
    )
    steps = with_previous(requests, ["user_id"], F.date_trunc("hour", "timestamp"), ["timestamp"], ["timestamp", "course_id"])
    pause = times.distance_us("previous.timestamp", "timestamp")

    def spent(time, course, active):
        return F.struct(time.alias("at"), course.alias("course_id"), active.cast("long").alias("active_us"))

    earlier = spent(F.col("previous.timestamp"), F.col("previous.course_id"), pause)
    counted = F.when(pause <= longest_pause_s * 1_000_000, F.array(earlier)).otherwise(F.slice(F.array(earlier), 1, 0))
    every_request = F.array(spent(F.col("timestamp"), F.col("course_id"), F.lit(0)))
    week = F.to_date(F.date_trunc("week", times.to_local("at", zone)))
    return (
        steps.select("user_id", F.inline(F.concat(every_request, counted)))
        .groupBy("user_id", "course_id", week.alias("week_start"))
        .agg(F.sum("active_us").alias("active_us"))
    )


def study_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each user was active per course and week."""
    return build_study_time(LmsTables.from_dir(spark, tables_dir))
