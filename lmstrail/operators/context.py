"""Joins that place facts in their course and label web requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmstrail.operators.lookups import left_lookup
from lmstrail.session import broadcast_like

COURSE_CONTEXT = "Course"
ACTIVE_STUDENT = ("StudentEnrollment", "active")


def course_context(submissions: DataFrame, assignments: DataFrame, courses: DataFrame) -> DataFrame:
    """Submission -> assignment -> course, only for course assignments.

    Adds ``assignment`` (title), ``course_id``, ``course_sis_id`` and
    ``course_name``. Submissions to missing assignments, to non-course
    contexts or to missing courses are dropped.
    """
    a = assignments.where(F.col("context_type") == COURSE_CONTEXT).select(
        F.col("id").alias("assignment_id"), F.col("title").alias("assignment"), F.col("context_id").alias("course_id")
    )
    c = courses.select(
        F.col("id").alias("course_id"), F.col("sis_source_id").alias("course_sis_id"), F.col("name").alias("course_name")
    )
    return submissions.join(a, "assignment_id", "inner").join(c, "course_id", "inner")


def active_student_enrollments(enrollments: DataFrame) -> DataFrame:
    """(user_id, course_id, enrollments): qualifying enrollment rows per pair.

    Pre-aggregating keeps the join unique on its key; the count restores the
    one-row-per-enrollment multiplicity where it is wanted.
    """
    kind, state = ACTIVE_STUDENT
    return (
        enrollments.where((F.col("type") == kind) & (F.col("workflow_state") == state))
        .groupBy("user_id", "course_id")
        .agg(F.count(F.lit(1)).alias("enrollments"))
    )


def replicate(df: DataFrame, copies: str) -> DataFrame:
    """Repeat each row ``copies`` times (a positive integer column)."""
    return df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).drop("_copy")


def join_active_enrollment(placed: DataFrame, enrollments: DataFrame, one_row: bool = False) -> DataFrame:
    """Keep rows whose user is an active student of the course.

    One output row per qualifying enrollment row, or one per input row with
    ``one_row``.
    """
    enrolled = active_student_enrollments(enrollments)
    joined = placed.join(enrolled, ["user_id", "course_id"], "inner")
    if one_row:
        return joined.drop("enrollments")
    return replicate(joined, "enrollments").drop("enrollments")


DIMENSIONS = [
    # (log id column, relation, relation label column, output name)
    ("discussion_id", "discussion_topics", "title", "discussion_topic"),
    ("conversation_id", "conversations", "subject", "conversation_subject"),
    ("assignment_id", "assignments", "title", "assignment"),
    ("quiz_id", "quizzes", "title", "quiz"),
]


def join_log_dimensions(logs: DataFrame, tables) -> DataFrame:
    """Label each web request; null or dangling ids give null labels.

    Dimension ids are unique, so rows are never dropped or multiplied.
    """
    out = logs
    for id_col, relation, label, name in DIMENSIONS:
        dim = tables.dimension(relation)
        labels = dim.select(F.col("id").alias(f"_{name}_id"), F.col(label).alias(name))
        out = left_lookup(out, id_col, broadcast_like(labels, dim), f"_{name}_id")
    dim = tables.dimension("courses")
    courses = dim.select(
        F.col("id").alias("_course_key"), F.col("sis_source_id").alias("course_sis_id"), F.col("name").alias("course_name")
    )
    return left_lookup(out, "course_id", broadcast_like(courses, dim), "_course_key")
