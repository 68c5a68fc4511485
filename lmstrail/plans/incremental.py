"""Keeping institution forensics current as batches of data arrive.

Batches of submission rows and web-log rows are merged one at a time (in any
cut: a log may arrive long after the submission it explains). Submissions are
kept in an append-only store and matches are maintained by
:class:`~lmstrail.operators.incremental.IncrementalMatcher`. The target is
read as the merge of all committed batches, so a batch that improves a key's
evidence replaces its earlier match, and a restart resumes after the last
batch whose every stage committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmstrail.operators import context, matching
from lmstrail.operators.incremental import IncrementalMatcher
from lmstrail.sources.schemas import SUBMISSIONS
from lmstrail.sources.store import BATCH_COLUMN, BatchStore
from lmstrail.sources.tables import LmsTables

TARGET_KEY = ["user_id", "assignment_id", "submitted_at", "attempt", "course_id"]
TARGET_COLUMNS = [
    "user_id", "assignment_id", "attempt", "submitted_at", "course_id", "workflow_state",
    "submission_type", "score", "ip_at_submit", "log_time", "distance_us", "match_tier",
]


class IncrementalForensics:
    """A forensics target over batches; dimensions come from ``tables``."""

    def __init__(self, spark: SparkSession, root: str, tables: LmsTables):
        self.spark = spark
        self.tables = tables
        self.submissions = BatchStore(spark, f"{root.rstrip('/')}/submissions", SUBMISSIONS)
        self.matcher = IncrementalMatcher(spark, f"{root.rstrip('/')}/match")

    def committed_batches(self) -> list[int]:
        return self.matcher.best.committed_ids()

    def apply(self, batch_id: int, submissions: DataFrame, logs: DataFrame) -> None:
        """Merge one batch; a batch already merged is skipped."""
        if self.matcher.done(batch_id):
            return
        self.submissions.commit(submissions, batch_id)
        stored = self.submissions.read().where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)
        keys = matching.submission_keys(matching.real_submissions(stored))
        self.matcher.apply(batch_id, keys, logs)

    def target(self) -> DataFrame:
        """One row per (user, assignment, time, attempt, course) with its match."""
        real = matching.real_submissions(self.submissions.read().drop(BATCH_COLUMN))
        placed = context.course_context(real, self.tables.assignments, self.tables.courses)
        placed = context.join_active_enrollment(placed, self.tables.enrollments, one_row=True)
        rows = matching.attach_best_match(placed, self.matcher.current()).select(
            *[c if c != "ip_at_submit" else F.col("remote_ip").alias("ip_at_submit") for c in TARGET_COLUMNS]
        )
        pick = Window.partitionBy(*TARGET_KEY).orderBy(
            F.col("workflow_state").asc_nulls_last(),
            F.col("submission_type").asc_nulls_last(),
            F.col("score").desc_nulls_last(),
        )
        return rows.withColumn("_rn", F.row_number().over(pick)).where("_rn = 1").drop("_rn")


def run_batches(forensics: IncrementalForensics, batches) -> DataFrame:
    """Merge ``(batch_id, submissions, logs)`` batches in order; return the target."""
    for batch_id, subs, logs in batches:
        forensics.apply(batch_id, subs, logs)
    return forensics.target()
