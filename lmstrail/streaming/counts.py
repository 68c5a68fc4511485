"""Hourly per-course request counts from a log stream, exact for late rows.

Each micro-batch commits two partial aggregates under its batch id: request
counts per (course, hour) and the distinct (course, hour, user) triples.
Reading sums the counts and counts distinct users over all batches, so a row
arriving days late lands in its own hour and nothing is counted twice after
a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.session import work_dir
from lmstrail.sources.schemas import WEB_LOGS, struct
from lmstrail.sources.store import BatchStore
from lmstrail.streaming.source import read_stream, run_to_end

COUNTS = struct("course_id bigint, hour_start timestamp_ntz, requests bigint")
USERS = struct("course_id bigint, hour_start timestamp_ntz, user_id bigint")


def hour_of(c: str):
    # hour_start stays a zone-free UTC clock hour
    return F.date_trunc("hour", F.col(c)).cast("timestamp_ntz")


def count_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None):
    counts = BatchStore(spark, f"{root}/counts", COUNTS)
    users = BatchStore(spark, f"{root}/users", USERS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("course_id").isNotNull() & F.col("timestamp").isNotNull()).select(
            "course_id", hour_of("timestamp").alias("hour_start"), "user_id"
        )
        counts.commit(rows.groupBy("course_id", "hour_start").agg(F.count(F.lit(1)).alias("requests")), batch_id)
        users.commit(rows.where(F.col("user_id").isNotNull()).distinct(), batch_id)

    run_to_end(read_stream(spark, source, WEB_LOGS, files_per_batch), handle, f"{root}/checkpoint")
    return counts, users


def hourly_counts(counts: BatchStore, users: BatchStore) -> DataFrame:
    c = counts.read().groupBy("course_id", "hour_start").agg(F.sum("requests").cast("long").alias("requests"))
    u = users.read().groupBy("course_id", "hour_start").agg(F.count_distinct("user_id").alias("users"))
    return c.join(u, ["course_id", "hour_start"], "left").select(
        "course_id", "hour_start", "requests", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users")
    )


def stream_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests and distinct users per course from the log stream."""
    counts, users = count_stream(spark, f"{tables_dir}/lms_web_logs.parquet", work_dir(spark, "stream_activity_counts"))
    return hourly_counts(counts, users)
