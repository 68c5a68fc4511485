"""Jobs over audit requests: parsing, validation, subjects and range counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.operators import ranges, scope
from lmstrail.sources.tables import LmsTables


def parse_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's start and end text parsed to wall-clock timestamps."""
    requests = LmsTables.from_dir(spark, tables_dir).requests
    return scope.parse_requests(requests).select("request_id", "start_wall", "end_wall")


def local_to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's parsed New York bounds as UTC instants."""
    requests = LmsTables.from_dir(spark, tables_dir).requests
    return scope.validate_requests(requests).select("request_id", "start_utc", "end_utc")


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request labelled valid or invalid, with UTC bounds and an error."""
    requests = LmsTables.from_dir(spark, tables_dir).requests
    return scope.validate_requests(requests).select("request_id", "valid", "start_utc", "end_utc", "error")


def filter_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's login resolved to the user ids it names."""
    t = LmsTables.from_dir(spark, tables_dir)
    return scope.filter_subject(t.requests, t.pseudonyms)


def filter_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid request, the log and submission rows in its UTC range.

    Counting uses prefix sums over per-minute counts (see
    :mod:`lmstrail.operators.ranges`), so many requests never pair with
    every row.
    """
    t = LmsTables.from_dir(spark, tables_dir)
    valid = scope.validate_requests(t.requests).where("valid").select("request_id", "start_utc", "end_utc")
    logs = ranges.count_in_ranges(t.web_logs, "timestamp", valid, "request_id", "start_utc", "end_utc", "log_rows")
    subs = ranges.count_in_ranges(
        t.submissions, "submitted_at", valid, "request_id", "start_utc", "end_utc", "submission_rows"
    )
    return valid.select("request_id").join(logs, "request_id", "left").join(subs, "request_id", "left").select(
        "request_id",
        F.coalesce("log_rows", F.lit(0)).cast("long").alias("log_rows"),
        F.coalesce("submission_rows", F.lit(0)).cast("long").alias("submission_rows"),
    )
