"""Streaming submission matching.

Submissions and web requests arrive as two streams, merged into one tagged
stream. Each micro-batch hands its real submission keys and its log rows to
the incremental matcher, which upserts each key's best match; a log arriving
long after its submission still improves the match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.operators import matching
from lmstrail.operators.incremental import IncrementalMatcher
from lmstrail.session import work_dir
from lmstrail.sources.schemas import SUBMISSIONS, WEB_LOGS
from lmstrail.streaming.source import read_stream, run_to_end

_SUB_COLS = [f.name for f in SUBMISSIONS.fields]
_LOG_COLS = [f.name for f in WEB_LOGS.fields]


def tagged(subs: DataFrame, logs: DataFrame) -> DataFrame:
    """One stream carrying both inputs: a ``kind`` tag plus both row structs."""
    s = subs.select(F.lit("submission").alias("kind"), F.struct(*_SUB_COLS).alias("sub"),
                    F.lit(None).cast(WEB_LOGS).alias("log"))
    lg = logs.select(F.lit("log").alias("kind"), F.lit(None).cast(SUBMISSIONS).alias("sub"),
                     F.struct(*_LOG_COLS).alias("log"))
    return s.unionByName(lg)


def match_stream(spark: SparkSession, subs_path: str, logs_path: str, root: str,
                 files_per_batch: int | None = None) -> IncrementalMatcher:
    matcher = IncrementalMatcher(spark, f"{root}/state")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if matcher.done(batch_id):
            return
        subs = batch.where(F.col("kind") == "submission").select("sub.*")
        logs = batch.where(F.col("kind") == "log").select("log.*")
        keys = matching.submission_keys(matching.real_submissions(subs))
        matcher.apply(batch_id, keys, logs)

    stream = tagged(read_stream(spark, subs_path, SUBMISSIONS, files_per_batch),
                    read_stream(spark, logs_path, WEB_LOGS, files_per_batch))
    run_to_end(stream, handle, f"{root}/checkpoint")
    return matcher


def stream_submission_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best match per real submission key after both streams are read."""
    matcher = match_stream(spark, f"{tables_dir}/lms_submissions.parquet", f"{tables_dir}/lms_web_logs.parquet",
                           work_dir(spark, "stream_submission_match"))
    return matcher.current().select(
        *matching.KEY, "log_time", "remote_ip", "url", "distance_us", "match_tier"
    )
