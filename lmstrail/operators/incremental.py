"""Incremental best-match maintenance for arriving submissions and logs.

State lives in three append-only batch stores below one folder: submission
keys, matching log rows, and per-batch best candidates. For a new batch,
candidates are the best of all logs for the new keys, and the best of the new
logs for the keys of other batches, found without listing pairs; the batch's best candidate per key is committed. The
current match of a key is the best candidate over all batches, which is the
same as matching everything at once because "best" is a minimum over a
fixed order. Every stage of a batch commits atomically under the batch id, so
replaying a batch after a stop is a no-op for the stages already done and
recomputes the rest from committed data. Both halves of the candidate search
are restricted to the other side's time span (padded by the tolerance), so a
batch reads only the slice of history it can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lmstrail.functions import times
from lmstrail.operators import matching, scope
from lmstrail.sources.schemas import WEB_LOGS, struct
from lmstrail.sources.store import BATCH_COLUMN, BatchStore

KEY_SCHEMA = struct("user_id bigint, assignment_id bigint, submitted_at timestamp_ntz")
_LOG_TYPES = {f.name: f.dataType for f in WEB_LOGS.fields}
LOG_SCHEMA = T.StructType(
    [T.StructField("user_id", T.LongType())]
    + [T.StructField(dst, _LOG_TYPES[src]) for src, dst in matching.LOG_FIELDS.items()]
)
BEST_SCHEMA = struct(
    "user_id bigint, assignment_id bigint, submitted_at timestamp_ntz, log_time timestamp_ntz, "
    "remote_ip string, url string, session_id string, http_method string, http_status int, "
    "controller string, action string, user_agent string, distance_us bigint, tier int"
)


class IncrementalMatcher:
    """Best matches kept current across batches, stored below ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS,
        strict_url: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tolerance_s = tolerance_s
        self.strict_url = strict_url
        self.keys = BatchStore(spark, f"{self.root}/keys", KEY_SCHEMA)
        self.logs = BatchStore(spark, f"{self.root}/logs", LOG_SCHEMA)
        self.best = BatchStore(spark, f"{self.root}/best", BEST_SCHEMA)

    def done(self, batch_id: int) -> bool:
        """The batch went through every stage."""
        return self.best.is_committed(batch_id)

    def apply(self, batch_id: int, new_keys: DataFrame, new_logs: DataFrame) -> None:
        """Merge one batch of submission keys and raw web-log rows."""
        if self.done(batch_id):
            return
        self.keys.commit(new_keys.select(*matching.KEY).distinct(), batch_id)
        self.logs.commit(matching.log_candidates(new_logs), batch_id)
        all_keys = self.keys.read()
        all_logs = self.logs.read()
        batch_keys = all_keys.where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)
        batch_logs = all_logs.where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)
        # new keys against every log, restricted to the batch's time span
        span = scope.scope_bounds(
            batch_keys.select(F.col("submitted_at").alias("start_utc"), F.col("submitted_at").alias("end_utc")),
            pad_seconds=self.tolerance_s,
        )
        near_logs = scope.bounded(all_logs.drop(BATCH_COLUMN), "log_time", span)
        found = matching.best_candidates(batch_keys, near_logs, self.tolerance_s, self.strict_url)
        winners = found.where("log_time is not null").withColumnRenamed("match_tier", "tier")
        # the keys of other batches against the new logs, restricted to the new logs' time span
        log_span = scope.scope_bounds(
            batch_logs.select(F.col("log_time").alias("start_utc"), F.col("log_time").alias("end_utc")),
            pad_seconds=self.tolerance_s,
        )
        other_keys = all_keys.where(F.col(BATCH_COLUMN) != batch_id).drop(BATCH_COLUMN)
        touched_keys = scope.bounded(other_keys, "submitted_at", log_span).distinct()
        if not touched_keys.isEmpty():
            improved = matching.best_candidates(touched_keys, batch_logs, self.tolerance_s, self.strict_url)
            improved = improved.where("log_time is not null").withColumnRenamed("match_tier", "tier")
            winners = matching.top_candidate(winners.unionByName(improved))
        self.best.commit(winners.select(*[f.name for f in BEST_SCHEMA.fields]), batch_id)

    def current(self) -> DataFrame:
        """Best match of every key seen so far (tier 3, null log when none)."""
        keys = self.keys.read().select(*matching.KEY).distinct()
        best = matching.top_candidate(self.best.read().drop(BATCH_COLUMN))
        winners = best.select(
            *matching.KEY, *[c for c in matching.MATCH_COLUMNS if c != "match_tier"], F.col("tier").alias("match_tier")
        )
        return keys.join(winners, matching.KEY, "left").withColumn(
            "match_tier", F.coalesce(F.col("match_tier"), F.lit(3))
        )
