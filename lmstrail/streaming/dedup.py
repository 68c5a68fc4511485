"""Streaming de-duplication of web requests.

Each micro-batch is de-duplicated, then anti-joined (null-safe on every
column) against the rows already committed, restricted to the batch's time
span; committed rows are stored in event-date folders, so that restriction
skips every other day's folders. The new rows are committed as the batch. Copies that arrive much later are still caught, because state is
the committed output itself rather than a bounded in-memory window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lmstrail.operators import scope
from lmstrail.session import work_dir
from lmstrail.sources.schemas import WEB_LOGS
from lmstrail.sources.store import BATCH_COLUMN, BatchStore
from lmstrail.streaming.source import read_stream, run_to_end

COLUMNS = [f.name for f in WEB_LOGS.fields]
STORED = T.StructType(list(WEB_LOGS.fields) + [T.StructField("event_date", T.DateType())])


def new_distinct_rows(batch: DataFrame, committed: DataFrame) -> DataFrame:
    """Rows of the batch, once each, that are not committed yet."""
    rows = batch.select(*COLUMNS).distinct()
    span = scope.scope_bounds(rows.select(F.col("timestamp").alias("start_utc"), F.col("timestamp").alias("end_utc")))
    if span is None:
        earlier = committed.where(F.col("event_date").isNull())
    else:
        days = F.col("event_date").between(*[F.to_date(scope.ntz_literal(bound)) for bound in span])
        earlier = committed.where(days | F.col("event_date").isNull())
    earlier = earlier.select(*COLUMNS)
    cond = [rows[c].eqNullSafe(earlier[c]) for c in COLUMNS]
    return rows.join(earlier, cond, "left_anti").withColumn("event_date", F.to_date("timestamp"))


def dedup_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> BatchStore:
    store = BatchStore(spark, f"{root}/rows", STORED, partition_by=["event_date"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.is_committed(batch_id):
            return
        store.commit(new_distinct_rows(batch, store.read().drop(BATCH_COLUMN)), batch_id)

    run_to_end(read_stream(spark, source, WEB_LOGS, files_per_batch), handle, f"{root}/checkpoint")
    return store


def stream_activity_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct web-request rows, read as a stream and committed per batch."""
    store = dedup_stream(spark, f"{tables_dir}/lms_web_logs.parquet", work_dir(spark, "stream_activity_dedup"))
    return store.read().drop(BATCH_COLUMN, "event_date")
