"""One lasting web-log table that grows with every delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lmstrail.functions import times
from lmstrail.operators import scope
from lmstrail.sources.schemas import WEB_LOGS
from lmstrail.sources.store import BATCH_COLUMN, BatchStore
from lmstrail.sources.tables import LmsTables, conform

DATE_COLUMN = "log_date"
STORED = T.StructType([*WEB_LOGS.fields, T.StructField(DATE_COLUMN, T.DateType())])


class LogStore:
    """Web requests stored by the UTC date of their time, however late they arrive."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = BatchStore(spark, root, STORED, partition_by=[DATE_COLUMN])

    def add(self, delivery: str, logs: DataFrame) -> bool:
        """Store a delivery whole, unless one of that name is stored already."""
        dated = conform(logs, WEB_LOGS, "web_logs").withColumn(DATE_COLUMN, F.to_date("timestamp"))
        return self.store.commit(dated, delivery)

    def read(self) -> DataFrame:
        """All stored rows, with their ``log_date``."""
        return self.store.read().drop(BATCH_COLUMN)

    def for_audit(self, tables: LmsTables, zone: str = times.DEFAULT_ZONE) -> LmsTables:
        """``tables`` with the stored logs of the dates that their requests ask for.

        The dates reach a tolerance beyond the requests' range, where a log can
        still explain a submission.
        """
        requests = scope.validated_requests(tables.requests, zone).where("valid")
        bounds = scope.scope_bounds(requests, pad_seconds=times.DEFAULT_TOLERANCE_SECONDS)
        logs = self.read()
        if bounds is None:
            return tables.with_overrides(web_logs=logs.limit(0))
        first, last = (F.to_date(scope.ntz_literal(bound)) for bound in bounds)
        return tables.with_overrides(web_logs=logs.where(F.col(DATE_COLUMN).between(first, last)))


def stored_days(store: LogStore) -> DataFrame:
    """Per stored date: rows, users, and the first and last time."""
    return store.read().groupBy(DATE_COLUMN).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )
