"""Streaming IP enrichment of web requests.

Each micro-batch first appends its new IPs (resolved from the landed
responses) to the cache store under the batch id, then joins the batch to
the cache and commits the enriched rows under the same id. A replayed batch
finds both commits in place or redoes only the missing one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmstrail.operators import geo
from lmstrail.session import work_dir
from lmstrail.sources.schemas import WEB_LOGS, struct
from lmstrail.sources.store import BATCH_COLUMN, BatchStore, GeoCacheStore
from lmstrail.sources.tables import LmsTables
from lmstrail.streaming.source import read_stream, run_to_end

OUTPUT = struct(
    "timestamp timestamp_ntz, user_id bigint, remote_ip string, url string, "
    "country string, region string, city string, isp string"
)


def geo_stream(spark: SparkSession, source: str, root: str, cache: DataFrame, responses: DataFrame,
               files_per_batch: int | None = None) -> tuple[BatchStore, GeoCacheStore]:
    cache_store = GeoCacheStore(spark, f"{root}/cache", base=cache)
    out = BatchStore(spark, f"{root}/rows", OUTPUT)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if out.is_committed(batch_id):
            return
        rows = batch.select("timestamp", "user_id", "remote_ip", "url")
        ips = geo.ips_to_locate(rows, "remote_ip")
        if not cache_store.batches.is_committed(batch_id):
            new, _ = geo.cache_update(cache_store.read(), ips, responses)
            cache_store.batches.commit(new, batch_id)
        locations = cache_store.read().join(ips, "ip", "left_semi")
        out.commit(geo.join_geo(rows, locations, "remote_ip"), batch_id)

    run_to_end(read_stream(spark, source, WEB_LOGS, files_per_batch), handle, f"{root}/checkpoint")
    return out, cache_store


def stream_geo_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log row with its location, enriched as the logs stream in."""
    t = LmsTables.from_dir(spark, tables_dir)
    out, _ = geo_stream(spark, f"{tables_dir}/lms_web_logs.parquet", work_dir(spark, "stream_geo_enrich"),
                        t.geo_cache, t.geo_responses)
    return out.read().drop(BATCH_COLUMN)
