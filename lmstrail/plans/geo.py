"""IP geolocation jobs over the web logs, the cache and landed responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.operators import geo
from lmstrail.session import materialize_small
from lmstrail.sources.store import geo_cache_store
from lmstrail.sources.tables import LmsTables


def distinct_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null IPs of the web logs with their row counts."""
    return geo.distinct_ips(LmsTables.from_dir(spark, tables_dir).web_logs)


def geo_cache_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log IPs that were never looked up (cached failures are lookups)."""
    t = LmsTables.from_dir(spark, tables_dir)
    return geo.cache_misses(geo.ips_to_locate(t.web_logs, "remote_ip"), t.geo_cache)


def normalize_geo_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each primary-provider response as a location record or rejected."""
    return geo.normalize_primary(LmsTables.from_dir(spark, tables_dir).geo_responses)


def normalize_geo_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fallback-provider response as a location record or rejected."""
    return geo.normalize_fallback(LmsTables.from_dir(spark, tables_dir).geo_responses)


def geo_provider_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per IP with responses: primary if usable, else fallback."""
    return geo.provider_fallback(LmsTables.from_dir(spark, tables_dir).geo_responses)


def geo_cache_update(spark: SparkSession, tables_dir: str, cache_dir: str | None = None) -> DataFrame:
    """The cache after adding the resolved misses of the log IPs.

    The new entries are appended to a persistent copy of the cache in the
    shared work folder; the result is read back from that store.
    """
    t = LmsTables.from_dir(spark, tables_dir)
    store = geo_cache_store(t, cache_dir)
    store.update(geo.ips_to_locate(t.web_logs, "remote_ip"), t.geo_responses)
    return store.read()


def geo_cache_refresh(
    spark: SparkSession, tables_dir: str, retry_failed: bool = False, cache_dir: str | None = None
) -> DataFrame:
    """Refresh a persistent cache for every log IP; optionally retry failures.

    Each refresh appends one atomically committed batch, so a stop leaves
    the previous cache readable and running twice changes nothing.
    """
    t = LmsTables.from_dir(spark, tables_dir)
    store = geo_cache_store(t, cache_dir)
    ips = geo.ips_to_locate(t.web_logs, "remote_ip")
    store.update(ips, t.geo_responses, retry_failed=retry_failed)
    return store.read()


def enrich_geo(spark: SparkSession, tables_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Location of each distinct usable log IP, from the cache or responses;
    the resolved misses are recorded in a persistent cache store."""
    t = LmsTables.from_dir(spark, tables_dir)
    store = geo_cache_store(t, cache_dir)
    ips = geo.ips_to_locate(t.web_logs, "remote_ip")
    store.update(ips, t.geo_responses)
    return store.read().join(ips, "ip", "left_semi")


def join_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web request with its IP's location fields."""
    t = LmsTables.from_dir(spark, tables_dir)
    found = geo.lookup(geo.ips_to_locate(t.web_logs, "remote_ip"), t.geo_cache, t.geo_responses)
    locations = materialize_small(found, "locations")
    return geo.join_geo(t.web_logs.select("timestamp", "user_id", "remote_ip", "url"), locations, "remote_ip")


def place_geo_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The web logs with location columns inserted after ``remote_ip``."""
    t = LmsTables.from_dir(spark, tables_dir)
    return geo.enrich(t.web_logs, t.geo_cache, t.geo_responses)


def user_location_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: distinct IPs, the distinct countries they map to, and the
    first and last request time over the whole log."""
    t = LmsTables.from_dir(spark, tables_dir)
    logs = t.web_logs.where(F.col("user_id").isNotNull())
    locations = geo.lookup(geo.ips_to_locate(logs, "remote_ip"), t.geo_cache, t.geo_responses)
    # pre-aggregate to (user, ip) before attaching locations
    per_ip = logs.groupBy("user_id", F.col("remote_ip").alias("ip")).agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    located = per_ip.join(locations.select("ip", "country"), "ip", "left")
    usable = geo.usable_ip("ip")
    return located.groupBy("user_id").agg(
        F.count_distinct(F.when(usable, F.col("ip"))).alias("ips"),
        F.array_sort(F.collect_set(F.when(usable, F.col("country")))).alias("countries"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )

