"""IP geolocation from a cache table and landed provider responses.

Lookups are per distinct IP: the IPs of a result are de-duplicated first,
resolved once (cache first, then the primary response, then the fallback
response), and the resulting table, unique on ``ip``, is left-joined back.
The join never drops or multiplies rows. Null and empty IPs are never looked
up and get null location.

The cache is append-only: resolved misses, failures included, are added and
existing entries never change (see :mod:`lmstrail.sources.store` for the
persistent form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmstrail.functions import geo as G
from lmstrail.operators.lookups import left_lookup
from lmstrail.session import broadcast_like, materialize_small
from lmstrail.sources.schemas import GEO_FIELDS

IP_COLUMN_NAMES = ("ip", "remote_ip", "ip_at_submit")
CACHE_COLUMNS = ["ip", *GEO_FIELDS, "provider"]


def usable_ip(c: str = "ip"):
    return F.col(c).isNotNull() & (F.col(c) != "")


def distinct_ips(logs: DataFrame, ip_col: str = "remote_ip") -> DataFrame:
    """Distinct non-null IPs with how many rows carry each (exact text)."""
    return logs.where(F.col(ip_col).isNotNull()).groupBy(F.col(ip_col).alias("ip")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def ips_to_locate(frame: DataFrame, ip_col: str) -> DataFrame:
    """Distinct non-null, non-empty IPs of a frame."""
    return frame.select(F.col(ip_col).alias("ip")).where(usable_ip("ip")).distinct()


def cache_misses(ips: DataFrame, cache: DataFrame) -> DataFrame:
    """IPs with no cache entry; a cached failure counts as looked up."""
    return ips.join(cache.select("ip"), "ip", "left_anti")


def normalize_primary(responses: DataFrame) -> DataFrame:
    """Primary responses as (ip, accepted, country, region, city, isp)."""
    rows = responses.where(F.col("provider") == G.PRIMARY).select(
        "ip", G.primary_accepted("status", "body").alias("accepted"), F.from_json("body", G.PRIMARY_BODY).alias("j")
    )
    fields = [F.col("j.country"), F.col("j.region"), F.col("j.city"), F.col("j.org")]
    return rows.select("ip", "accepted", *[F.when(F.col("accepted"), f).alias(n) for f, n in zip(fields, GEO_FIELDS)])


def normalize_fallback(responses: DataFrame) -> DataFrame:
    """Fallback responses as (ip, accepted, country, region, city, isp)."""
    parsed = responses.where(F.col("provider") == G.FALLBACK).select(
        "ip", "status", G.is_json_object("body").alias("is_object"), F.from_json("body", G.FALLBACK_BODY).alias("j")
    )
    accepted = F.coalesce(
        (F.col("status") == 200) & F.col("is_object") & (F.col("j.success") == F.lit(True)), F.lit(False)
    )
    isp = F.coalesce(F.nullif(F.col("j.connection.isp"), F.lit("")), F.col("j.connection.org"))
    fields = [F.col("j.country_code"), F.col("j.region"), F.col("j.city"), isp]
    return parsed.withColumn("accepted", accepted).select(
        "ip", "accepted", *[F.when(F.col("accepted"), f).alias(n) for f, n in zip(fields, GEO_FIELDS)]
    )


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def resolve_from_responses(ips: DataFrame, responses: DataFrame, small: bool = False) -> DataFrame:
    """One record per IP of ``ips``: whole primary record if accepted, else
    whole fallback record if accepted, else all null with provider null.

    ``small`` says the IP list is known to be small; it is then broadcast so
    the response table is filtered in place rather than shuffled.
    """
    wanted = responses.join(_maybe_broadcast(ips.select("ip").distinct(), small), "ip", "left_semi")
    p = normalize_primary(wanted).select(
        "ip", F.col("accepted").alias("p_ok"), *[F.col(f).alias(f"p_{f}") for f in GEO_FIELDS]
    )
    f = normalize_fallback(wanted).select(
        "ip", F.col("accepted").alias("f_ok"), *[F.col(c).alias(f"f_{c}") for c in GEO_FIELDS]
    )
    joined = ips.select("ip").distinct().join(p, "ip", "left").join(f, "ip", "left")
    use_p = F.coalesce(F.col("p_ok"), F.lit(False))
    use_f = ~use_p & F.coalesce(F.col("f_ok"), F.lit(False))
    return joined.select(
        "ip",
        *[
            F.when(use_p, F.col(f"p_{c}")).when(use_f, F.col(f"f_{c}")).alias(c)
            for c in GEO_FIELDS
        ],
        F.when(use_p, F.lit(G.PRIMARY)).when(use_f, F.lit(G.FALLBACK)).alias("provider"),
    )


def provider_fallback(responses: DataFrame) -> DataFrame:
    """The chosen record for every IP that has any response row."""
    return resolve_from_responses(responses.select("ip").distinct(), responses)


def positions(responses: DataFrame) -> DataFrame:
    """(ip, latitude, longitude) of every IP whose chosen record holds a valid position."""
    chosen = provider_fallback(responses).select("ip", "provider")
    latitude, longitude = G.position("provider", "body")
    return (
        responses.join(chosen, ["ip", "provider"])
        .select("ip", latitude.alias("latitude"), longitude.alias("longitude"))
        .where("latitude is not null")
    )


def lookup(
    ips: DataFrame, cache: DataFrame, responses: DataFrame, retry_failed: bool = False, small: bool = False
) -> DataFrame:
    """Location record for each IP of ``ips``: cached entry if present, else
    resolved from responses. With ``retry_failed`` a cached failure (provider
    null) is resolved again. ``small`` says the IP list is known to be small
    (checked on disk); it is then broadcast into the cache and response scans."""
    ips = ips.select("ip").where(usable_ip("ip")).distinct()
    cache = cache.select(*CACHE_COLUMNS)
    if retry_failed:
        cache = cache.where(F.col("provider").isNotNull())
    hits = cache.join(_maybe_broadcast(ips, small), "ip", "left_semi")
    if small:
        misses = ips.join(F.broadcast(hits.select("ip")), "ip", "left_anti")
    else:
        misses = cache_misses(ips, cache)
    return hits.unionByName(resolve_from_responses(misses, responses, small))


def cache_update(cache: DataFrame, ips: DataFrame, responses: DataFrame, retry_failed: bool = False) -> tuple[DataFrame, DataFrame]:
    """(new entries, cache after the update).

    New entries are the resolved misses, failures included. Existing entries
    stay as they are, except that ``retry_failed`` re-resolves failed ones.
    """
    cache = cache.select(*CACHE_COLUMNS)
    ips = ips.select("ip").where(usable_ip("ip")).distinct()
    if retry_failed:
        kept = cache.where(F.col("provider").isNotNull())
        retried = cache.where(F.col("provider").isNull()).select("ip")
        todo = cache_misses(ips, cache).unionByName(retried)
        new = resolve_from_responses(todo, responses)
        return new, kept.unionByName(new)
    new = resolve_from_responses(cache_misses(ips, cache), responses)
    return new, cache.unionByName(new)


def join_geo(frame: DataFrame, locations: DataFrame, ip_col: str, small: bool = False) -> DataFrame:
    """Left-join the four location fields of ``ip_col`` onto ``frame``."""
    named = locations.select(F.col("ip").alias("_geo_ip"), *GEO_FIELDS)
    loc = F.broadcast(named) if small else broadcast_like(named, locations)
    stripped = frame.drop(*[c for c in frame.columns if c in GEO_FIELDS])
    return left_lookup(stripped, ip_col, loc, "_geo_ip")


def find_ip_column(frame: DataFrame) -> str | None:
    """The first column named ip, remote_ip or ip_at_submit (any case)."""
    for name in frame.columns:
        if name.lower() in IP_COLUMN_NAMES:
            return name
    return None


def place_geo_columns(frame: DataFrame, locations: DataFrame, small: bool = False) -> DataFrame:
    """Insert country, region, city, isp right after the IP column.

    Existing location columns move there and take the new values. A frame
    without an IP column is returned unchanged.
    """
    ip_col = find_ip_column(frame)
    if ip_col is None:
        return frame
    joined = join_geo(frame, locations, ip_col, small)
    order = []
    for name in frame.columns:
        if name in GEO_FIELDS:
            continue
        order.append(name)
        if name == ip_col:
            order.extend(GEO_FIELDS)
    return joined.select(*order)


def enrich(frame: DataFrame, cache: DataFrame, responses: DataFrame, ip_col: str | None = None) -> DataFrame:
    """Locate the distinct IPs of ``frame`` once and place the columns."""
    ip_col = ip_col or find_ip_column(frame)
    if ip_col is None:
        return frame
    locations = materialize_small(lookup(ips_to_locate(frame, ip_col), cache, responses), "locations")
    return place_geo_columns(frame, locations)
