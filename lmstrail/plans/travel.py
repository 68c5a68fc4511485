"""Users who seem to move faster than anyone can travel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.functions import times
from lmstrail.operators import geo
from lmstrail.operators.neighbours import with_previous
from lmstrail.session import materialize, materialize_small
from lmstrail.sources.tables import LmsTables

EARTH_RADIUS_KM = 6371.0
MAX_KMH = 1000.0
MIN_KM = 100.0


def great_circle_km(a: Column, b: Column) -> Column:
    """Distance on the earth's surface between two places with ``latitude`` and ``longitude`` in degrees."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    across = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(
        F.sin(F.radians(b["longitude"] - a["longitude"]) / 2), 2
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


def impossible_moves(
    logs: DataFrame, positions: DataFrame, max_kmh: float = MAX_KMH, min_km: float = MIN_KM
) -> DataFrame:
    """Neighbouring requests of a user that lie too far apart for the time between them.

    ``positions`` (ip, latitude, longitude) has one row per IP. Requests are
    compared in order of time and then of IP; a busy user's are cut by the hour.
    """
    places = positions.withColumnRenamed("ip", "remote_ip")
    stops = materialize(
        logs.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("user_id", "timestamp", "remote_ip")
        .distinct()
        .join(places, "remote_ip"),
        "stops",
    )
    moves = with_previous(
        stops, ["user_id"], F.date_trunc("hour", "timestamp"), ["timestamp", "remote_ip"],
        ["timestamp", "remote_ip", "latitude", "longitude"],
    ).withColumn("distance_km", great_circle_km(F.col("previous"), F.struct("latitude", "longitude")))
    hours = times.distance_us("previous.timestamp", "timestamp") / F.lit(3.6e9)
    return moves.where((F.col("distance_km") >= min_km) & (F.col("distance_km") > max_kmh * hours)).select(
        "user_id",
        F.col("previous.timestamp").alias("from_time"),
        F.col("previous.remote_ip").alias("from_ip"),
        F.col("timestamp").alias("to_time"),
        F.col("remote_ip").alias("to_ip"),
        "distance_km",
    )


def impossible_travel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose consecutive requests come from places too far apart for the time between them."""
    tables = LmsTables.from_dir(spark, tables_dir)
    positions = materialize_small(geo.positions(tables.geo_responses), "positions")
    return impossible_moves(tables.web_logs, positions)
