"""Counting rows inside many time ranges without a range join.

``count(start <= t < end) = before(end) - before(start)`` where ``before(T)``
counts the rows with ``t < T``. That number is put together from the earlier
years, the earlier months of the boundary's year, the earlier days of its
month, and so on down to the earlier rows of its own minute. Each part is an
equi-join with counts per unit, so a boundary meets at most a few dozen counts
at each level, no row is paired with a whole range, and no task sees them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmstrail.session import materialize

UNITS = ["minute", "hour", "day", "month", "year"]


def _earlier(bounds: DataFrame, counts: DataFrame, start: Column, whole: str) -> DataFrame:
    """(_b, _n): counts before ``start`` in the same ``whole`` unit as the boundary."""
    placed = bounds.select("_b", start.alias("_start"), F.date_trunc(whole, "_b").alias("_whole"))
    return (
        placed.join(counts.withColumn("_whole", F.date_trunc(whole, "_at")), "_whole")
        .where(F.col("_at") < F.col("_start"))
        .groupBy("_b")
        .agg(F.sum("_n").alias("_n"))
    )


def _earlier_years(bounds: DataFrame, per_year: DataFrame) -> DataFrame:
    """(_b, _n): rows in the years before the boundary's year."""
    years = bounds.select(F.year("_b").alias("_year")).distinct().where("_year > 1")
    before = (
        years.withColumn("_past", F.explode(F.sequence(F.lit(1), F.col("_year") - 1)))
        .join(per_year.select(F.year("_at").alias("_past"), "_n"), "_past")
        .groupBy("_year")
        .agg(F.sum("_n").alias("_n"))
    )
    return bounds.withColumn("_year", F.year("_b")).join(before, "_year").select("_b", "_n")


def rows_before(events: DataFrame, bounds: DataFrame) -> DataFrame:
    """(_b, _before) for each distinct boundary ``_b`` that has earlier rows;
    ``events`` holds their times as ``_at``."""
    per_minute = materialize(
        events.groupBy(F.date_trunc("minute", "_at").alias("_at")).agg(F.count(F.lit(1)).alias("_n")), "per_minute"
    )
    found = _earlier(bounds, events.withColumn("_n", F.lit(1)), F.col("_b"), "minute")
    for unit, whole in zip(UNITS, UNITS[1:]):
        counts = per_minute.groupBy(F.date_trunc(unit, "_at").alias("_at")).agg(F.sum("_n").alias("_n"))
        found = found.union(_earlier(bounds, counts, F.date_trunc(unit, "_b"), whole))
    per_year = per_minute.groupBy(F.date_trunc("year", "_at").alias("_at")).agg(F.sum("_n").alias("_n"))
    return found.union(_earlier_years(bounds, per_year)).groupBy("_b").agg(F.sum("_n").alias("_before"))


def count_in_ranges(
    events: DataFrame,
    ts: str,
    ranges: DataFrame,
    key: str,
    start: str,
    end: str,
    out: str = "rows",
) -> DataFrame:
    """(key, out): events with ``start <= ts < end`` per range; null ts never counts.

    A range with a null bound is left out.
    """
    whole = ranges.where(F.col(start).isNotNull() & F.col(end).isNotNull())
    bounds = whole.select(F.col(start).alias("_b")).union(whole.select(end)).distinct()
    before = materialize(rows_before(events.select(F.col(ts).alias("_at")).where("_at is not null"), bounds), "before")
    return (
        whole.join(before.toDF("_s", "_at_start"), F.col(start) == F.col("_s"), "left")
        .join(before.toDF("_e", "_at_end"), F.col(end) == F.col("_e"), "left")
        # a range ending before it starts (a spring-gap request) holds nothing
        .select(
            key,
            F.greatest(
                F.coalesce("_at_end", F.lit(0)) - F.coalesce("_at_start", F.lit(0)), F.lit(0)
            ).cast("long").alias(out),
        )
    )
