"""The nearest events around given times, without pairing them.

Events and anchors are put in one order of time, and every anchor takes the
last event before it and the first one after it. The work grows with events
plus anchors, even where thousands of both share a few minutes. Time is cut
into buckets as long as the whole band around an anchor, so a busy group is
spread over many tasks and an anchor has to look into two buckets only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lmstrail.functions import times


def bucket(time: Column | str, tolerance_s: int) -> Column:
    """The number of the time slice, two tolerances long, that holds ``time``."""
    return F.floor(times.epoch_micros(time) / F.lit(2 * tolerance_s * 1_000_000))


def anchor_buckets(time: Column | str, tolerance_s: int) -> Column:
    """One row for each of the two buckets that the band around ``time`` touches."""
    first = bucket(times.shift_seconds(time, -tolerance_s), tolerance_s)
    return F.explode(F.array(first, first + 1))


def nearest_events(
    anchors: DataFrame,
    events: DataFrame,
    by: list[str],
    carried: list[str],
    anchor_time: str = "submitted_at",
    event_time: str = "log_time",
    tolerance_s: int = times.DEFAULT_TOLERANCE_SECONDS,
) -> DataFrame:
    """Each anchor with the nearest event time before or at it, and with the nearest after it.

    Events belong to an anchor with equal ``by`` columns (null equals null) and
    lie at most ``tolerance_s`` away. An anchor has up to four rows, or none;
    they hold ``by``, the ``carried`` columns of the anchor and both times.
    """
    anchor_rows = anchors.select(
        *by, *carried, anchor_buckets(anchor_time, tolerance_s).alias("_bucket"),
        F.col(anchor_time).alias("_at"), F.lit(True).alias("_anchor"),
    )
    event_rows = events.select(
        *by, bucket(event_time, tolerance_s).alias("_bucket"), F.col(event_time).alias("_at"), F.lit(False).alias("_anchor")
    )
    order = f"OVER (PARTITION BY {', '.join(by)}, _bucket ORDER BY _at, _anchor)"
    event = "CASE WHEN NOT _anchor THEN _at END"
    merged = anchor_rows.unionByName(event_rows, allowMissingColumns=True).withColumns({
        "_before": F.expr(f"lag({event}) IGNORE NULLS {order}"),
        "_after": F.expr(f"lead({event}) IGNORE NULLS {order}"),
    })
    found = merged.where("_anchor").select(
        *by, *carried, F.col("_at").alias(anchor_time), F.explode(F.array("_before", "_after")).alias(event_time)
    )
    return found.where(times.distance_us(event_time, anchor_time) <= tolerance_s * 1_000_000)
