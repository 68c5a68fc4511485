"""The row before each row, in groups of any size.

``lag`` over a window runs each group in one task. Here a group is cut into
slices of its order. ``lag`` runs inside a slice, and the first row of a slice
takes the last row of the nearest earlier slice that has any, found in a table
with one row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    rows: DataFrame, group: list[str], slice_expr: Column, order: list[str], carried: list[str], out: str = "previous"
) -> DataFrame:
    """Add ``out``, the ``carried`` columns of the row before in its group, or null for the first.

    ``slice_expr`` must be monotone in the ``order``. ``rows`` is read twice
    and should be stored.
    """
    sliced = rows.withColumn("_slice", slice_expr)
    value = F.struct(*carried)
    lasts = sliced.groupBy(*group, "_slice").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    earlier = F.lag("_last").over(Window.partitionBy(*group).orderBy("_slice"))
    starts = lasts.select(*[F.col(c).alias(f"_s_{c}") for c in [*group, "_slice"]], earlier.alias("_carried"))
    inside = F.lag(value).over(Window.partitionBy(*group, "_slice").orderBy(*order))
    placed = sliced.withColumn("_inside", inside)
    same = [placed[c].eqNullSafe(starts[f"_s_{c}"]) for c in [*group, "_slice"]]
    return (
        placed.join(starts, same)
        .withColumn(out, F.coalesce("_inside", "_carried"))
        .drop("_slice", "_inside", "_carried", *[f"_s_{c}" for c in [*group, "_slice"]])
    )
