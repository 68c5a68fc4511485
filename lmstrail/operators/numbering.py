"""Gap-free row numbers and running sums per group without putting a whole
group in one task.

``row_number()`` over a window partitioned only by the group runs each group
in a single task, which one huge group (a service account with a third of
all rows) turns into a straggler. Here rows are ordered inside small slices
of the group (the group plus a coarse key such as a time slice), and each
slice's offset comes from a running sum over per-slice totals, a table with
one row per (group, slice) that stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def prefix_sums(
    df: DataFrame,
    group: list[str],
    slice_expr: Column,
    order: list[Column],
    weights: dict[str, Column],
) -> DataFrame:
    """Add, for each ``name: weight``, the sum of ``weight`` over the rows
    before this one in its group (exclusive, 0 for the first row).

    Rows are ordered by ``slice_expr`` (nulls last) and then by ``order``;
    ``slice_expr`` must be monotone in that order.
    """
    wcols = {f"_w_{k}": w for k, w in weights.items()}
    # One struct as the key lets the join use the shuffle of the window. Nulls inside it are equal.
    key = F.struct(*group, "_slice")
    sliced = df.withColumn("_slice", slice_expr).withColumns(wcols).withColumn("_key", key)
    totals = sliced.groupBy(*group, "_slice").agg(*[F.sum(c).alias(f"_t{c}") for c in wcols])
    running = Window.partitionBy(*group).orderBy(F.col("_slice").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        key.alias("_key"),
        *[F.coalesce(F.sum(f"_t{c}").over(running), F.lit(0)).alias(f"_o{c}") for c in wcols],
    )
    earlier = Window.partitionBy("_key").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = sliced.withColumns({f"_i{c}": F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in wcols})
    joined = within.join(offsets, "_key")
    out = joined.withColumns({k: F.col(f"_o_w_{k}") + F.col(f"_i_w_{k}") for k in weights})
    helpers = ["_key", "_slice", *wcols, *[f"_o{c}" for c in wcols], *[f"_i{c}" for c in wcols]]
    return out.drop(*helpers)


def number_rows(
    df: DataFrame,
    group: list[str],
    slice_expr: Column,
    order: list[Column],
    out: str = "position",
) -> DataFrame:
    """Add ``out`` = 1..n per ``group`` following ``order``.

    ``slice_expr`` must be monotone in the order (rows of an earlier slice
    come first), for example the hour of the ordering timestamp. Rows with a
    null slice sort after all others, like nulls-last ordering.
    """
    counted = prefix_sums(df, group, slice_expr, order, {out: F.lit(1)})
    return counted.withColumn(out, (F.col(out) + F.lit(1)).cast("int"))


def count_within(
    rows: DataFrame, spans: DataFrame, group: list[str], time: str, start: str, end: str, out: str
) -> DataFrame:
    """(span, out): rows of the span's group from ``start`` to ``end``, both included.

    ``span`` is a struct of all columns of ``spans``. Rows and the ends of the
    spans are put in one order of time, so no row is paired with a span.
    """

    def mark(at: str, place: int, sign: int) -> Column:
        return F.struct(F.col(at).alias("_at"), F.lit(place).alias("_place"), F.lit(sign).alias("_sign"))

    marks = spans.select(*group, F.struct("*").alias("span"), F.inline(F.array(mark(start, 0, -1), mark(end, 2, 1))))
    merged = marks.unionByName(rows.select(*group, F.col(time).alias("_at"), F.lit(1).alias("_place")), allowMissingColumns=True)
    before = prefix_sums(
        merged, group, F.date_trunc("hour", "_at"), [F.col("_at"), F.col("_place")],
        {"_before": (F.col("_place") == 1).cast("long")},
    )
    return before.where("_place <> 1").groupBy("span").agg(F.sum(F.col("_sign") * F.col("_before")).alias(out))
