"""Labelling the rows of a large table from a table that is unique on its key, and dropping its repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lmstrail.session import is_broadcast

SPREAD = 4096


def left_lookup(rows: DataFrame, key: str, labels: DataFrame, label_key: str) -> DataFrame:
    """``rows`` with the columns of ``labels`` whose ``label_key`` equals ``key``.

    Labels that are marked for broadcast leave the rows in place. Otherwise
    both sides are shuffled, and rows whose key is null or empty, which match
    nothing, are dealt over all tasks instead of meeting in one.
    """
    if is_broadcast(labels):
        return rows.join(labels, rows[key] == labels[label_key], "left").drop(label_key)
    keyless = F.coalesce(F.col(f"`{key}`").cast("string") == "", F.lit(True))
    dealt = F.when(keyless, F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(SPREAD)) + 2)
    spread = rows.withColumn("_dealt", F.coalesce(dealt, F.lit(0)))
    known = labels.withColumn("_known", F.col(label_key).isNull().cast("long"))
    same = (spread[key] == known[label_key]) & (spread["_dealt"] == known["_known"])
    return spread.join(known, same, "left").drop("_dealt", "_known", label_key)


def distinct_rows(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` without repeats, compared only among rows with equal ``by`` columns.

    ``distinct`` alone first keeps all the wide rows that a task reads in one
    hash table. Dealt out before, a task holds its share of the shuffled rows.
    """
    return rows.repartition(*by).distinct()
