"""Reading a relation from a SQL database in parallel slices.

The read is split on a numeric column into ``num_partitions`` slices between
``lower`` and ``upper`` (taken from one min/max query when not given), so each
executor task fetches one slice; rows outside the bounds still land in the
first or last slice and nulls in the first, so every row is read exactly once.
Timestamps without zone are read as ``TIMESTAMP_NTZ`` so no session zone
shifts them, and the result is conformed to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lmstrail.sources.schemas import RELATIONS
from lmstrail.sources.tables import conform


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """(min, max) of ``column``, computed by the database in one row."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return row["LO"] if "LO" in row.asDict() else row["lo"], row["HI"] if "HI" in row.asDict() else row["hi"]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    relation: str,
    partition_column: str,
    num_partitions: int,
    lower: int | None = None,
    upper: int | None = None,
    fetch_size: int = 10_000,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` as the declared ``relation`` in parallel slices."""
    props = dict(properties or {})
    if lower is None or upper is None:
        lo, hi = column_bounds(spark, url, table, partition_column, props)
        lower = int(lo) if lower is None and lo is not None else (lower or 0)
        upper = int(hi) if upper is None and hi is not None else (upper or 0)
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper + 1))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    for key, value in props.items():
        reader = reader.option(key, value)
    df = reader.load()
    # databases often fold identifiers to upper case
    renamed = df.toDF(*[c.lower() for c in df.columns])
    return conform(renamed, RELATIONS[relation], relation)
