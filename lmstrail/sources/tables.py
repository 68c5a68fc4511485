"""Reading the platform relations with their declared schemas.

A folder of landed extracts holds one Parquet dataset per relation, named
``lms_<relation>.parquet`` (a file or a folder of files). Each relation is
read with only its declared columns, in declared order, with declared types.
Safe widenings (``int`` to ``bigint``, ``boolean`` flags to ``int``, zoned
timestamps to UTC ``timestamp_ntz``) are applied on read; anything else, such
as a missing column or a string where a number is declared, fails the read
instead of silently producing nulls.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lmstrail.sources.schemas import PLATFORM_RELATIONS, RELATIONS

FILE_PREFIX = "lms_"


class SchemaMismatch(ValueError):
    """A landed file cannot be read as the declared schema."""


_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"

_WIDENINGS = {
    (T.IntegerType, T.LongType),
    (T.ShortType, T.LongType),
    (T.ByteType, T.LongType),
    (T.ShortType, T.IntegerType),
    (T.ByteType, T.IntegerType),
    (T.BooleanType, T.IntegerType),
    (T.FloatType, T.DoubleType),
    (T.IntegerType, T.DoubleType),
    (T.LongType, T.DoubleType),
    (T.DecimalType, T.DoubleType),
}


def _convert(name: str, source: T.DataType, target: T.DataType, relation: str) -> Column:
    col = F.col(f"`{name}`")
    if source == target:
        return col
    if isinstance(target, T.TimestampNTZType) and isinstance(source, T.TimestampType):
        # A zoned instant becomes its UTC wall time, whatever the session zone.
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), F.expr(_EPOCH_NTZ))
    if (type(source), type(target)) in _WIDENINGS:
        return col.cast(target)
    raise SchemaMismatch(
        f"{relation}.{name}: stored as {source.simpleString()}, "
        f"declared {target.simpleString()}"
    )


def conform(df: DataFrame, schema: T.StructType, relation: str = "relation") -> DataFrame:
    """Project ``df`` onto ``schema``: declared columns, order and types."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise SchemaMismatch(f"{relation}: missing declared columns {missing}")
    return df.select(
        [
            _convert(f.name, stored[f.name], f.dataType, relation).alias(f.name)
            for f in schema.fields
        ]
    )


def read_relation(spark: SparkSession, path: str, relation: str) -> DataFrame:
    """Read one relation from ``path`` with its declared schema."""
    schema = RELATIONS[relation]
    return conform(spark.read.parquet(path), schema, relation)


@dataclass
class LmsTables:
    """Lazy access to the relations of one folder of extracts.

    ``overrides`` maps a relation name to a DataFrame to use instead of the
    file, which lets jobs run on derived inputs (for example one batch of an
    incremental load) without touching the folder.
    """

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, root: str) -> "LmsTables":
        # Zone-free timestamps are compared and subtracted through the session
        # zone; UTC makes every instant exact, including across DST changes.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return cls(spark, root.rstrip("/"))

    def path(self, relation: str) -> str:
        return f"{self.root}/{FILE_PREFIX}{relation}.parquet"

    def table(self, relation: str) -> DataFrame:
        if relation in self.overrides:
            return conform(self.overrides[relation], RELATIONS[relation], relation)
        if relation not in self._cache:
            self._cache[relation] = read_relation(self.spark, self.path(relation), relation)
        return self._cache[relation]

    def dimension(self, relation: str) -> DataFrame:
        """A relation marked for broadcast when its files are small on disk."""
        from lmstrail.session import broadcast_if_small

        df = self.table(relation)
        if relation in self.overrides:
            return df
        return broadcast_if_small(df, self.path(relation))

    def with_overrides(self, **frames: DataFrame) -> "LmsTables":
        merged = dict(self.overrides)
        merged.update(frames)
        return LmsTables(self.spark, self.root, merged)

    web_logs = property(lambda self: self.table("web_logs"))
    submissions = property(lambda self: self.table("submissions"))
    pseudonyms = property(lambda self: self.table("pseudonyms"))
    assignments = property(lambda self: self.table("assignments"))
    courses = property(lambda self: self.table("courses"))
    enrollments = property(lambda self: self.table("enrollments"))
    quizzes = property(lambda self: self.table("quizzes"))
    conversations = property(lambda self: self.table("conversations"))
    discussion_topics = property(lambda self: self.table("discussion_topics"))
    geo_responses = property(lambda self: self.table("geo_responses"))
    geo_cache = property(lambda self: self.table("geo_cache"))
    requests = property(lambda self: self.table("requests"))


def relation_counts(tables: LmsTables, relations: list[str] | None = None) -> DataFrame:
    """One row per relation with its row count, repeats included."""
    frames = [
        tables.table(name).groupBy().count().select(
            F.lit(name).alias("table_name"), F.col("count").alias("rows")
        )
        for name in (relations or PLATFORM_RELATIONS)
    ]
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def scan_lms_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the nine platform relations, read with declared schemas.

    Table names are reported as stored (``lms_<relation>``).
    """
    tables = LmsTables.from_dir(spark, tables_dir)
    return relation_counts(tables).select(
        F.concat(F.lit(FILE_PREFIX), F.col("table_name")).alias("table_name"), "rows"
    )
