"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the mix by its weight, at most a set multiple of
its own size; what a full source cannot take goes to the others by weight. A
document of a source is then expected ``target / size`` times. The expected
copies are summed up along the source, one random offset is added, and the
document is taken once for every whole number that its span crosses. Documents
are lined up by size, so the words taken differ from the target by no more
than about one of the longest documents.

The running sum never puts a source into one task: a source is cut into slices
of similar size, by document size and then by hash, and each slice starts from
the number of documents before it.

Odd input: null and empty texts have size 0 and count as documents; a null
source is a source of its own, the last one; repeated rows count separately;
a source without words gets the target 0; an empty table gives an empty
result. Columns other than id, source and text are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmstrail.llm.corpus import read_table, whole_row, with_locations
from lmstrail.operators.numbering import prefix_sums
from lmstrail.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
SLICE_ROWS = 50_000


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    most_repeats: float = MOST_REPEATS,
) -> DataFrame:
    """``source``, ``source_size``, ``documents`` and ``target`` of every source.

    ``weights`` go round the sources in order of their names. The sources form
    a small table, one row each, which is ordered in one place.

    Every source that is not full takes its weight times one common level.
    Lined up by how early they fill, the full sources come first, and the level
    is what they leave, divided by the weights of the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    ).withColumn("most", F.col("source_size") * most_repeats)
    everything = Window.partitionBy()
    by_filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_filling.rowsBetween(Window.unboundedPreceding, -1)
    after = by_filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    levels = weighted.withColumns({"level": level, "place": F.row_number().over(by_filling)})
    first_open = F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("place"))
    common = F.min_by("level", first_open).over(everything)
    return levels.withColumn("common", common).select(
        "source", "source_size", "documents",
        F.least("most", F.coalesce(F.col("common") * F.col("weight"), F.col("most"))).alias("target"),
    )


def systematic_sample(sizes: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """``sizes`` (doc_id, source, size) with its source's figures and ``copies``,
    the number of times the mix takes the document."""
    largest = F.lit(64)
    slices = F.greatest(F.lit(1), F.ceil(F.col("documents") / SLICE_ROWS)).cast("int")
    chance = F.xxhash64("doc_id", "size", F.lit(seed))
    size_class = F.when(F.col("size") > 0, F.floor(F.log2("size") * 4) + 1).otherwise(0).cast("long")
    lined_up = sizes.join(F.broadcast(targets) if targets.count() <= 100_000 else targets,
                          sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    placed = prefix_sums(
        lined_up.withColumn("_chance", chance),
        ["source"],
        size_class * (slices + largest) + F.pmod("_chance", slices),
        [F.col("size"), F.col("_chance"), F.col("doc_id")],
        {"_earlier": F.lit(1)},
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1_000_003)) / F.lit(1_000_003)
    crossed: Column = F.floor((F.col("_earlier") + 1) * rate + offset) - F.floor(F.col("_earlier") * rate + offset)
    return placed.withColumn("copies", crossed.cast("long")).drop("_earlier", "_chance")


def document_sizes(
    docs: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    also: list[str] | None = None,
) -> DataFrame:
    """(doc_id, source, size) with the number of words of every document, and the columns ``also``."""
    words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), words.alias("size"),
                       *(also or []))


def mixture(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them.

    What is taken depends on ids, texts and sources alone, not on where the rows lie.
    """
    placed = with_locations(
        docs, whole_row(), F.struct(F.col(id_column), F.xxhash64(text_column)).alias("_name"),
        F.col(source_column).alias("_source"), F.col(text_column).alias("_text"),
    )
    sizes = materialize(document_sizes(placed, "_name", "_source", "_text", ["_file", "_row"]), "sizes")
    taken = systematic_sample(sizes, materialize(source_targets(sizes), "targets")).where("copies > 0")
    copies = taken.select("_file", "_row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("_copy"))
    return placed.select("_document", "_file", "_row").join(copies, ["_file", "_row"]).select("_document.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half corpora takes."""
    sizes = materialize(document_sizes(read_table(spark, tables_dir, "documents")), "sizes")
    targets = materialize(source_targets(sizes), "targets")
    return systematic_sample(sizes, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
