"""Near copies by Jaccard similarity of word n-grams, joined exactly.

Documents with the same set of n-grams form one class, so copies cost nothing
beyond the first pass. Classes are linked in these steps:

1. All n-grams get one global order, rare ones first, from counts over every
   document (counted in a fixed number of hash buckets).
2. Two sets as similar as asked for must share one of their first few n-grams
   in that order, so only this prefix is joined on.
3. Length, position and suffix filters drop pairs that cannot reach the
   similarity; the suffix filter compares how the sets spread over ranges.
4. A pair that passes is verified once, on the whole sets.

A frequent prefix n-gram never forms all its pairs. First every class meets
only the class that stands first in the n-gram's list, and the links found
form groups. Then only pairs between different groups are left to verify, so
a large family of near copies costs about one pair for each member, and no
link between different groups is lost. Such a pair is listed where its first
shared n-gram stands and hardly ever again: places with another shared n-gram
shortly before are skipped.

Odd input: null, empty and blank texts have no n-grams and link with nothing;
shorter texts than one n-gram count as a single one; rows that share an id are
one document with several texts; rows without an id keep a null component; an
empty table gives an empty result. Columns other than the id and the text are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmstrail.llm.corpus import few_rows, read_table
from lmstrail.operators.components import connected_components
from lmstrail.session import materialize, materialize_small

BUCKET_BITS = 16
FEWEST_RANGES = 32
GRAMS_IN_RANGE = 4
LOOK_BACK = 3
REMEMBERED_TEXTS = 16
SET = ["set_id", "size", "spread"]
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = len(words) - width + 1
    mixed = hashes[:runs].copy()
    for k in range(1, width):
        mixed ^= mixed >> np.uint64(31)
        mixed *= MIX
        mixed += hashes[k : k + runs]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * MIX)


def set_identity(grams: np.ndarray) -> int:
    """A number for a set; sets are told apart by it, their size and their spread."""
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def spread_of(grams: np.ndarray) -> np.ndarray:
    """How many n-grams fall in each range of hashes; larger sets have more ranges."""
    ranges = max(FEWEST_RANGES, 1 << (len(grams) // GRAMS_IN_RANGE).bit_length())
    return np.bincount((grams & np.uint64(ranges - 1)).astype(np.int64), minlength=ranges)


def spread_distance(a: Column, b: Column) -> Column:
    """A lower bound of the number of n-grams that only one of two sets has.

    A spread with twice the ranges of the other is folded first; sets that
    differ more in size get the bound 0.
    """
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    half = (F.size(long) / 2).cast("int")
    folded = F.zip_with(F.slice(long, 1, half), F.slice(long, half + 1, half), lambda x, y: x + y)
    same = F.when(F.size(short) == F.size(long), long).when(F.size(short) == half, folded)
    apart = F.zip_with(short, same, lambda x, y: F.abs(x - y))
    return F.coalesce(F.aggregate(apart, F.lit(0), lambda total, x: total + x), F.lit(0))


@dataclass(frozen=True)
class Similarity:
    """Sets are linked when ``whole`` * intersection >= ``part`` * union."""

    width: int = 5
    part: int = 80
    whole: int = 100

    def prefix(self, size: int) -> int:
        return size + (-self.part * size // self.whole) + 1

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        both = len(np.intersect1d(a, b, assume_unique=True))
        return self.whole * both >= self.part * (len(a) + len(b) - both)

    def enough(self, overlap: Column, a: Column, b: Column) -> Column:
        """Whether sets of sizes ``a`` and ``b`` that share ``overlap`` are linked."""
        return overlap.cast("long") * (self.part + self.whole) >= (a.cast("long") + b) * self.part

    def may_link(self, a: str, b: str) -> Column:
        """Length and position filters for two rows that share a prefix n-gram."""
        rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
        return self.enough(rest, F.col(f"{a}.size"), F.col(f"{b}.size"))


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Per document the size, identity and spread of its set; per task one more
    row with the number of n-grams in each hash bucket."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in few_rows(batches):
            rows = []
            for text in batch.column(1):
                grams = shingle_set(text.as_py(), width)
                counts += np.bincount(grams >> np.uint64(64 - BUCKET_BITS), minlength=len(counts))
                rows.append((len(grams), set_identity(grams) if len(grams) else None, spread_of(grams)))
            sizes, sets, spreads = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()),
                 pa.array(spreads, pa.list_(pa.int32())), pa.nulls(len(rows), pa.list_(pa.int64()))],
                ["doc_id", "size", "set_id", "spread", "bucket_counts"],
            )
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
             pa.nulls(1, pa.list_(pa.int32())), pa.array([counts], pa.list_(pa.int64()))],
            ["doc_id", "size", "set_id", "spread", "bucket_counts"],
        )

    return texts.mapInArrow(
        describe, "doc_id long, size long, set_id long, spread array<int>, bucket_counts array<long>"
    )


def rarity_ranks(described: DataFrame) -> np.ndarray:
    """The rank of every hash bucket, the one with the fewest n-grams first."""
    totals = (
        described.where(F.col("bucket_counts").isNotNull())
        .select(F.posexplode("bucket_counts").alias("bucket", "n"))
        .groupBy("bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks


def prefix_grams(texts: DataFrame, ranks: np.ndarray, similarity: Similarity) -> DataFrame:
    """The rarest n-grams of each distinct set, with their places in the order."""
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        bits = np.uint64(64 - BUCKET_BITS)
        for batch in few_rows(batches):
            keys, places, sizes, sets = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [], []
            for text in batch.column(1):
                grams = shingle_set(text.as_py(), similarity.width)
                set_id = set_identity(grams)
                if not len(grams) or (set_id, len(grams)) in seen:
                    continue
                seen.add((set_id, len(grams)))
                ordered = (shared.value[grams >> bits] << bits) | (grams & np.uint64((1 << int(bits)) - 1))
                count = similarity.prefix(len(grams))
                first = np.sort(np.partition(ordered, count - 1)[:count])
                keys.append(first.view(np.int64))
                places.append(np.arange(count))
                sizes += [len(grams)] * count
                sets += [set_id] * count
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(sets, pa.int64()), pa.array(sizes, pa.int32()),
                 pa.array(np.concatenate(places), pa.int32())],
                ["gram", "set_id", "size", "place"],
            )

    return texts.mapInArrow(prefixes, "gram long, set_id long, size int, place int")


def _pairs(candidates: DataFrame) -> DataFrame:
    """Distinct pairs of set ids, whichever side they were found from."""
    a, b = F.col("a.set_id"), F.col("b.set_id")
    return candidates.select(F.least(a, b).alias("one"), F.greatest(a, b).alias("two")).distinct()


def verified_links(pairs: DataFrame, classes: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """(left, right) document ids of the pairs whose whole sets are linked."""
    one = classes.select(*[F.col(c).alias(f"{c}_1") for c in classes.columns])
    two = classes.select(*[F.col(c).alias(f"{c}_2") for c in classes.columns])
    apart = spread_distance(F.col("spread_1"), F.col("spread_2"))
    most_common = F.floor((F.col("size_1") + F.col("size_2") - apart) / 2)
    passed = materialize(
        pairs.join(one, pairs["one"] == one["set_id_1"])
        .join(two, pairs["two"] == two["set_id_2"])
        .where(similarity.enough(most_common, F.col("size_1"), F.col("size_2")))
        .select(F.col("first_id_1").alias("left"), F.col("first_id_2").alias("right")),
        "pairs",
    )
    needed = materialize_small(passed.select("left").union(passed.select("right")).distinct().toDF("doc_id"), "needed")

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(REMEMBERED_TEXTS)(lambda text: shingle_set(text, similarity.width))
        for batch in few_rows(batches):
            linked = [
                similarity.linked(shingles(a.as_py()), shingles(b.as_py()))
                for a, b in zip(batch.column(2), batch.column(3))
            ]
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    wanted = materialize(texts.join(needed, "doc_id", "left_semi"), "wanted")
    return (
        passed.join(wanted.toDF("left", "text_1"), "left")
        .join(wanted.toDF("right", "text_2"), "right")
        .select("left", "right", "text_1", "text_2")
        .mapInArrow(verify, "left long, right long")
    )


def near_copies(
    docs: DataFrame, similarity: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (the size of its set)
    and ``component_id``, the smallest id that links lead to, itself included."""
    texts = _texts(docs, id_column, text_column)
    described = materialize(describe_sets(texts, similarity.width), "described")
    rows = described.where(F.col("bucket_counts").isNull())
    classes = materialize(
        rows.where(F.col("set_id").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy(*SET)
        .agg(F.min("doc_id").alias("first_id")),
        "classes",
    )

    grams = prefix_grams(texts.where(F.col("doc_id").isNotNull()), rarity_ranks(described), similarity)
    grams = materialize(grams, "grams")
    frequent = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram")
    grams = materialize(grams.join(frequent, "gram").distinct(), "grams")

    firsts = materialize(
        grams.groupBy("gram").agg(F.min(F.struct("place", "size", "set_id")).alias("first")).select("gram", "first.*"),
        "firsts",
    )
    with_first = grams.alias("a").join(firsts.alias("b"), "gram").where(F.col("a.set_id") != F.col("b.set_id"))
    links = materialize(
        verified_links(_pairs(with_first.where(similarity.may_link("a", "b"))), classes, texts, similarity), "links"
    )

    groups = connected_components(links, "left", "right")
    group_of = classes.join(groups, classes["first_id"] == groups["node"], "left").select(
        "set_id", F.coalesce("component", "first_id").alias("group")
    )
    just_before = Window.partitionBy("set_id", "size").orderBy("place").rowsBetween(-LOOK_BACK, -1)
    grouped = materialize(
        grams.join(group_of, "set_id").withColumn("before", F.collect_list("gram").over(just_before)), "grouped"
    )
    first_groups = grouped.join(firsts.select("gram", "set_id"), ["gram", "set_id"]).select(
        "gram", F.col("group").alias("first_group")
    )
    listed = grouped.join(first_groups, "gram").withColumn("outside", F.col("group") != F.col("first_group"))
    across = listed.where("outside").alias("a").join(
        listed.alias("b"),
        (F.col("a.gram") == F.col("b.gram"))
        & (F.col("a.group") != F.col("b.group"))
        & (~F.col("b.outside") | (F.col("a.set_id") < F.col("b.set_id")))
        & similarity.may_link("a", "b")
        & ~F.arrays_overlap("a.before", "b.before"),
    )
    more = materialize(verified_links(_pairs(across), classes, texts, similarity), "links")

    linked = connected_components(links.union(more), "left", "right")
    final = classes.join(linked, classes["first_id"] == linked["node"], "left").select(
        *SET, F.coalesce("component", "first_id").alias("component_id")
    )
    return rows.join(final, SET, "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )


def without_near_copies(
    docs: DataFrame, similarity: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with only the smallest id of each component of near copies."""
    found = near_copies(docs, similarity, id_column, text_column)
    dropped = materialize_small(
        found.where("component_id != doc_id").select(F.col("doc_id").alias("_dropped")).distinct(), "dropped"
    )
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word runs."""
    return near_copies(read_table(spark, tables_dir, "documents"), Similarity(width=3, part=90))
