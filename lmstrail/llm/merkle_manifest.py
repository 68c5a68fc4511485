"""A manifest that proves which documents a data set holds.

Every document becomes a leaf, the digest of all its fields. The leaves of a
language, in order of their ids, are hashed in pairs up to one digest, and the
digests of the languages are hashed in the same way up to the root. The root
names the whole data set, and a document is proved to belong to it by the few
digests that stand beside its way up.

A tree is stored in blocks of 4096 leaves, each a subtree with its own root;
the block roots are the leaves of the next tier, so one task never holds more
than a block. Inside a block the nodes lie in van Emde Boas order: the upper
half of the levels first, then each lower subtree, every part laid out in the
same way. A walk from a leaf to the block's root thus stays within few
stretches of memory, however small these are.

Odd input: null, empty and very long values have digests of their own; a null
language comes first; rows with equal ids stand next to each other, in order of
their digests, and are matched with a later copy in that order; an empty table
gives an empty manifest. Columns other than the five listed are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lmstrail.session import materialize, materialize_small

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_HEIGHT = 12
DIGEST = "S64"
BLOCKS = "tree long, block long, size long, height int, nodes binary, root string"


@dataclass(frozen=True)
class Manifest:
    """The stored trees of a data set.

    ``leaves``    doc_id, lang, leaf, and the leaf's place (``tree``, ``position``)
    ``languages`` the blocks of the trees of all languages, tier by tier
    ``top``       the blocks of the tree over the languages
    """

    leaves: DataFrame
    languages: list[DataFrame]
    top: list[DataFrame]


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: each field with its length in bytes, or ``-`` for null."""

    def written(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, fields)), 256)


@lru_cache
def places(levels: int, depth: int) -> np.ndarray:
    """Where a tree of ``levels`` levels stores its nodes at ``depth``, from left to right."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper = levels // 2
    if depth < upper:
        return places(upper, depth)
    lower = levels - upper
    starts = 2**upper - 1 + np.arange(2**upper) * (2**lower - 1)
    return (starts[:, None] + places(lower, depth - upper)).ravel()


def subtree(leaves: list[str], height: int) -> np.ndarray:
    """All nodes above and including ``leaves`` in stored order; places without a node are empty."""
    nodes = np.zeros(2 ** (height + 1) - 1, DIGEST)
    for depth in range(height, -1, -1):
        nodes[places(height + 1, depth)[: len(leaves)]] = leaves
        if depth:
            leaves = [digest(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
    return nodes


def ways_up(nodes: np.ndarray, height: int, positions: np.ndarray) -> list[tuple[str, ...]]:
    """For every leaf position, what it meets on each level: ``<`` or ``>`` and
    the sibling on that side, or nothing."""
    levels = []
    for depth in range(height, 0, -1):
        at = positions >> (height - depth)
        siblings = nodes[places(height + 1, depth)[at ^ 1]].astype(str).tolist()
        levels.append([s and "><"[side] + s for s, side in zip(siblings, (at & 1).tolist())])
    return list(zip(*levels)) if levels else [()] * len(positions)


def fold(leaf: str, way: tuple[str, ...]) -> str:
    """The digest that ``leaf`` and the siblings on its way up give."""
    for sibling in way:
        leaf = digest(sibling[1:], leaf) if sibling[:1] == "<" else digest(leaf, sibling[1:])
    return leaf


def in_order(rows: DataFrame, by: list[str], out: str) -> DataFrame:
    """``rows`` with their number, from 0, in the order of the columns ``by`` (nulls first).

    The rows are written in order, and each part starts from the number of rows in the parts before it.
    """
    sorted_rows = rows.repartitionByRange(*by).sortWithinPartitions(*by)
    placed = materialize(sorted_rows.withColumn("_place", F.monotonically_increasing_id()), "in_order")
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).count()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_place").bitwiseAND(2**33 - 1)
    return placed.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn(out, number).drop(
        "_part", "_place", "_start"
    )


def store_blocks(leaves: DataFrame) -> list[DataFrame]:
    """The stored blocks over ``leaves`` (tree, position, size, digest), lowest tier first.

    ``size`` is the number of leaves of the tree, whose positions start at 0.
    """

    def store(key: tuple[int, int], frame: pd.DataFrame) -> pd.DataFrame:
        size = int(frame["size"].iloc[0])
        height = min(BLOCK_HEIGHT, (size - 1).bit_length())
        nodes = subtree(frame.sort_values("position")["digest"].tolist(), height)
        root = nodes[0].decode()
        return pd.DataFrame([(*key, size, height, nodes.tobytes(), root)], columns="tree block size height nodes root".split())

    tiers = []
    while True:
        block = F.shiftright("position", BLOCK_HEIGHT).alias("block")
        tiers.append(materialize(leaves.groupBy("tree", block).applyInPandas(store, BLOCKS), "blocks"))
        unfinished = tiers[-1].where(F.col("size") > 2**BLOCK_HEIGHT)
        if unfinished.isEmpty():
            return tiers
        leaves = unfinished.select(
            "tree", F.col("block").alias("position"),
            F.ceil(F.col("size") / 2**BLOCK_HEIGHT).alias("size"), F.col("root").alias("digest"),
        )


def tree_roots(tiers: list[DataFrame]) -> DataFrame:
    """(tree, root): the last digest of every tree."""
    roots = [blocks.where(F.col("size") <= 2**BLOCK_HEIGHT).select("tree", "root") for blocks in tiers]
    return roots[0] if len(roots) == 1 else roots[0].unionByName(tree_roots(tiers[1:]))


def build_manifest(docs: DataFrame) -> Manifest:
    """The manifest of ``docs``, a table with the columns of :data:`FIELDS`."""
    # sorting reads its input twice, so the texts are read before it
    rows = materialize(docs.select("doc_id", "lang", leaf_digest().alias("leaf")), "digests")
    ordered = materialize(in_order(rows, ["lang", "doc_id", "leaf"], "_number"), "leaves")
    found = ordered.groupBy("lang").agg(F.min("_number").alias("_first"), F.count(F.lit(1)).alias("size"))
    trees = materialize_small(in_order(found, ["lang"], "tree").withColumnRenamed("lang", "_lang"), "trees")
    leaves = materialize(
        ordered.join(trees, ordered["lang"].eqNullSafe(trees["_lang"])).select(
            "doc_id", "leaf", "tree", (F.col("_number") - F.col("_first")).alias("position"), "size"
        ),
        "leaves",
    )
    languages = store_blocks(leaves.withColumnRenamed("leaf", "digest"))
    roots = tree_roots(languages).select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.col("root").alias("digest"),
        F.lit(trees.count()).cast("long").alias("size"),
    )
    return Manifest(leaves, languages, store_blocks(roots))


def leaf_ways(blocks: DataFrame) -> DataFrame:
    """(tree, position, above): the way to the top of every leaf of ``blocks``,
    whose own column ``above`` holds the way from the block's root."""

    def walk(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                first = row.block << BLOCK_HEIGHT
                inside = np.arange(min(row.size - first, 2**BLOCK_HEIGHT))
                ways = ways_up(np.frombuffer(row.nodes, DIGEST), row.height, inside)
                above = [[*way, *row.above] for way in ways]
                yield pd.DataFrame({"tree": row.tree, "position": first + inside, "above": above})

    return blocks.mapInPandas(walk, "tree long, position long, above array<string>")


def blocks_with_ways(tiers: list[DataFrame], of_trees: DataFrame) -> DataFrame:
    """The lowest blocks with ``above``; ``of_trees`` (tree, above) holds the way from each tree's root."""
    *lower, last = tiers
    blocks = last.join(of_trees, "tree")
    for tier in reversed(lower):
        ways = leaf_ways(blocks).withColumnRenamed("position", "block")
        finished = tier.where(F.col("size") <= 2**BLOCK_HEIGHT).join(of_trees, "tree")
        blocks = finished.unionByName(tier.where(F.col("size") > 2**BLOCK_HEIGHT).join(ways, ["tree", "block"]))
    return blocks


def _numbered_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_key`` and ``_nth``, which tell rows of one id apart;
    rows without an id are told apart by their digest."""
    keyed = rows.withColumn("_key", F.when(F.col("doc_id").isNull(), F.col("leaf")))
    return keyed.withColumn("_nth", F.row_number().over(Window.partitionBy("doc_id", "_key").orderBy("leaf")))


def check_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Prove every document of ``docs``, a later copy, against the manifest.

    One row per document of the manifest or the copy: ``doc_id``; ``leaf``,
    ``subroot`` (its language's digest) and ``root`` as the manifest has them;
    ``proof_sha256``, the digest of all siblings on its way up;
    ``folded_root``, which the copy's row and these siblings give; and
    ``verified``, whether that is the root. A document that is missing in the
    copy has no folded root, and one that the manifest does not know has
    nothing but its id; neither is verified.
    """
    spark = docs.sparkSession
    known = _numbered_copies(manifest.leaves.select("doc_id", "leaf", "tree", "position"))
    now = _numbered_copies(docs.select("doc_id", leaf_digest().alias("leaf"))).withColumnRenamed("leaf", "now")
    same = [known[c].eqNullSafe(now[c]) for c in ("doc_id", "_key", "_nth")]
    rows = materialize(
        known.join(now, same, "full").select(
            F.coalesce(known["doc_id"], now["doc_id"]).alias("doc_id"), "leaf", "now", "tree", "position"
        ),
        "matched",
    )
    root = tree_roots(manifest.top).first()
    top = spark.createDataFrame([(0, [])], "tree long, above array<string>")
    of_trees = leaf_ways(blocks_with_ways(manifest.top, top)).select(F.col("position").alias("tree"), "above")
    blocks = blocks_with_ways(manifest.languages, materialize(of_trees, "ways")).join(
        tree_roots(manifest.languages).withColumnRenamed("root", "subroot"), "tree"
    )

    def prove(rows: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        block = stored.iloc[0]
        inside = rows["position"].to_numpy() & (2**BLOCK_HEIGHT - 1)
        ways = ways_up(np.frombuffer(block["nodes"], DIGEST), block["height"], inside)
        above = tuple(block["above"])
        siblings_above = "".join(sibling[1:] for sibling in above)
        # almost every leaf leads to the block's own root, whose way up is walked once
        fold_above = lru_cache(maxsize=64)(lambda block_root: fold(block_root, above))
        return pd.DataFrame({
            "doc_id": rows["doc_id"],
            "leaf": rows["leaf"],
            "subroot": block["subroot"],
            "proof_sha256": [digest(*[s[1:] for s in way], siblings_above) for way in ways],
            "folded_root": [now and fold_above(fold(now, way)) for now, way in zip(rows["now"], ways)],
        })

    by_block = rows.where("tree is not null").groupBy("tree", F.shiftright("position", BLOCK_HEIGHT).alias("block"))
    proved = by_block.cogroup(blocks.groupBy("tree", "block")).applyInPandas(
        prove, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    unknown = rows.where("tree is null").select("doc_id", *[F.lit(None).cast("string").alias(c) for c in proved.columns[1:]])
    rooted = proved.withColumn("root", F.lit(root and root["root"])).unionByName(unknown, allowMissingColumns=True)
    return rooted.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
