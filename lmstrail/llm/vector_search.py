"""Exact top-k search by inner product with ball trees.

Vectors are dealt into shards and queries into blocks, both of a fixed size. A
task builds a ball tree over its shard and walks it for a whole block of
queries at once, the node with the highest possible inner product first. A
node whose bound lies below a query's current k-th score is skipped for that
query. Every block first searches one shard; the k-th scores found there are
shared with the search of all other shards.

Odd input: vectors that are null or hold a null, infinite or missing number
take no part; vectors are compared only with vectors of the same length; a
repeated row is a candidate like any other, and only the query's own row is
left out; fewer candidates than ``k`` give fewer results; an empty table gives
an empty result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmstrail.llm.corpus import read_table
from lmstrail.session import materialize

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF_VECTORS = 512
EXACT = 2.0**53
FOUND = "query_row long, query_id long, vec_id long, score long"


@dataclass
class Ball:
    """A ball around the vectors ``start`` to ``stop`` of the tree's order."""

    start: int
    stop: int
    center: np.ndarray
    radius: float
    halves: tuple["Ball", "Ball"] | None = None


class BallTree:
    """Vectors halved along their widest dimension down to small leaves."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self._vectors = vectors
        self.root = self._grow(0, len(vectors))

    def _grow(self, start: int, stop: int) -> Ball:
        inside = self._vectors[self.order[start:stop]].astype(float)
        center = inside.mean(axis=0)
        ball = Ball(start, stop, center, float(np.sqrt(((inside - center) ** 2).sum(axis=1).max())))
        if stop - start > LEAF_VECTORS:
            middle = (stop - start) // 2
            widest = inside[:, inside.var(axis=0).argmax()]
            self.order[start:stop] = self.order[start:stop][np.argpartition(widest, middle)]
            ball.halves = self._grow(start, start + middle), self._grow(start + middle, stop)
        return ball


def search_tree(
    vectors: np.ndarray, rows: np.ndarray, queries: np.ndarray, own: np.ndarray, kth: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector, score) for the pairs that may be among a query's best ``k``.

    Equal scores go to the vector that comes first, so of those that tie at the
    limit a leaf adds ``k`` at most, however many equal vectors it holds.
    ``rows`` and ``own`` name the rows of vectors and queries; equal ones are
    not paired. ``kth`` holds the scores to reach, and is raised in place.
    """
    tree, found = BallTree(vectors), []
    lengths = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    best = np.full((len(queries), k), -np.inf)

    def bounds(ball: Ball, active: np.ndarray) -> np.ndarray:
        reach = lengths[active] * (ball.radius + 1e-9 * np.abs(ball.center).sum())
        return queries[active] @ ball.center + reach * (1 + 1e-9) + 1e-6

    waiting = [(0.0, 0, tree.root, np.arange(len(queries)))]
    pushed = 0
    while waiting:
        _, _, ball, active = heapq.heappop(waiting)
        active = active[bounds(ball, active) >= kth[active]]
        if not len(active):
            continue
        if ball.halves:
            for half in ball.halves:
                pushed += 1
                heapq.heappush(waiting, (-float(bounds(half, active).mean()), pushed, half, active))
            continue
        members = np.sort(tree.order[ball.start : ball.stop])
        scores = queries[active] @ vectors[members].T
        other = rows[members][None, :] != own[active][:, None]
        joined = np.hstack([best[active], np.where(other, scores, -np.inf)])
        best[active] = np.partition(joined, joined.shape[1] - k, axis=1)[:, -k:]
        kth[active] = np.maximum(kth[active], best[active].min(axis=1))
        limit = kth[active][:, None]
        ties = other & (scores == limit)
        query, vector = np.nonzero(other & (scores > limit) | ties & (ties.cumsum(axis=1, dtype=np.int32) <= k))
        found.append((active[query], members[vector], scores[query, vector]))
    if not found:
        return np.empty(0, int), np.empty(0, int), np.empty(0, int)
    query, vector, score = map(np.concatenate, zip(*found))
    still = score >= kth[query]
    return query[still], vector[still], score[still]


def _search_shard(k: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_row": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        vectors = vectors.sort_values("vec_id")
        x, q = (np.stack(side["vector"].to_list()) for side in (vectors, queries))
        if max(x.shape[1], 1) * (np.abs(x).max(initial=0.0)) * (np.abs(q).max(initial=0.0)) >= EXACT:
            x, q = x.astype(np.int64), q.astype(np.int64)
        kth = queries["kth"].fillna(-np.inf).to_numpy(float).copy()
        query, vector, score = search_tree(x, vectors["row"].to_numpy(), q, queries["row"].to_numpy(), kth, k)
        order = np.lexsort((vectors["vec_id"].to_numpy()[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        first = np.arange(len(query)) - np.searchsorted(query, query) < k
        return pd.DataFrame({
            "query_row": queries["row"].to_numpy()[query[first]],
            "query_id": queries["vec_id"].to_numpy()[query[first]],
            "vec_id": vectors["vec_id"].to_numpy()[vector[first]],
            "score": score[first].astype(np.int64),
        })

    return search


def whole_vectors(table: DataFrame, id_column: str, vector_column: str, scale: float) -> DataFrame:
    """Rows that can be compared, as (row, vec_id, vector, dimension), with
    every component turned into ``floor(scale * x)``."""
    vector = F.col(vector_column)
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return table.where(vector.isNotNull() & whole).select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).cast("long").alias("vec_id"),
        scaled.alias("vector"),
        F.size(vector).alias("dimension"),
    )


def top_k(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of every query.

    ``vectors`` is a stored table with the columns of :func:`whole_vectors`,
    and ``queries`` says which of its rows are queries. Ties go to the smaller
    id.
    """
    asked = vectors.where(queries).toDF(*vectors.columns)
    shards = -(-vectors.count() // SHARD_VECTORS) or 1
    blocks = -(-asked.count() // BLOCK_QUERIES) or 1
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("row", F.lit(1)), F.lit(blocks)))
    every_block, every_shard = (F.explode(F.expr(f"sequence(0L, {n - 1}L)")) for n in (blocks, shards))
    home = F.pmod(F.col("block"), F.lit(shards)) == F.col("shard")
    key = ["dimension", "shard", "block"]
    spread = dealt.select("*", every_block.alias("block"))

    def search(some_vectors: DataFrame, some_queries: DataFrame) -> DataFrame:
        return some_vectors.groupBy(*key).cogroup(some_queries.groupBy(*key)).applyInPandas(_search_shard(k), FOUND)

    at_home = asked.select("*", F.pmod(F.col("block"), F.lit(shards)).alias("shard"), F.lit(None).cast("long").alias("kth"))
    found = search(spread.where(home), at_home)
    if shards > 1:
        found = materialize(found, "found")
        reached = found.groupBy("query_row").agg(F.min("score").alias("kth"), F.count(F.lit(1)).alias("n"))
        bound = reached.select(F.col("query_row").alias("row"), F.when(F.col("n") >= k, F.col("kth")).alias("kth"))
        elsewhere = asked.join(bound, "row", "left").select("*", every_shard.alias("shard"))
        found = found.union(search(spread.where(~home), elsewhere.where(~home)))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    table = read_table(spark, tables_dir, "embeddings")
    vectors = materialize(whole_vectors(table, "vec_id", "embedding", 64.0), "vectors")
    return top_k(vectors, F.col("vec_id") % 20 == 0, 20)
