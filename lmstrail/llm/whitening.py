"""Whitening of embeddings from exact variances.

Whitened vectors have uncorrelated components of variance one, so distances
between them are not ruled by the few directions that all texts share. The
covariances come from variances alone: since

    var(a + b) = var(a) + var(b) + 2 cov(a, b),

it is enough to sum up squares, for every dimension and for the sum of every
pair of dimensions. Components are whole numbers, and squares are taken of
their distance from the whole number nearest the mean, so every sum is exact
and does not depend on how the rows are spread over tasks. A task sends one
row per pair of dimensions; the driver receives the sums over all tasks, whose
number depends on the length of a vector and not on the number of rows.

Odd input: vectors that are null or empty, or hold a null or a number that is
not finite, take no part; neither do vectors of another length than most have.
Repeated rows count as often as they occur. Directions in which the vectors do
not differ cannot be whitened and have no component, so an empty table, a
single vector or equal vectors give an empty result. Columns other than the id
and the vector are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.llm.corpus import read_table
from lmstrail.session import materialize

SCALE = 1024.0
OFFSET = 100_000
COMPONENTS = 8
LONG = 2**63
SUMS = "a int, b int, total decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``center`` is the whole number nearest each mean,
    and ``rest`` is what the sum over all vectors has beyond ``n`` centers."""

    n: int
    center: np.ndarray
    rest: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def whole_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: float = SCALE, offset: int = OFFSET
) -> DataFrame:
    """(vec_id, x): every usable vector with ``floor(scale * c) + offset`` for each component c."""

    def usable(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    doubles = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v")
    ).where((F.size("v") > 0) & F.forall("v", usable))
    whole = doubles.select("vec_id", F.transform("v", lambda c: F.floor(c * scale).cast("long") + offset).alias("x"))
    usual = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("x") == (usual["length"] if usual else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _room_for(values: np.ndarray, most: float) -> np.ndarray:
    """``values`` as machine integers if results up to ``most`` fit, else as unbounded ones."""
    return values if most < LONG / 2 else values.astype(object)


def _sums(vectors: DataFrame, of_rows: Callable[[np.ndarray], Iterator[tuple[int, int, np.ndarray]]]) -> dict:
    """Exact totals over all rows, by pair of dimensions.

    ``of_rows`` takes a matrix of rows and yields (a, first b, sums for that b and the following ones).
    """

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for a, b, sums in of_rows(_matrix(batch)):
                    totals[a, b] = totals.get((a, b), 0) + sums.astype(object)
        for (a, b), sums in totals.items():
            columns = [pa.array([a] * len(sums), pa.int32()), pa.array(range(b, b + len(sums)), pa.int32()),
                       pa.array(list(map(Decimal, sums.tolist())), pa.decimal128(38))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "total"])

    rows = vectors.select("x").mapInArrow(add_up, SUMS).groupBy("a", "b").agg(F.sum("total").alias("total"))
    return {(r.a, r.b): int(r.total) for r in rows.collect()}


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of ``vectors`` (as :func:`whole_vectors` gives them), or
    None if they do not differ."""
    n = vectors.count()

    def plain(x: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        yield 0, 0, _room_for(x, float(np.abs(x).max()) * len(x)).sum(axis=0)

    by_dimension = _sums(vectors, plain)
    size = len(by_dimension)
    sums = [by_dimension[0, i] for i in range(size)]
    center = np.array([(2 * s + n) // (2 * n) for s in sums], np.int64)
    rest = [s - n * int(c) for s, c in zip(sums, center)]

    def squares(x: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        y = x - center
        y = _room_for(y, (2.0 * float(np.abs(y).max())) ** 2 * len(y))
        for a in range(size):
            yield a, a, (y[:, a : a + 1] ** 2).sum(axis=0)
            yield a, a + 1, ((y[:, a : a + 1] + y[:, a + 1 :]) ** 2).sum(axis=0)

    square_sums = _sums(vectors, squares)

    def spread(a: int, b: int) -> int:
        """n² times the variance of dimension ``a``, or of the sum of two dimensions."""
        return n * square_sums[a, b] - (rest[a] if a == b else rest[a] + rest[b]) ** 2

    covariance = np.zeros((size, size))
    for a, b in combinations_with_replacement(range(size), 2):
        shared = 2 * spread(a, a) if a == b else spread(a, b) - spread(a, a) - spread(b, b)
        covariance[a, b] = covariance[b, a] = shared / (2 * n**2)
    if not covariance.any():
        return None
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1], directions.T[::-1]
    differing = variances > variances[0] * size * np.finfo(float).eps
    kept = min(components, int(differing.sum()))
    directions = directions[:kept]
    largest = np.take_along_axis(directions, np.abs(directions).argmax(axis=1)[:, None], axis=1)
    return Whitening(n, center, np.array(rest, np.int64), directions * np.sign(largest), variances[:kept],
                     float(np.trace(covariance)))


def whiten(vectors: DataFrame, whitening: Whitening) -> DataFrame:
    """(vec_id, deviation, whitened): every vector's whitened components.

    ``deviation`` is the sum of (n * x - S)² over the dimensions, where S is the
    sum of a dimension over all vectors; it is null where it does not fit 64 bits.
    """
    n, center, rest = whitening.n, whitening.center, whitening.rest
    scaled = (whitening.directions / np.sqrt(whitening.variances)[:, None]).T

    def rotate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            y = _matrix(batch) - center
            most = (n * (float(np.abs(y).max()) + 1)) ** 2 * y.shape[1]
            deviations = ((_room_for(y, most) * n - rest) ** 2).sum(axis=1).tolist()
            whitened = (y - rest / n) @ scaled
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    pa.array([d if d < LONG else None for d in deviations], pa.int64()),
                    pa.FixedSizeListArray.from_arrays(whitened.ravel(), scaled.shape[1]).cast(pa.list_(pa.float64())),
                ],
                ["vec_id", "deviation", "whitened"],
            )

    return vectors.mapInArrow(rotate, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of stored whitened vectors is from the identity, in its worst entry."""
    pairs = list(combinations_with_replacement(range(components), 2))
    row = whitened.select([F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for (a, b), value in zip(pairs, row))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus's embeddings along their strongest directions, one row per
    vector and component, with how well the whitening fits."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    found = fit(vectors)
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    if found is None:
        return spark.createDataFrame([], schema)
    rows = materialize(whiten(vectors, found), "whitened")
    explained = F.array(*[F.lit(float(v) / found.total_variance) for v in found.variances])
    error = identity_error(rows, len(found.variances))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_place", "whitened")).select(
        "vec_id",
        (F.col("_place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("_place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
