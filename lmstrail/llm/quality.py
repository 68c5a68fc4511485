"""A sparse ensemble of readable rules that scores document quality.

Shallow trees are grown on statistics of labelled texts. Every path from a
root to a node is a rule, a conjunction such as "few distinct words and many
symbols". A logistic regression with a lasso penalty weighs the rules and sets
most weights to zero; what is left becomes one Spark column expression, which
scores any number of documents without Python.

Odd input: null and empty texts have all statistics zero and get a score like
any other; unlabelled rows and null labels are not learnt from; of repeated
labels the mean decides; labels of only one kind give that kind's share as the
score of every document, and no labels at all give one half. An empty table
gives an empty result. Only the text decides the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lmstrail.llm.corpus import few_rows, read_table
from lmstrail.session import materialize

TREES = 12
TREE_DEPTH = 3
LASSO = 5e-4
SEED = 7
KEEP_FROM = 0.3

#: Character classes whose share of a text's bytes is a statistic.
CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "stop": b".,;:?",
    "exclaim": b"!",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "line": b"\n",
}
STATISTICS = ["words", "word_length", "distinct", "repeated", "distinct_lines", "line_words", "longest_word", *CLASSES]


def text_statistics(text: bytes | None) -> list[float]:
    """The :data:`STATISTICS` of one text: counts, means and shares."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(text)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        float(n),
        (size - n) / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
        n / len(lines),
        float(max(map(len, words))),
        *(float(counts[list(kind)].sum()) / size for kind in CLASSES.values()),
    ]


def with_statistics(docs: DataFrame, row: Column, text_column: str = "text") -> DataFrame:
    """(row, one column for each statistic) over every whole text; ``row`` is
    passed through unchanged."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            found = np.array([text_statistics(text.as_py()) for text in batch.column(1)]).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.T.copy())], ["row", *STATISTICS])

    selected = docs.select(row.alias("row"), F.col(text_column).cast("binary"))
    schema = StructType([selected.schema["row"], *[StructField(name, DoubleType()) for name in STATISTICS]])
    return selected.mapInArrow(measure, schema)


@dataclass(frozen=True)
class Condition:
    """One comparison of a statistic with a threshold."""

    statistic: str
    most: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value <= self.threshold if self.most else value > self.threshold


Rule = frozenset[Condition]


def rule_column(rule: Rule) -> Column:
    """1 where every condition of the rule holds, 0 elsewhere."""
    ordered = sorted(rule, key=lambda c: (c.statistic, c.most, c.threshold))
    return reduce(and_, (c.column() for c in ordered)).cast("double")


def _paths(node, path: Rule = frozenset()) -> Iterator[Rule]:
    if path:
        yield path
    if node.subtreeDepth():
        name, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        yield from _paths(node.leftChild(), path | {Condition(name, True, threshold)})
        yield from _paths(node.rightChild(), path | {Condition(name, False, threshold)})


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules; ``score`` is the chance of label 1."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = reduce(lambda a, b: a + b, (rule_column(r) * w for r, w in self.weights.items()), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame) -> RuleEnsemble:
    """Learn from rows with all statistics and a ``label`` from 0 to 1."""
    labelled = labelled.where(F.col("label").isNotNull()).withColumn("label", F.round("label").cast("double"))
    rows, ones = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not rows or ones in (0, rows):
        share = min(max(ones / rows, 1e-6), 1 - 1e-6) if rows else 0.5
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    forest = RandomForestClassifier(
        featuresCol="_statistics", labelCol="label", numTrees=TREES, maxDepth=TREE_DEPTH, seed=SEED
    ).fit(VectorAssembler(inputCols=STATISTICS, outputCol="_statistics").transform(labelled))
    rules = list(dict.fromkeys(path for tree in forest.trees for path in _paths(tree._java_obj.rootNode())))
    names = [f"_rule_{k}" for k in range(len(rules))]
    ruled = labelled.select("label", *[rule_column(r).alias(n) for r, n in zip(rules, names)])
    model = LogisticRegression(
        featuresCol="_rules", labelCol="label", elasticNetParam=1.0, regParam=LASSO, maxIter=60
    ).fit(VectorAssembler(inputCols=names, outputCol="_rules").transform(ruled))
    weights = {r: float(w) for r, w in zip(rules, model.coefficients.toArray()) if w}
    return RuleEnsemble(float(model.intercept), weights)


def is_held_out(doc_id: str) -> Column:
    """A fifth of the documents, by id, that labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _training_rows(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and mean label of the labelled documents that are not held out."""
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("row")).agg(F.avg("quality").alias("label"))
    return materialize(measured.where(~is_held_out("row")).join(marks, "row"), "labelled")


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document.

    ``labels`` has ``doc_id`` and ``quality``. A document is predicted good
    from a score of 0.3 on, so only clearly bad ones are turned down.
    """
    measured = materialize(with_statistics(docs, F.col(id_column).cast("long"), text_column), "statistics")
    score = fit_rules(_training_rows(measured, labels)).score()
    scored = measured.select(F.col("row").alias("doc_id"), is_held_out("row").alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that are predicted good, by rules learnt from ``labels``."""
    labelled = docs.join(labels.select(F.col("doc_id").alias(id_column)).distinct(), id_column, "left_semi")
    measured = with_statistics(labelled, F.col(id_column).cast("long"), text_column)
    score = fit_rules(_training_rows(measured, labels)).score()
    whole_rows = with_statistics(docs, F.struct(*[F.col(f"`{name}`") for name in docs.columns]), text_column)
    return whole_rows.where(score >= KEEP_FROM).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document of the corpus."""
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
