"""Spans found in texts: one shape for all detectors, and digests of them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (kind, start, end, score): code points, the end exclusive.
Finding = tuple[str, int, int, float]

ARROW_FINDINGS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)
FINDINGS_SCHEMA = "doc_id long, findings array<struct<kind: string, start: long, end: long, score: double>>"


def matches(pattern: re.Pattern, text: str, kind: str, holds: Callable[[re.Match], bool] = bool) -> list[Finding]:
    """Leftmost non-overlapping matches that hold."""
    return [(kind, *m.span(), 0.0) for m in pattern.finditer(text) if holds(m)]


def find_in_texts(
    docs: DataFrame, detector: Callable[[], Callable[[list[str]], list[list[Finding]]]], id_column: str, text_column: str
) -> DataFrame:
    """(doc_id, findings) for every document; null counts as empty text.

    ``detector`` is called once per task and returns a function from a batch
    of texts to the findings of each.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        detect = detector()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                found = detect([text or "" for text in part.column(1).to_pylist()])
                rows = [[dict(zip(("kind", "start", "end", "score"), f)) for f in one] for one in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, ARROW_FINDINGS)], ["doc_id", "findings"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(find, FINDINGS_SCHEMA)


def count_kind(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")


def joined_spans(kinds: list[str] | None = None) -> Column:
    """``kind:start:end`` of the findings (of some kinds), joined by commas."""
    chosen = F.filter("findings", lambda f: f["kind"].isin(kinds)) if kinds else F.col("findings")
    return F.array_join(F.transform(chosen, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
