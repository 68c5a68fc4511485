"""Packing documents into training sequences by best fit, longest first.

Documents are tokenized where they lie, and only the lengths of their pieces
travel. Pieces are dealt by hash into shards of a fixed expected size, and
each shard is packed on its own: the longest piece comes first and goes into
the open sequence that it leaves the least room in. A shard wastes less than
one sequence more than packing everything at once would, so the loss shrinks
with the shard size and not with the corpus.

Odd input: null and empty texts become a piece that holds only the end id;
repeated rows are packed as often as they occur; rows without an id are
packed too; an empty table gives an empty result. Columns other than the id
and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.llm.corpus import few_rows, read_table
from lmstrail.llm.tokens import text_encoder, tokenizer_path
from lmstrail.session import materialize

CAPACITY = 2048
END_ID = 0
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
SHARD_PIECES = 16_384


def piece_bounds(n_tokens: int, capacity: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones, but for the first."""
    start, length = 0, n_tokens % capacity or min(n_tokens, capacity)
    while start < n_tokens:
        yield start, length
        start, length = start + length, capacity


def tokenize_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The pieces of every document, each with its length and the checksum of its ids.

    A document is its token ids followed by ``end_id``. ``ids_crc32`` covers
    the ids as little-endian unsigned 32-bit integers.
    """
    end = end_id.to_bytes(4, "little")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in few_rows(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                for k, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    rows.append((doc_id, k, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    selected = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return selected.mapInArrow(pieces, PIECE_SCHEMA)


class OpenSequences:
    """Open sequences by room left, in a segment tree over all room sizes.

    Each tree node counts the open sequences below it, so the tightest one
    with enough room is found, and a sequence is moved, in logarithmic time.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self._open[room].append(sequence)
            self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (sequence, room) with the least room of at least ``need``."""
        node = need + self._leaves
        while not self._count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._open[room].pop(), room


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """(sequence, offset) of each length; ``lengths`` come longest first."""
    sequences, offsets, used = [], [], 0
    still_open = OpenSequences(capacity)
    for length in lengths:
        found = still_open.take_tightest(length)
        if found is None:
            found, used = (used, capacity), used + 1
        sequence, room = found
        sequences.append(sequence)
        offsets.append(capacity - room)
        still_open.put(sequence, room - length)
    return sequences, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and gapless ``offset`` that each one gets.

    ``pieces`` has the columns of :func:`tokenize_pieces` and should be stored,
    since it is read twice. Lengths lie between 1 and ``capacity``.
    """
    shards = -(-pieces.count() // shard_pieces) or 1

    def pack_shard(key: tuple[int], frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        sequences, offsets = best_fit(frame["length"].tolist(), capacity)
        frame["sequence_id"] = [key[0] + shards * s for s in sequences]
        frame["offset"] = offsets
        return frame.drop(columns="_shard")

    dealt = pieces.withColumn("_shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)))
    return dealt.groupBy("_shard").applyInPandas(pack_shard, f"{PIECE_SCHEMA}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the corpus packed into sequences of at most 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = tokenize_pieces(docs, tokenizer_path("byte_bpe_50k.json"))
    return pack(materialize(pieces, "pieces"))
