"""Byte-pair encoding of texts of any length, and decoding.

A long text is cut into pieces that many tasks encode at once. The pieces are
then put together like a tree, neighbour by neighbour. Tokens far from a cut
are right already; around it, a window of text is encoded again and grows until
its first and last tokens are those that the two sides have there. Everything
outside the window then stands as it is, and the result is exactly what
encoding the whole text at once gives, also for text without any break.

Why this is exact: a token sequence is the encoding of its text if every two
neighbouring tokens are the encoding of theirs, and each two neighbours lie in
one of the two sides or in the window. A window must not start or end where the
tokenizer would cut words differently for lack of what lies outside: inside a
character, before an apostrophe, or after white space.

Odd input: null and empty texts have no tokens and decode to the empty text;
repeated rows and rows without an id are encoded like any other; an empty table
gives an empty result. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.llm.corpus import read_table, with_locations
from lmstrail.llm.tokens import special_tokens, text_encoder, token_bytes, tokenizer_path

PIECE_CHARACTERS = 65_536
FIRST_WINDOW = 16
AGREEING = 4
WIDTH = 4
ENCODED = "doc_id long, ids binary"


class Joiner:
    """Joins the encodings of neighbouring texts; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[str], bytes], meaning: list[bytes]):
        self._encode, self._meaning = encode, meaning

    def _bytes(self, ids: bytes) -> bytes:
        return b"".join(map(self._meaning.__getitem__, memoryview(ids).cast("I")))

    def _may_start(self, ids: bytes, at: int) -> bool:
        """Whether a window may start at token ``at``: on a character that is no apostrophe."""
        first = self._bytes(ids[WIDTH * at : WIDTH * (at + 1)])[:1]
        return first != b"'" and not 0x80 <= first[0] < 0xC0

    def _may_end(self, ids: bytes, at: int) -> bool:
        """Whether a window may end before token ``at``: on a whole character that is no white space."""
        if 0x80 <= self._bytes(ids[WIDTH * at : WIDTH * (at + 1)])[0] < 0xC0:
            return False
        before = self._bytes(ids[WIDTH * max(0, at - 4) : WIDTH * at]).decode(errors="ignore")
        return bool(before) and not before[-1].isspace()

    def join(self, left: bytes, right: bytes) -> bytes:
        """The encoding of the text of ``left`` followed by that of ``right``."""
        before, after, window = len(left) // WIDTH, len(right) // WIDTH, FIRST_WINDOW
        while True:
            start, end = max(0, before - window), min(after, window)
            while start and not self._may_start(left, start):
                start -= 1
            while end < after and not self._may_end(right, end):
                end += 1
            old_left, old_right = left[WIDTH * start :], right[: WIDTH * end]
            ids = self._encode(self._bytes(old_left + old_right).decode())
            agreeing = WIDTH * AGREEING
            if (not start or ids[:agreeing] == old_left[:agreeing]) and (
                end == after or ids[-agreeing:] == old_right[-agreeing:]
            ):
                return left[: WIDTH * start] + ids + right[WIDTH * end :]
            window *= 2

    def join_all(self, parts: list[bytes]) -> bytes:
        """The encoding of all texts of ``parts`` in a row."""
        while len(parts) > 1:
            pairs = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = pairs + parts[len(parts) // 2 * 2 :]
        return parts[0]


def _encode_rows(tokenizer: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the last column, a text, by its ``ids``."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            *others, texts = batch.columns
            ids = pa.array([encoder.encode(text.as_py()) for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*others, ids], [*batch.schema.names[:-1], "ids"])

    return encode


def encode_documents(
    docs: DataFrame,
    tokenizer: str,
    piece_characters: int = PIECE_CHARACTERS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, ids): the token ids of every text as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a file with a byte-level vocabulary. Strings of
    its special tokens get their special ids.
    """
    text = F.col(text_column)
    long = F.coalesce(F.length(text) > piece_characters, F.lit(False))
    doc_id = F.col(id_column).cast("long").alias("doc_id")
    whole = docs.where(~long).select(doc_id, text.alias("text")).mapInArrow(_encode_rows(tokenizer), ENCODED)

    special = "|".join(map(re.escape, special_tokens(tokenizer)))
    around_special = f"(?={special})|(?<={special})" if special else "(?!)"
    # a special token stands alone between two parts that never join
    parts = with_locations(docs.where(long), doc_id, text.alias("text")).select(
        "_file", "_row", "doc_id", F.posexplode(F.split("text", around_special)).alias("part", "_part_text")
    )
    pieces = parts.select(
        "_file", "_row", "doc_id", "part",
        F.posexplode(F.regexp_extract_all("_part_text", F.lit(f"(?s).{{1,{piece_characters}}}"), F.lit(0))).alias("piece", "text"),
    ).repartition("_file", "_row", "part", "piece")
    encoded = pieces.mapInArrow(
        _encode_rows(tokenizer), "_file string, _row long, doc_id long, part int, piece int, ids binary"
    )

    def put_together(frame: pd.DataFrame) -> pd.DataFrame:
        joiner = Joiner(text_encoder(tokenizer).encode, token_bytes(tokenizer))
        in_order = frame.sort_values(["part", "piece"]).groupby("part")["ids"]
        ids = b"".join(joiner.join_all(part.tolist()) for _, part in in_order)
        return pd.DataFrame({"doc_id": frame["doc_id"].iloc[:1], "ids": [ids]})

    return whole.unionByName(encoded.groupBy("_file", "_row").applyInPandas(put_together, ENCODED))


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` that the ids stand for."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meaning = token_bytes(tokenizer)
        for batch in batches:
            texts = [
                b"".join(map(meaning.__getitem__, memoryview(ids.as_py()).cast("I"))).decode(errors="replace")
                for ids in batch.column("ids")
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"{ENCODED}, text string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document of the corpus and decode it again, as digests of both."""
    tokenizer = tokenizer_path("byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(read_table(spark, tables_dir, "documents"), tokenizer), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / WIDTH).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
