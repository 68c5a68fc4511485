"""Token ids in Arrow files of equal-length sequences.

The documents' ids form one long stream in ascending id order, which is cut
into sequences of a fixed length. Every file holds record batches with two
fixed-size-list columns: ``ids`` and ``mask`` (false where the last sequence
of a file is padded). All batches but the last have the same number of
sequences, so any sequence is found by arithmetic and read without copying.
A second file beside it lists the documents: id, first token, and length.

A task names its files after its own attempt, and only the attempts that
Spark accepted appear in the list of files, so lost executors and repeated
tasks leave no wrong data behind.

Odd input: null and empty texts hold only the end id; rows without an id come
first; rows with equal ids stay next to each other; an empty table gives no
documents. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lmstrail.llm.corpus import read_table
from lmstrail.llm.tokens import text_encoder, tokenizer_path
from lmstrail.session import materialize, work_dir

SEQUENCE_LENGTH = 1024
BATCH_SEQUENCES = 256
END_ID = 2
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; local files are memory-mapped."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri
    system, path = fs.FileSystem.from_uri(uri.replace("file:/", "file:///", 1) if "://" not in uri else uri)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


class SequenceWriter:
    """Writes a stream of ids as equal-length sequences with masks."""

    def __init__(self, sink, length: int, dtype: str = "<u2"):
        self._dtype, self._length = np.dtype(dtype), length
        self._schema = pa.schema(
            [("ids", pa.list_(pa.from_numpy_dtype(self._dtype), length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._waiting = bytearray()
        self._batch_bytes = BATCH_SEQUENCES * length * self._dtype.itemsize

    def _write(self, data: bytes) -> None:
        ids = np.frombuffer(data, self._dtype)
        padding = -len(ids) % self._length
        mask = np.ones(len(ids) + padding, bool)
        mask[len(ids) :] = False
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(np.pad(ids, (0, padding))), self._length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self._length),
        ]
        self._file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self._schema))

    def add(self, ids: bytes) -> None:
        self._waiting += ids
        while len(self._waiting) >= self._batch_bytes:
            self._write(bytes(self._waiting[: self._batch_bytes]))
            del self._waiting[: self._batch_bytes]

    def close(self) -> None:
        if self._waiting:
            self._write(bytes(self._waiting))
        self._file.close()


class SequenceFile:
    """Random access to the sequences and tokens of one file."""

    def __init__(self, system: fs.FileSystem, path: str):
        self._file = pa.ipc.open_file(system.open_input_file(path))
        self.length = self._file.schema.field("ids").type.list_size

    def sequence(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of one sequence."""
        batch = self._file.get_batch(index // BATCH_SEQUENCES)
        ids, mask = (batch.column(c)[index % BATCH_SEQUENCES].values for c in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> Iterator[np.ndarray]:
        """``count`` ids from ``start`` on, as views of one batch each."""
        per_batch = BATCH_SEQUENCES * self.length
        while count:
            batch, at = divmod(start, per_batch)
            take = min(count, per_batch - at)
            yield self._file.get_batch(batch).column("ids").flatten().slice(at, take).to_numpy()
            start, count = start + take, count - take


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int = END_ID,
    length: int = SEQUENCE_LENGTH,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write every document's ids below ``folder``; returns the list of files.

    The list has one row per file: ``position`` (files in ascending order of
    ids), ``file``, ``n_tokens`` and ``before``, the number of ids in the files
    before it. Ids must fit 16 bits.
    """
    end = end_id.to_bytes(2, "little")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}"
        system, path = open_folder(folder)
        writer, index, total = None, None, 0
        for batch in batches:
            if writer is None:
                encoder = text_encoder(tokenizer, "<u2")
                system.create_dir(path, recursive=True)
                ids_sink = system.open_output_stream(f"{path}/{name}.arrow")
                index_sink = system.open_output_stream(f"{path}/{name}.documents.arrow")
                writer, index = SequenceWriter(ids_sink, length), pa.ipc.new_file(index_sink, DOCUMENTS)
            starts, counts = [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py()) + end
                writer.add(ids)
                starts.append(total)
                counts.append(len(ids) // 2)
                total += counts[-1]
            index.write_batch(pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts, pa.int64()), pa.array(counts, pa.int64())], schema=DOCUMENTS))
        if writer is not None:
            for opened in (writer, index, ids_sink, index_sink):
                opened.close()
            yield pa.RecordBatch.from_pydict({"position": [task.partitionId()], "file": [name], "n_tokens": [total]})

    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files = materialize(ordered.mapInArrow(write, "position long, file string, n_tokens long"), "token_files")
    earlier = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """Every document as the files hold it: its place in the whole stream of
    ids, its number of ids, and their checksum as little-endian unsigned
    32-bit integers."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sequences = SequenceFile(system, f"{path}/{name}.arrow")
                index = pa.ipc.open_file(system.open_input_file(f"{path}/{name}.documents.arrow"))
                for k in range(index.num_record_batches):
                    part, sums, starts = index.get_batch(k), [], []
                    for start, count in zip(part.column(1).to_pylist(), part.column(2).to_pylist()):
                        crc = 0
                        for ids in sequences.tokens(start, count):
                            crc = zlib.crc32(ids.astype("<u4"), crc)
                        sums.append(crc)
                        starts.append(before + start)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0), pa.array(starts, pa.int64()), part.column(2), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    spread = files.select("file", "before").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files in the shared folder and read every document back."""
    folder = work_dir(spark, "tokens")
    docs = read_table(spark, tables_dir, "documents")
    return read_documents(write_token_files(docs, folder, tokenizer_path("word_bpe_49k.json")), folder)
