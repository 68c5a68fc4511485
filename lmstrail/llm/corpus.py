"""Reading the tables of a text corpus, and naming the place of each row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.session import materialize

ROWS_AT_ONCE = 500


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the corpus, stored as ``<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself if it is read from files, else a copy in the shared folder."""
    return docs if docs.inputFiles() else materialize(docs, "documents")


def with_locations(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """``columns`` of ``docs`` with ``_file`` and ``_row``, which name each row's place.

    ``docs`` is a table read from Parquet files, with or without a filter;
    a frame that has no files is first written to the shared folder. A column
    :func:`whole_row` keeps all columns, whatever their names.
    """
    stored = in_files(docs)
    place = stored.metadataColumn("_metadata")
    return stored.select(*columns, place["file_path"].alias("_file"), place["row_index"].alias("_row"))


def whole_row() -> Column:
    """All columns of a row as one, which ``select("_document.*")`` takes apart again."""
    return F.struct("*").alias("_document")


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in short batches, so that what is made of each one stays small.

    Memory of batches that are done with goes back to the system: Spark keeps
    Python workers for later tasks, and they would hold on to it.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()
