"""Exact copies found by a stateful stream.

Documents arrive as a stream of digests. For every digest the state, kept on
disk in RocksDB and never expired, retains the number of rows, the stable id
of the document that stays (the largest id), and where its text lies (file and
row). Texts are not moved for this. Where a digest was met more than once, the
full texts are compared, and texts that only share a digest are told apart.

With a folder for the state, a later call on a table that has gained files
hashes the new files only and continues from the state. A call that was stopped
is made good by the next one: files that were not hashed to the end are hashed
again, and at most one batch is replayed, whose output is overwritten. Texts
that share a digest are compared anew in every call.

Odd input: null counts as empty text; of rows that repeat with id and text,
exactly one stays; a row without an id stays only if no copy has one; an empty
table gives an empty result. Columns other than the id and the text are
ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.llm.corpus import in_files, read_table, whole_row, with_locations
from lmstrail.session import materialize_small, work_dir

#: State on disk; many small stores neither reserve space ahead nor copy themselves at every batch.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FILES_PER_BATCH = 10_000
#: Groups of this many copies are joined apart from the others, since one task would get all their rows.
LARGE_GROUP = 500


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _store_new_digests(texts: DataFrame, root: str) -> DataFrame:
    """Store the rows of ``texts`` from files not seen before; returns those of all files.

    Every call writes a part of its own. A part that was left unfinished has no
    success marker, was never streamed, and is overwritten.
    """
    spark, stored = texts.sparkSession, f"{root}/digests"
    finished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{stored}/part=*/_SUCCESS")
    file_system = finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = len(file_system.globStatus(finished) or [])
    if parts:
        before = spark.read.parquet(stored).where(F.col("part") < parts)
        seen = [row["_file"] for row in before.select("_file").distinct().collect()]
        texts = texts.where(~F.col("_file").isin(seen))
    texts.write.mode("overwrite").parquet(f"{stored}/part={parts}")
    return spark.read.parquet(stored)


def _follow_digests(spark: SparkSession, incoming: str, root: str) -> DataFrame:
    """Stream the digests below ``incoming`` through the keyed state; returns
    the latest state of each digest."""

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/state/batch={batch_id}")

    stream = (
        spark.readStream.schema(spark.read.parquet(incoming).schema)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(incoming)
    )
    state = stream.groupBy("digest").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "_file", "_row")).alias("keep")
    )
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            state.writeStream.outputMode("update")
            .foreachBatch(keep)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    schema = "digest string, group_size long, keep struct<doc_id: bigint, _file: string, _row: bigint>"
    updates = spark.read.schema(f"{schema}, batch int").parquet(f"{root}/state")
    return updates.groupBy("digest").agg(F.max(F.struct("group_size", "keep")).alias("last")).select("digest", "last.*")


def exact_copies(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256,
    state_dir: str | None = None,
) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    the ``digest`` of its text, and its place (``_file``, ``_row``).

    ``state_dir`` is a shared folder that keeps the state for later calls on the
    same table, whose files may be added to but not changed.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = with_locations(
        docs, F.col(id_column).cast("long").alias("doc_id"), digest(text).alias("digest"), text.alias("_text")
    )
    root = state_dir or work_dir(spark, "exact_dedup")
    rows = _store_new_digests(texts.drop("_text"), root).drop("part")
    if rows.isEmpty():
        return rows.select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(0).cast("long").alias("group_size"),
            F.lit(True).alias("kept"), "digest", "_file", "_row",
        )
    groups = _follow_digests(spark, f"{root}/digests", root)

    met_again = materialize_small(groups.where("group_size > 1").select("digest"), "met_again")
    hits = texts.join(met_again, "digest", "left_semi")
    unlike = materialize_small(
        hits.groupBy("digest").agg((F.min("_text") != F.max("_text")).alias("unlike")).where("unlike").select("digest"),
        "unlike",
    )
    large = materialize_small(groups.where(F.col("group_size") >= LARGE_GROUP), "large_groups")
    others = rows.join(large.select("digest"), "digest", "left_anti")
    found = others.join(groups, "digest").unionByName(rows.join(large, "digest"))
    if not unlike.isEmpty():
        apart = texts.join(unlike, "digest", "left_semi")
        by_text = apart.groupBy("digest", "_text").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "_file", "_row")).alias("keep")
        )
        found = found.join(unlike, "digest", "left_anti").unionByName(
            apart.join(by_text, ["digest", "_text"]).drop("_text")
        )
    return found.select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("keep._file") == F.col("_file")) & (F.col("keep._row") == F.col("_row"))).alias("kept"),
        "digest",
        "_file",
        "_row",
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    docs = in_files(docs)
    placed = with_locations(docs, whole_row())
    dropped = exact_copies(docs, id_column, text_column).where(~F.col("kept")).select("_file", "_row")
    return placed.join(materialize_small(dropped, "dropped"), ["_file", "_row"], "left_anti").select("_document.*")


def copies_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of the corpus stays for every group of equal texts."""
    found = exact_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
