"""The corpus pipeline over made-up documents, odd rows and empty tables."""

import random

import corpus_pipeline
from lmstrail.llm import mixing
from lmstrail.session import work_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _file string, `a.b` string"


def write_corpus(spark, rows, parts, order):
    folder = work_dir(spark, "test_corpus")
    docs = spark.createDataFrame(rows, DOCUMENTS).repartition(parts).sortWithinPartitions(order)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], r[0] % 2) for r in rows if r[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_keeps_documents_whole_and_repeats_itself(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randint(20, 80))) for _ in range(60)]
    texts += [texts[1], texts[1], f"{texts[3]} end", None, "", "one"]
    rows = [(i, text, "en", rng.choice(["a", "b", None]), 1, "x", "y") for i, text in enumerate(texts)]
    runs = [corpus_pipeline.run(spark, write_corpus(spark, rows, 1, "doc_id")) for _ in range(2)]
    first, second = ({tuple(r) for r in run.select("doc_id", "piece", "length").collect()} for run in runs)
    assert first == second and first
    assert not {1, 60} & {doc_id for doc_id, _, _ in first}  # equal texts leave the largest id only


def test_mix_does_not_depend_on_where_rows_lie(spark):
    rows = [(i, "w " * (i % 9), "en", "ab"[i % 2], 1, "x", "y") for i in range(200)]
    folders = [write_corpus(spark, rows, *how) for how in ((1, "doc_id"), (4, "text"))]
    mixes = [mixing.mixture(spark.read.parquet(f"{folder}/documents.parquet")).collect() for folder in folders]
    assert sorted(mixes[0]) == sorted(mixes[1]) and len(mixes[0]) > 200
    assert {(r["_file"], r["a.b"]) for r in mixes[0]} == {("x", "y")}


def test_pipeline_of_empty_tables_is_empty(spark):
    assert corpus_pipeline.run(spark, write_corpus(spark, [], 1, "doc_id")).count() == 0
