"""Manifests, byte-pair encoding and whitening against plain versions.

All texts and numbers here are made up for the tests.
"""

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lmstrail.llm import byte_pairs, merkle_manifest, whitening
from lmstrail.llm.tokens import text_encoder, token_bytes, tokenizer_path

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, tree string"
BYTES = tokenizer_path("byte_bpe_50k.json")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def plain_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_root(rows):
    by_lang = {}
    for row in sorted(rows, key=lambda r: r[0]):
        by_lang.setdefault(row[2], []).append(plain_leaf(row))
    in_order = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    return plain_levels([plain_levels(by_lang[lang])[-1][0] for lang in in_order])[-1][0]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(5)
    langs = [None, "", "en", "en", "en", "dé", "￿", "\U0001f600"]
    return [(i, None if i % 9 == 0 else "s", rng.choice(langs), i, "wörd " * rng.randint(0, 9), "x") for i in range(150)]


@pytest.mark.parametrize("height", [1, 3, 12])
def test_manifest_equals_one_plain_tree_at_any_block_size(spark, monkeypatch, corpus, height):
    monkeypatch.setattr(merkle_manifest, "BLOCK_HEIGHT", height)
    docs = spark.createDataFrame(corpus, DOCUMENTS)
    manifest = merkle_manifest.build_manifest(docs)
    later = docs.where("doc_id != 3").withColumn("text", F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text")))
    added = spark.createDataFrame([(900, None, "en", 1, "new", "x")], DOCUMENTS)
    found = {r.doc_id: r for r in merkle_manifest.check_documents(later.union(added), manifest).collect()}
    assert len(found) == 151 and {r.root for i, r in found.items() if i != 900} == {plain_root(corpus)}
    assert [i for i, r in sorted(found.items()) if not r.verified] == [3, 4, 900]
    assert all(found[row[0]].leaf == plain_leaf(row) for row in corpus)
    assert found[3].folded_root is None and found[4].folded_root != found[4].root and found[900].leaf is None


def test_manifest_of_odd_tables(spark):
    repeated = [(1, None, None, None, None, "x")] * 2 + [(None, "a", "en", 1, "t", "x")] * 2 + [(1, "b", "en", 2, "u" * 50_000, "x")]
    docs = spark.createDataFrame(repeated, DOCUMENTS)
    found = merkle_manifest.check_documents(docs, merkle_manifest.build_manifest(docs)).collect()
    assert len(found) == 5 and all(r.verified for r in found)
    empty = docs.limit(0)
    assert merkle_manifest.check_documents(empty, merkle_manifest.build_manifest(empty)).count() == 0


def test_stored_order_keeps_subtrees_together():
    for levels in range(1, 9):
        every = np.concatenate([merkle_manifest.places(levels, depth) for depth in range(levels)])
        assert sorted(every) == list(range(2**levels - 1))
    # four levels: the upper two come first, then four subtrees of two levels
    assert merkle_manifest.places(4, 2).tolist() == [3, 6, 9, 12]
    assert merkle_manifest.places(4, 3).tolist() == [4, 5, 7, 8, 10, 11, 13, 14]


@pytest.mark.parametrize("letters", ["ab", "'s !", " \n\tx", "é日🎉a", "the ing un12", "' 're?!", "x", " "])
def test_joined_pieces_have_the_tokens_of_the_whole(letters):
    encoder, plain = text_encoder(BYTES), Tokenizer.from_file(BYTES)
    joiner, rng = byte_pairs.Joiner(encoder.encode, token_bytes(BYTES)), random.Random(letters)
    for _ in range(150):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(2, 300)))
        size = rng.randint(1, 80)
        parts = [encoder.encode(text[i : i + size]) for i in range(0, len(text), size)]
        ids = np.frombuffer(joiner.join_all(parts), "<u4").tolist()
        assert ids == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("piece", [7, 65_536])
def test_documents_are_encoded_like_whole_texts_and_decode_to_themselves(spark, piece):
    texts = [None, "", "a", "x" * 999, "end <|endoftext|>  next<|endoftext|><|endoftext|>", "It's  Ünï\n\n cødé 🎉 " * 9, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id at all")], "doc_id long, text string")
    encoded = byte_pairs.encode_documents(docs.withColumn("_file", F.lit(1)), BYTES, piece)
    plain = Tokenizer.from_file(BYTES)
    found = {r.doc_id: r for r in byte_pairs.decode_documents(encoded, BYTES).collect()}
    for i, text in [*enumerate(texts), (None, "no id at all")]:
        ids = np.frombuffer(found[i].ids, "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids and found[i].text == (text or "")
    assert byte_pairs.encode_documents(docs.limit(0), BYTES, piece).count() == 0


def test_whitening_equals_numpy_and_leaves_odd_vectors_out(spark):
    values = np.random.default_rng(7).normal(size=(400, 6)) @ np.diag([9, 7, 5, 3, 2, 1.0])
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "id long, v array<double>").repartition(5)
    vectors = whitening.whole_vectors(table, "id", "v")
    found = whitening.fit(vectors, 4)
    x = np.floor(values * 1024).astype(int) + 100_000
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    whitened = whitening.whiten(vectors, found)
    got = {r.vec_id: r for r in whitened.collect()}
    assert sorted(got) == list(range(400))
    assert np.allclose(np.abs([got[i].whitened for i in range(400)]), np.abs(want), atol=1e-9)
    assert got[5].deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[5], x.sum(axis=0)))
    assert whitening.identity_error(whitened, 4) < 1e-9


def test_sums_stay_exact_for_large_numbers_and_equal_vectors_have_no_direction(spark):
    large = spark.createDataFrame([(1, [3e9, 0.0]), (2, [-3e9, 0.0]), (3, [1.0, 0.0])], "id long, v array<double>")
    found = whitening.fit(whitening.whole_vectors(large, "id", "v"))
    assert len(found.variances) == 1 and found.variances[0] == pytest.approx((3e9 * 1024) ** 2 * 2 / 3)
    for table in (large.where("id = 1"), large.limit(0)):
        assert whitening.fit(whitening.whole_vectors(table, "id", "v")) is None
