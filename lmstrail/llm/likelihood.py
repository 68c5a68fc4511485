"""Masked pseudo-likelihood of documents.

Every token is predicted from the three tokens on each of its sides, as if it
were masked, and the logarithms of these chances are summed up for each
document.

The network is log-bilinear: every token has an input vector for each place
beside the masked token and an output vector of its own. The sum of the input
vectors around a place gives the chance of each group of tokens, and of each
token in its group. Both steps add up to one, so the chances are exact, while
a prediction costs about the square root of the vocabulary.

All documents train the network. In each round every Spark task trains a copy
in numpy on its own documents, and the copies are averaged in Spark, each input
vector by how often a task saw its token. Every document trains in one of the
rounds, whatever the size of the corpus.

Odd input: null and empty texts have no tokens, a likelihood of 0 and a null
mean; repeated rows count, and are scored, separately; an empty table gives an
empty result. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import copy
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmstrail.llm.corpus import read_table
from lmstrail.llm.tokens import text_encoder, tokenizer_path
from lmstrail.session import materialize

PLACES = (-3, -2, -1, 1, 2, 3)
REACH = max(PLACES)
SIZE = 16
#: A step learns as many tokens as the corpus has different ones, and at most STEP_TOKENS.
ROUNDS, STEP_TOKENS, RATE, SEED = 2, 8192, 0.15, 5
DOCUMENTS_AT_ONCE = 500
PIECE = 4096
VOCABULARY = 1 << 16
#: Exponentials of scores up to this size, and sums of them, stay within 32-bit floats.
SAFE_SCORE = 60


def encode_documents(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, ids) with 16-bit token ids, and per task one row of token counts."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = text_encoder(tokenizer, "<u2"), np.zeros(VOCABULARY, np.int64)
        names = ["doc_id", "ids", "token_counts"]
        for batch in batches:
            found = [encoder.encode(text.as_py()) for text in batch.column(1)]
            for start in range(0, len(found), DOCUMENTS_AT_ONCE):
                some = b"".join(found[start : start + DOCUMENTS_AT_ONCE])
                counts += np.bincount(np.frombuffer(some, "<u2"), minlength=VOCABULARY)
            no_counts = pa.nulls(len(found), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary()), no_counts], names)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([counts], pa.list_(pa.int64()))], names
        )

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column))
    return texts.mapInArrow(encode, "doc_id long, ids binary, token_counts array<long>")


def summed(cells: DataFrame, size: int) -> np.ndarray:
    """The totals of (cell, n) rows as one array of ``size`` numbers."""
    totals = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    result = np.zeros(size)
    result[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return result


def token_ranks(counts: np.ndarray) -> np.ndarray:
    """The rank of every token by frequency, from 1 on; 0 stands for the edge of a text."""
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(1, len(counts) + 1)
    return ranks


def joined(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All documents with edges between them, the places of their tokens, and the document of each."""
    owners = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    places = np.arange(len(owners)) + REACH * (owners + 1)
    stream = np.zeros(len(owners) + REACH * (len(documents) + 1), np.uint16)
    if len(owners):
        stream[places] = np.concatenate(documents)
    return stream, places, owners


def in_range(scores: np.ndarray) -> np.ndarray:
    """``scores``, less the highest of each column where exponentials might leave the range of floats."""
    highest = scores.max(axis=0)
    if len(highest) and not np.abs(highest).max() <= SAFE_SCORE:
        scores -= highest
    return scores


def log_chance(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log-chance of the chosen row in each column of ``scores``."""
    found = in_range(scores)[chosen, np.arange(len(chosen))]
    return found - np.log(np.exp(scores, out=scores).sum(axis=0))


def chance_gap(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The chances of all rows, less one for the chosen row of each column."""
    np.exp(in_range(scores), out=scores)
    scores *= 1 / scores.sum(axis=0)
    scores[chosen, np.arange(len(chosen))] -= 1
    return scores


class TokenNetwork:
    """Input vectors by place and token, output vectors by group and by token.

    The last number of an output vector is its bias. ``squares`` holds the sum
    of squared gradients of every vector, which sets its learning rate.
    """

    def __init__(self, counts: np.ndarray):
        """A network that knows only the frequencies, given from the most frequent token on."""
        random = np.random.default_rng(SEED)
        width = max(1, int(np.ceil(np.sqrt(len(counts)))))
        groups = max(1, -(-len(counts) // width))
        frequencies = np.zeros(groups * width)
        frequencies[: len(counts)] = counts
        frequencies = frequencies.reshape(groups, width)
        inputs = random.normal(0, 0.1, (len(PLACES), len(counts) + 1, SIZE))
        tops = random.normal(0, 0.1, (groups, SIZE + 1))
        members = random.normal(0, 0.1, (groups, width, SIZE + 1))
        tops[:, -1] = np.log(frequencies.sum(axis=1) + 1e-9)
        members[..., -1] = np.where(frequencies > 0, np.log(np.maximum(frequencies, 1)), -1e4)
        self.values = [a.astype(np.float32) for a in (inputs, tops, members)]
        self.squares = [np.full((*a.shape[:-1], 1), 1e-6, np.float32) for a in self.values]

    def _hidden(self, stream: np.ndarray, places: np.ndarray) -> np.ndarray:
        hidden = np.ones((len(places), SIZE + 1), np.float32)
        hidden[:, :-1] = sum(
            self.values[0][k].take(stream.take(places + place), axis=0) for k, place in enumerate(PLACES)
        )
        return hidden

    def _grouped(self, stream: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
        """The order of the places by group, their groups and members, and (group, slice) of each group."""
        groups, members = np.divmod(stream[places] - np.uint16(1), np.uint16(self.values[2].shape[1]))
        order = np.argsort(groups, kind="stable")
        bounds = np.searchsorted(groups[order], np.arange(len(self.values[1]) + 1))
        slices = [(g, slice(a, b)) for g, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
        return order, groups[order], members[order], slices

    def log_chances(self, stream: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The log-chance of the token at every place, given its neighbours."""
        order, groups, members, slices = self._grouped(stream, places)
        hidden, (_, tops, outputs) = self._hidden(stream, places[order]), self.values
        found = log_chance(tops @ hidden.T, groups)
        for g, part in slices:
            found[part] += log_chance(outputs[g] @ hidden[part].T, members[part])
        result = np.empty(len(places), np.float32)
        result[order] = found
        return result

    def _step(self, which: int, at, gradient: np.ndarray, rate: float) -> None:
        squares = self.squares[which][at]
        squares += np.einsum("...i,...i->...", gradient, gradient)[..., None] / np.float32(gradient.shape[-1])
        self.squares[which][at] = squares
        gradient *= np.float32(rate) / np.sqrt(squares)
        self.values[which][at] -= gradient

    def learn(self, stream: np.ndarray, places: np.ndarray, rate: float) -> None:
        """One gradient step towards the tokens at ``places``."""
        order, groups, members, slices = self._grouped(stream, places)
        places = places[order]
        hidden, (_, tops, outputs) = self._hidden(stream, places), self.values
        gap = chance_gap(tops @ hidden.T, groups)
        error = gap.T @ tops
        self._step(1, slice(None), gap @ hidden, rate)
        for g, part in slices:
            gap = chance_gap(outputs[g] @ hidden[part].T, members[part])
            error[part] += gap.T @ outputs[g]
            self._step(2, g, gap @ hidden[part], rate)
        error = np.ascontiguousarray(error[:, :-1])
        for k, place in enumerate(PLACES):
            beside = stream.take(places + place)
            order = np.argsort(beside, kind="stable")
            beside = beside[order]
            starts = np.flatnonzero(np.concatenate(([True], beside[1:] != beside[:-1])))
            # complex numbers add two columns at a time
            sums = np.add.reduceat(error.view(np.complex64).take(order, axis=0), starts).view(np.float32)
            self._step(0, (k, beside[starts]), sums, rate)

    def weighted(self, seen: np.ndarray) -> np.ndarray:
        """All numbers in one row, times the tokens they were learnt from, and these weights."""
        weights = (seen + 1e-3).astype(np.float32)
        inputs = [a[0] * weights[:, None] for a in (self.values, self.squares)]
        outputs = [a * weights.sum() for b in (self.values, self.squares) for a in b[1:]]
        return np.concatenate([a.ravel() for a in (*inputs, *outputs, weights)])

    def set_average(self, total: np.ndarray) -> None:
        """Take over the sum of ``weighted`` rows."""
        weights = total[-self.values[0].shape[1] :]
        arrays, at = [self.values[0], self.squares[0], *self.values[1:], *self.squares[1:]], 0
        for i, array in enumerate(arrays):
            part = total[at : at + array.size].reshape(array.shape)
            array[...] = part / (weights[:, None] if i < 2 else weights.sum())
            at += array.size


def summed_pieces(pieces: DataFrame) -> np.ndarray:
    """The sum of all rows that were cut into (piece, numbers)."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, numbers in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals[piece] = totals.get(piece, 0) + np.frombuffer(numbers.as_py(), np.float32).astype(float)
        sums = [total.tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int64()), pa.array(sums, pa.binary())], ["piece", "numbers"])

    rows = pieces.repartition("piece").mapInArrow(add, "piece long, numbers binary").collect()
    return np.concatenate([np.zeros(0), *(np.frombuffer(row.numbers) for row in sorted(rows))])


def learn_part(network: TokenNetwork, texts: Iterable[list[bytes]], ranks: np.ndarray, turn: int) -> np.ndarray:
    """Train on the documents of one round; returns how often each token was seen."""
    random, seen = np.random.default_rng(turn), np.zeros(network.values[0].shape[1])
    step = min(STEP_TOKENS, len(seen))
    for some in texts:
        stream, places, _ = joined([ranks[np.frombuffer(ids, "<u2")] for ids in some[turn::ROUNDS]])
        seen += np.bincount(stream[places], minlength=len(seen))
        random.shuffle(places)
        for start in range(0, len(places), step):
            network.learn(stream, places[start : start + step], RATE / (1 + turn))
    return seen


def train_network(documents: DataFrame, counts: np.ndarray, ranks: np.ndarray) -> TokenNetwork:
    """A network trained on the ids of all documents."""
    network = TokenNetwork(-np.sort(-counts[counts > 0]))
    for turn in range(ROUNDS if counts.any() else 0):
        shared = documents.sparkSession.sparkContext.broadcast((network, ranks))

        def train(batches: Iterable[pa.RecordBatch], turn=turn, shared=shared) -> Iterator[pa.RecordBatch]:
            own, ranks = copy.deepcopy(shared.value[0]), shared.value[1]
            seen = learn_part(own, few_at_once(batches, 0), ranks, turn)
            if seen.any():
                row = own.weighted(seen)
                cut = [row[at : at + PIECE].tobytes() for at in range(0, len(row), PIECE)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(cut)), pa.int64()), pa.array(cut)], ["piece", "numbers"])

        pieces = summed_pieces(documents.select("ids").mapInArrow(train, "piece long, numbers binary"))
        if len(pieces):
            network.set_average(pieces)
    return network


def few_at_once(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[list[bytes]]:
    """The values of one column in short lists, which bounds the memory they need."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            yield batch.column(column).slice(start, DOCUMENTS_AT_ONCE).to_pylist()


def document_likelihoods(
    docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n_tokens, log_likelihood, mean_log_likelihood) of every document
    under a network trained on all of them."""
    encoded = materialize(encode_documents(docs, tokenizer, id_column, text_column), "encoded")
    documents = encoded.where(F.col("token_counts").isNull()).select("doc_id", "ids")
    per_task = encoded.where(F.col("token_counts").isNotNull())
    counts = summed(
        per_task.select(F.posexplode("token_counts").alias("cell", "n")).where("n > 0"), VOCABULARY
    )
    ranks = token_ranks(counts)
    shared = docs.sparkSession.sparkContext.broadcast((train_network(documents, counts, ranks), ranks))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, ranks = shared.value
        for batch in batches:
            sizes, sums = [], []
            for texts in few_at_once([batch], 1):
                stream, places, owners = joined([ranks[np.frombuffer(ids, "<u2")] for ids in texts])
                chances = [
                    network.log_chances(stream, places[at : at + 4 * STEP_TOKENS])
                    for at in range(0, len(places), 4 * STEP_TOKENS)
                ]
                sizes += np.bincount(owners, minlength=len(texts)).tolist()
                sums += np.bincount(owners, np.concatenate([[], *chances]), len(texts)).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.float64())],
                ["doc_id", "n_tokens", "log_likelihood"],
            )

    scored = documents.mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
    mean = F.when(F.col("n_tokens") > 0, F.col("log_likelihood") / F.col("n_tokens"))
    return scored.withColumn("mean_log_likelihood", mean)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document of the corpus."""
    return document_likelihoods(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
