"""Scores documents by masked pseudo-likelihood: how well each word fits between its neighbours.

A small network sees the two words before and the two words after a masked word and predicts
its class; the word's share of its class completes the conditional probability. Classes hold
equal shares of the corpus, by falling frequency of their words. A document's score is the sum
of the logarithms over all its words.

Word counts cover the whole corpus. So does training: every task trains a copy of the network on
its own documents, from the same start, and the copies are averaged by their numbers of words.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import materialize
from civicflow.sources.tables import read_table

#: Words that the network knows by themselves; others share a token with words of the same hash.
KNOWN_WORDS, RARE_TOKENS = 16384, 64
CLASSES, WIDTH = 48, 16
#: Offsets of the words that the network sees.
NEIGHBOURS = (-2, -1, 1, 2)
BATCH, RATE = 2048, 0.3
#: Distinct words a task counts before it passes them on, and numbers in a block of parameters.
COUNTED, BLOCK = 200_000, 8192


def split_words(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            counts.update(split_words(text.as_py()))
            if len(counts) > COUNTED:
                yield rows()
                counts.clear()
    yield rows()


class Vocabulary:
    """Tokens with their classes and log shares; the last token stands beyond a text's ends."""

    def __init__(self, known: list[bytes], counts: np.ndarray, rare_counts: np.ndarray, rare_kinds: np.ndarray):
        self.number = {word: k for k, word in enumerate(known)}
        total = np.r_[counts, rare_counts].astype(np.float64)
        self.edge = len(total)
        order = np.argsort(-total, kind="stable")
        mass = np.cumsum(total[order]) - total[order] / 2
        self.classes = np.zeros(len(total), np.int64)
        self.classes[order] = np.minimum(mass / max(total.sum(), 1) * CLASSES, CLASSES - 1)
        of_class = np.bincount(self.classes, total, CLASSES)
        self.share = np.log(np.maximum(total, 1) / np.maximum(of_class[self.classes], 1))
        # A rare token stands for many words; each gets an equal part of it.
        self.share[len(known) :] -= np.log(np.maximum(rare_kinds, 1))

    def tokens(self, words: list[bytes]) -> np.ndarray:
        known, first_rare = self.number.get, len(self.number)
        return np.array([k if (k := known(w)) is not None else first_rare + zlib.crc32(w) % RARE_TOKENS for w in words], np.int64)


class WindowNetwork:
    """One table of inputs per neighbour, summed and squashed, then a softmax over the classes."""

    def __init__(self, tokens: int):
        draw = np.random.default_rng(5)
        self.inputs = draw.normal(0, 0.1, (len(NEIGHBOURS), tokens + 1, WIDTH)).astype(np.float32)
        self.outputs = draw.normal(0, 0.1, (WIDTH + 1, CLASSES)).astype(np.float32)

    def parameters(self) -> np.ndarray:
        return np.r_[self.inputs.ravel(), self.outputs.ravel()]

    def load(self, values: np.ndarray) -> WindowNetwork:
        cut = self.inputs.size
        self.inputs, self.outputs = values[:cut].reshape(self.inputs.shape).astype(np.float32), values[cut:].reshape(self.outputs.shape).astype(np.float32)
        return self

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        summed = self.inputs[0][around[0]]
        for table, tokens in zip(self.inputs[1:], around[1:], strict=True):
            summed += table[tokens]
        return np.tanh(summed)

    def log_classes(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and log-probabilities of all classes; ``around`` is neighbours x words."""
        hidden = self._hidden(around)
        scores = hidden @ self.outputs[:-1] + self.outputs[-1]
        scores -= scores.max(axis=1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(axis=1, keepdims=True))
        return hidden, scores

    def learn(self, around: np.ndarray, classes: np.ndarray) -> None:
        """One step of gradient descent on the words' log-likelihood."""
        hidden, scores = self.log_classes(around)
        error = -np.exp(scores)
        error[np.arange(len(classes)), classes] += 1
        back = (error @ self.outputs[:-1].T) * (1 - hidden * hidden) * np.float32(RATE)
        step = np.float32(RATE / len(classes) * 8)
        self.outputs[:-1] += step * (hidden.T @ error)
        self.outputs[-1] += step * error.sum(axis=0)
        for table, tokens in zip(self.inputs, around, strict=True):
            # Rows of one token are summed before they are added, and damped where there are many.
            order = np.argsort(tokens, kind="stable")
            own, first = np.unique(tokens[order], return_index=True)
            often = np.diff(first, append=len(order)).astype(np.float32)
            table[own] += np.add.reduceat(back[order], first, axis=0) / np.sqrt(often)[:, None] * np.float32(0.3)


def _windows(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(neighbours x words, tokens, words per text) of several texts."""
    words = [split_words(t) for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    tokens = vocabulary.tokens([w for text in words for w in text])
    gap = max(map(abs, NEIGHBOURS))
    places = np.arange(len(tokens)) + np.repeat(np.arange(1, len(sizes) + 1) * gap, sizes)
    padded = np.full(len(tokens) + gap * (len(sizes) + 1), vocabulary.edge)
    padded[places] = tokens
    return np.stack([padded[places + k] for k in NEIGHBOURS]), tokens, sizes


def _groups(batch: pa.RecordBatch, column: int, words: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) in groups of bounded size."""
    some, size, first = [], 0, 0
    for k, text in enumerate(batch.column(column)):
        some.append(text.as_py() or b"")
        size += len(some[-1])
        if size > words:
            yield first, some
            some, size, first = [], 0, k + 1
    if some:
        yield first, some


def count_vocabulary(texts: DataFrame) -> Vocabulary:
    """Vocabulary of all words of ``texts`` (one binary column); what reaches the driver is bounded."""
    counts = materialize(texts.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    known = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS)
    top = known.toArrow()
    rare = counts.join(F.broadcast(known.select("word")), "word", "left_anti")
    rare = rare.groupBy((F.crc32("word") % RARE_TOKENS).alias("token")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas()
    rare_counts, rare_kinds = np.zeros(RARE_TOKENS), np.zeros(RARE_TOKENS)
    rare_counts[rare["token"]], rare_kinds[rare["token"]] = rare["n"], rare["kinds"]
    return Vocabulary(top["word"].to_pylist(), top["n"].to_numpy(), rare_counts, rare_kinds)


def train(texts: DataFrame, vocabulary: Vocabulary) -> WindowNetwork:
    """Network trained once over all ``texts``, as the average of one copy per task."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = WindowNetwork(shared.value.edge), 0
        for batch in batches:
            for _, some in _groups(batch, 0):
                around, tokens, _ = _windows(shared.value, some)
                order = np.random.default_rng(len(tokens)).permutation(len(tokens))
                for at in range(0, len(order), BATCH):
                    rows = order[at : at + BATCH]
                    network.learn(around[:, rows], shared.value.classes[tokens[rows]])
                seen += len(tokens)
        if seen:
            yield from _blocks(network.parameters() * seen, seen)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, tuple[np.ndarray, int]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                values, weight = sums.get(row["block"], (0, 0))
                sums[row["block"]] = values + np.frombuffer(row["sums"], np.float64), weight + row["weight"]
        for block, (values, weight) in sums.items():
            yield _block(block, values, weight)

    schema = "block int, sums binary, weight long"
    blocks = texts.mapInArrow(copies, schema).repartition("block").mapInArrow(added, schema).orderBy("block").collect()
    network = WindowNetwork(vocabulary.edge)
    return network.load(np.concatenate([np.frombuffer(b["sums"], np.float64) / b["weight"] for b in blocks])) if blocks else network


def _block(block: int, values: np.ndarray, weight: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([values.astype(np.float64).tobytes()], pa.binary()), pa.array([weight], pa.int64())], ["block", "sums", "weight"])


def _blocks(values: np.ndarray, weight: int) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(values), BLOCK):
        yield _block(at // BLOCK, values[at : at + BLOCK], weight)


def score_texts(vocabulary: Vocabulary, network: WindowNetwork, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(words, summed conditional log-probabilities) of each text."""
    around, tokens, sizes = _windows(vocabulary, texts)
    found = np.empty(len(tokens))
    for at in range(0, len(tokens), 1 << 15):
        own = tokens[at : at + (1 << 15)]
        _, scores = network.log_classes(around[:, at : at + (1 << 15)])
        found[at : at + (1 << 15)] = scores[np.arange(len(own)), vocabulary.classes[own]] + vocabulary.share[own]
    return sizes, np.bincount(np.repeat(np.arange(len(sizes)), sizes), found, len(sizes))


def score_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text, with ``n_words``, ``log_likelihood`` and ``mean_log_likelihood`` (null without words).

    Words are cut at ASCII white space and A-Z count as a-z. A null text has no words.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(whole.alias("text"))
    vocabulary = count_vocabulary(texts)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, train(texts, vocabulary)))

    @F.arrow_udf("n_words long, log_likelihood double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [score_texts(*shared.value, some) for _, some in _groups(pa.RecordBatch.from_arrays([batch], ["text"]), 0)]
            sizes, sums = (np.concatenate([p[k] for p in parts]) if parts else np.zeros(0) for k in (0, 1))
            yield pa.StructArray.from_arrays([pa.array(sizes.astype(np.int64)), pa.array(sums.astype(np.float64))], ["n_words", "log_likelihood"])

    results = {text, "n_words", "log_likelihood", "mean_log_likelihood"}
    found = docs.select(*[c for c in docs.columns if c not in results], scored(whole).alias("_scored"))
    mean = F.try_divide("_scored.log_likelihood", "_scored.n_words")
    return found.select(*[c for c in found.columns if c != "_scored"], "_scored.*", mean.alias("mean_log_likelihood"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    return score_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"))
