"""Byte-pair encoding and decoding of whole texts with a public word-end vocabulary.

A text is cut at white space; equal pieces are encoded once per task and remembered. The words
of all new pieces are merged together: their symbols lie in one flat array, every neighbouring
pair is looked up in the sorted pair keys of the merge table, and each round merges the pair of
lowest rank of every word.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.batches import use_text_batches
from civicflow.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
#: Pieces a task remembers before it starts afresh; bounds its memory, not its results.
REMEMBERED = 100_000
#: Characters of text whose new pieces are merged together.
MERGED_CHARS = 500_000

#: Letters and digits that the tokenizers library, with its older Unicode tables, takes for symbols.
NEWER_CHARACTERS = regex.compile(
    "["
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA\U00018D09-\U00018D20"
    r"\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6"
    r"\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
    "]"
)
#: Capitals that the library turns into small letters and Python's own tables don't know yet.
NEWER_CAPITALS = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B}
NEWER_CAPITALS |= {c: c + 0x20 for c in range(0x10D50, 0x10D66)} | {c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}
_CAPITAL = regex.compile("[" + "".join(map(chr, NEWER_CAPITALS)) + "]")

_NONE = np.iinfo(np.int64).max


def _lowered(text: str) -> str:
    """Composed and in lower case; sigma is lower-cased without regard to its place in the word."""
    text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    if not text.isascii() and _CAPITAL.search(text):
        text = text.translate(NEWER_CAPITALS)
    return text.lower()


def _found(pattern: regex.Pattern, text: str) -> list[str]:
    """All matches, with newer characters taken for symbols."""
    if text.isascii() or not NEWER_CHARACTERS.search(text):
        return pattern.findall(text)
    return [text[m.start() : m.end()] for m in pattern.finditer(NEWER_CHARACTERS.sub("#", text))]


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for one vocabulary file (JSON, word-end suffix, byte-level symbols)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            said = json.load(file)
        vocab: dict[str, int] = said["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in said["added_tokens"]}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = said["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words, self.words_or_end = regex.compile(pattern), regex.compile(pattern + r"|\n")
        self.controls = regex.compile(r"[\x1c-\x1f]")
        self.tokens = {i: t for t, i in (vocab | self.special).items()}
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.last = np.array([vocab[s + WORD_END] for s in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in said["model"]["merges"]]
        left, right = (np.array([vocab[m[side]] for m in merges], np.int64) for side in (0, 1))
        self.keys = left << 32 | right
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.ranks = self.keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        # A merge may be done everywhere in a word at once unless its product takes part in an earlier merge.
        earliest = np.full(max(self.tokens) + 1, _NONE)
        for side in (left, right):
            np.minimum.at(earliest, side, np.arange(len(merges)))
        self.one_by_one = earliest[self.merged] < np.arange(len(merges))
        self.remembered: dict[str, tuple[bytes, str]] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and where each word ends in it."""
        sizes = np.array([len(w) for w in words], np.int64)
        flat = np.frombuffer(b"".join(words), np.uint8)
        ids = self.inner[flat]
        ends = np.cumsum(sizes)
        ids[ends - 1] = self.last[flat[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        ranks = self._ranks(ids, np.r_[ids[1:], 0])  # of each symbol with the next one
        ranks[ends - 1] = _NONE
        done_ids, done_owner = [], []
        while len(ids):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ids)))
            finished = lowest == _NONE
            if finished.any():
                done_ids.append(ids[finished])
                done_owner.append(owner[finished])
                ids, owner, ranks, lowest = (x[~finished] for x in (ids, owner, ranks, lowest))
            if not len(ids):
                break
            at = np.flatnonzero(ranks == lowest)
            # Of overlapping pairs (a run of one symbol) every second one is merged, from the left.
            number = np.arange(len(at))
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, number, 0))
            leftmost = np.diff(owner[at], prepend=-1) != 0
            at = at[np.where(self.one_by_one[ranks[at]], leftmost, (number - first) % 2 == 0)]
            ids[at] = self.merged[ranks[at]]
            ranks[at] = ranks[at + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            at -= np.arange(len(at))
            changed = np.r_[at, at[at > 0] - 1]  # pairs that a merged symbol takes part in
            changed = changed[changed < len(ids) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            ranks[changed] = self._ranks(ids[changed], ids[changed + 1])
        if not done_ids:
            return ids, ends
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.cumsum(np.bincount(owner, minlength=len(words)))

    def _split(self, pieces: list[str]) -> list[str]:
        """The words of all pieces in a row; a line break ends each piece."""
        if not any("<|" in p for p in pieces):
            return _found(self.words_or_end, _lowered("\n".join([*pieces, ""])))
        found = []
        for piece in pieces:
            for k, text in enumerate(self.cut_special.split(piece)):
                found += [text] if k % 2 else _found(self.words, _lowered(text))
            found.append("\n")
        return found

    def encode_pieces(self, pieces: list[str]) -> list[tuple[bytes, str]]:
        """For each piece its ids as little-endian 32-bit integers, and its decoded text."""
        numbers: dict[str, int] = {"\n": 0}
        row = np.array([numbers.setdefault(w, len(numbers)) for w in self._split(pieces)])
        words = list(numbers)[1:]
        ids, ends = self.encode_words([w.encode() for w in words])
        ids, ends = ids.astype("<u4"), np.r_[0, 0, ends]
        for special in self.special.keys() & numbers.keys():  # kept whole: one token each
            at = numbers[special]
            ids = np.r_[ids[: ends[at]], np.array([self.special[special]], "<u4"), ids[ends[at + 1] :]]
            ends[at + 1 :] += 1 - (ends[at + 1] - ends[at])
        sizes = np.diff(ends)[row]
        upto = np.cumsum(sizes)
        every = ids[np.arange(upto[-1]) - np.repeat(upto - sizes - ends[row], sizes)]
        tokens, every = list(map(self.tokens.__getitem__, every.tolist())), every.tobytes()
        cuts = [0, *upto[row == 0].tolist()]
        return [(every[4 * a : 4 * b], " ".join(tokens[a:b])) for a, b in zip(cuts, cuts[1:])]

    def encode_texts(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids and its decoded text, as :meth:`encode_pieces` gives them."""
        at = 0
        while at < len(texts):
            rows, size = [], 0
            while at < len(texts) and size < MERGED_CHARS:
                text = texts[at]
                # str.split() also cuts at the four separator controls, which are no white space here.
                rows.append(regex.split(r"\s+", text) if self.controls.search(text) else text.split())
                size += len(text)
                at += 1
            new = set().union(*rows) - self.remembered.keys()
            if len(self.remembered) + len(new) > REMEMBERED:
                self.remembered.clear()
                new = set().union(*rows)
            if new:
                ordered = list(new)
                self.remembered.update(zip(ordered, self.encode_pieces(ordered), strict=True))
            for pieces in rows:
                both = [self.remembered[p] for p in pieces]
                yield b"".join([x[0] for x in both]), " ".join([x[1] for x in both if x[1]])

    def decode(self, ids: bytes) -> str:
        """Tokens joined by spaces, special ones included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _encoder(name: str) -> WordBpe:
    return WordBpe(SparkFiles.get(name))


def _encoded(name: str, texts: pa.Array) -> Iterator[tuple[bytes, str]]:
    """Results for a batch of texts, of which only a slice is held as Python strings at a time."""
    for at in range(0, len(texts), 250):
        yield from _encoder(name).encode_texts([t.as_py() or "" for t in texts[at : at + 250]])


def _shipped(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to all executors; returns the name it has there."""
    use_text_batches(spark)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(text: str, spark: SparkSession, vocabulary: str | None = None) -> Column:
    """Token ids of a text column as little-endian 32-bit integers; null counts as empty."""
    name = _shipped(spark, vocabulary or vocabulary_path())

    @F.arrow_udf("binary")
    def encoded(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([ids for ids, _ in _encoded(name, batch)], pa.binary())
        _encoder(name).remembered.clear()

    return encoded(F.col(text))


def decode(ids: str, spark: SparkSession, vocabulary: str | None = None) -> Column:
    """Text of a column of token ids as :func:`encode` gives them: its tokens, joined by spaces."""
    name = _shipped(spark, vocabulary or vocabulary_path())

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_encoder(name).decode(i.as_py() or b"") for i in batch], pa.string())

    return decoded(F.col(ids))


def encode_digests(text: str, spark: SparkSession, vocabulary: str | None = None) -> Column:
    """Struct of token count and SHA-256 of ids and of decoded text, computed beside the encoder."""
    name = _shipped(spark, vocabulary or vocabulary_path())

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            counts, ids, decoded = [], [], []
            for text_ids, said in _encoded(name, batch):
                counts.append(len(text_ids) // 4)
                ids.append(hashlib.sha256(text_ids).hexdigest())
                decoded.append(hashlib.sha256(said.encode()).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])
        _encoder(name).remembered.clear()

    return digests(F.col(text))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", encode_digests("text", spark).alias("_e")).select("doc_id", "_e.*")
