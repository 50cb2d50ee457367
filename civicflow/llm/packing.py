"""Packing of tokenized documents into training sequences of fixed size.

Documents are encoded with a public byte-level vocabulary and closed by an end token; only those
longer than a sequence are cut. Pieces are dealt evenly into groups of bounded size, and each group
is packed on its own by the sum-of-squares rule: a piece goes into the open sequence that leaves the
sum of the squared counts of open sequences per residual gap smallest. Longer pieces go first, and a
new sequence is opened only where no open one has room.
"""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.batches import use_text_batches
from civicflow.session import materialize
from civicflow.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = ("<|endoftext|>", 50256)
#: Tokens to a sequence, and the token that closes a document.
SEQUENCE, END = 1024, 2
#: Pieces packed together on average. What a group wastes is about the gap of a few sequences.
GROUP = 20_000
#: Pieces handed back to Spark at a time.
HANDED = 2000

_PIECE = "doc_id long, piece int, start long, length long, ids binary"


class ByteBpe:
    """Encoder for a file of byte-level ranks, which gives the ids of the full vocabulary it belongs to."""

    #: The vocabulary's own splitting, but for white space before a word; see :meth:`_parts`.
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
    runs = regex.compile(r"\s\s+")

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={})

    def _parts(self, text: str) -> Iterator[str]:
        """Of a run of white space before a word, only the last character may join the word."""
        at = 0
        for run in self.runs.finditer(text):
            if run.end() < len(text):
                yield text[at : run.start()]
                yield text[run.start() : run.end() - 1]
                at = run.end() - 1
        yield text[at:]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, in which the text of the special token stands for that token."""
        ids = []
        for k, stretch in enumerate(text.split(SPECIAL[0])):
            if k:
                ids.append(SPECIAL[1])
            for part in self._parts(stretch):
                ids += self.encoding.encode_ordinary(part)
        return ids


@lru_cache(maxsize=2)
def _encoder(name: str) -> ByteBpe:
    return ByteBpe(SparkFiles.get(name))


def token_pieces(docs: DataFrame, sequence: int = SEQUENCE, end: int = END, vocabulary: str | None = None) -> DataFrame:
    """Documents (``doc_id``, ``text``) as pieces of at most ``sequence`` tokens.

    A document is its text's ids and the ``end`` id; a null text counts as empty. Only a longer one
    is cut: all its pieces are full but the first. Returns ``doc_id``, ``piece`` from 0, ``start``
    (the document's ids before it), ``length`` and ``ids`` (little-endian 32-bit integers). Repeated
    rows give repeated pieces; other columns of ``docs`` are left behind.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    spark = docs.sparkSession
    use_text_batches(spark)
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]

    def handed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.array([*_encoder(name).encode(text.as_py() or ""), end], "<u4")
                borders = [0, *range((len(ids) - 1) % sequence + 1, len(ids) + 1, sequence)]
                rows += [(doc.as_py(), piece, a, b - a, ids[a:b].tobytes()) for piece, (a, b) in enumerate(zip(borders, borders[1:]))]
                if len(rows) >= HANDED:
                    yield handed(rows)
                    rows = []
        if rows:
            yield handed(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE)


def place(lengths: np.ndarray, sequence: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    counts = np.zeros(sequence + 1, np.int64)  # open sequences by residual gap
    waiting: dict[int, list[int]] = defaultdict(list)  # their numbers
    numbers, offsets, opened = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for at, length in enumerate(lengths.tolist()):
        left = np.flatnonzero(counts[length:sequence])  # gaps that could remain
        if len(left):
            # Change of the sum of squares: one sequence fewer of the old gap, one more of the new; none for a full one.
            change = np.where(left > 0, 2 * counts[left] + 1, 0) - 2 * counts[left + length] + 1
            gap = int(left[np.argmin(change)]) + length  # ties: the tightest
            number = waiting[gap].pop()
            counts[gap] -= 1
        else:
            gap, number, opened = sequence, opened, opened + 1
        numbers[at], offsets[at] = number, sequence - gap
        if gap > length:
            waiting[gap - length].append(number)
            counts[gap - length] += 1
    return numbers, offsets


def pack(pieces: DataFrame, sequence: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Give every piece a place in a sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``doc_id``, ``piece`` and a ``length`` from 1 to ``sequence``. It is read twice
    (to count it first), so write it before. Reruns over the same rows give the same packing.
    """
    groups = -(-pieces.count() // group) or 1

    def packed(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        numbers, offsets = place(table["length"].to_numpy(), sequence)
        numbers += table["_group"].to_numpy() << 32
        return table.drop_columns("_group").append_column("sequence_id", pa.array(numbers)).append_column("offset", pa.array(offsets))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("_group").applyInArrow(packed, f"{schema}, sequence_id long, offset long")


def sequences(packed: DataFrame) -> DataFrame:
    """The training rows: ``sequence_id`` and its ``ids``, the pieces' ids in the order of their offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    pieces = token_pieces(read_table(spark, data_dir, "documents"))
    summed = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(materialize(summed, "token-pieces"))
