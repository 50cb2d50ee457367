"""Removal of long byte strings that occur more than once in a corpus, by blockwise suffix sorting.

Every string of ``LENGTH`` bytes that starts at two or more places is a repeat, and all bytes it
covers are removed. Suffixes are never sorted all at once:

1. A cover of the texts is sampled: positions chosen by content, so that every string of LENGTH
   bytes holds one, at the same offset wherever the string occurs. (A periodic difference cover
   would sample about eight times as many positions.)
2. The suffixes around sampled positions that start alike form a bucket. Buckets are sorted one
   at a time, in the task that holds them: first the texts from the sampled position on, then
   the texts before it. Two suffixes that reach back from their sampled positions by the same
   number of bytes are compared by these two ranks alone, however long they agree.
3. Surroundings that are equal as a whole are found by their hash and need no sorting.

What moves between tasks is a few numbers per sampled position and, for the buckets, the short
stretch of text around it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from civicflow.session import materialize
from civicflow.sources.tables import read_table

#: Bytes of a repeat.
LENGTH = 200
#: Bytes that choose a sampled position; a repeat holds REACH + 1 such strings.
GRAM = 40
REACH = LENGTH - GRAM
#: Suffixes of a bucket are compared in so many groups, by how far they reach back from the sampled position.
GROUPS = 4
STEP = -(-(REACH + 1) // GROUPS)
#: Bytes of text sampled at once, and rows of buckets sorted at once (whole buckets).
STRETCH, SORTED_ROWS = 1 << 19, 20_000

_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
_SAMPLE = "sampled long, around long, text_key long, place long"
_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash from two, in order."""
    h = a * _M1
    h ^= h >> np.uint64(32)
    h += b
    h *= _M2
    h ^= h >> np.uint64(29)
    return h


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and of the GRAM bytes from every position on; the data is padded for it."""
    h = np.concatenate([data, np.zeros(GRAM, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        h = h[:-width] | h[width:] << np.uint64(8 * width)
    eight = h * _M3
    h = _mix(eight[:-8], eight[8:])
    h = _mix(h[:-16], h[16:])
    return h[: len(data)], _mix(h[: len(data)], eight[32:][: len(data)])


def sample_texts(keys: np.ndarray, texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Sampled positions of all texts: (hash there, hash of the surroundings, text key, place).

    The surroundings are all strings of LENGTH bytes that chose the position. ``place`` packs
    their first start, the number of further starts and the position's distance from the first.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    h32, gram = _hashes(data)
    # The smallest hash wins, the leftmost of equal ones: its position is kept in the low bits.
    low = (gram & ~np.uint64(0xFFFFFFFF)) | np.arange(len(gram), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (REACH + 1 - width)], low[REACH + 1 - width :])
    chosen = (low[: len(data) - LENGTH + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum(sizes)
    inside = np.ones(len(chosen), bool)
    for end in ends[:-1]:  # strings that run into the next text
        inside[max(end - LENGTH + 1, 0) : end] = False
    starts = np.flatnonzero(inside)
    chosen = chosen[starts]
    owner = np.searchsorted(ends, starts, side="right")
    new = np.ones(len(starts), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    start, at, owner = starts[first], chosen[first], owner[first]
    more = np.diff(first, append=len(starts)) - 1
    around = (more << 8 | (at - start)).astype(np.uint64)
    for step in range(0, LENGTH + REACH, 32):
        around = _mix(around, h32[start + np.minimum(step, more + LENGTH - 32)])
    place = (start - (ends - sizes)[owner]) << 16 | more << 8 | (at - start)
    return gram[at].view(np.int64), around.view(np.int64), keys[owner], place


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, texts = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        at = 0
        while at < len(texts):
            some, size, first = [], 0, at
            while at < len(texts) and size < STRETCH:
                some.append(texts[at].as_py())
                size += len(some[-1])
                at += 1
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in sample_texts(keys[first:at], some)], ["sampled", "around", "text_key", "place"])


_BUCKET = "bucket long, sampled long, around long, back int, first int, last int, text binary"


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, sampled positions in it) to bucket rows.

    Suffixes that reach back by ``first`` to ``last`` bytes share the bytes that all of them
    hold; those name the bucket, so a common phrase shorter than that doesn't fill one.
    """
    for batch in batches:
        for text, sampled in zip(batch.column(0), batch.column(1), strict=True):
            text, rows = text.as_py(), []
            for s in sampled.as_py():
                start, more, back = s["place"] >> 16, s["place"] >> 8 & 0xFF, s["place"] & 0xFF
                at = start + back
                for group in range(0, REACH + 1, STEP):
                    first, last = max(group, back - more), min(group + STEP - 1, back)
                    if first <= last:
                        common = text[at - group : at + LENGTH - min(group + STEP - 1, REACH)]
                        name = int.from_bytes(hashlib.blake2b(common, digest_size=7, salt=bytes([group])).digest())
                        rows.append((name, s["sampled"], s["around"], last, first, last, text[at - last : at + LENGTH - first]))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()))], ["bucket", "sampled", "around", "back", "first", "last", "text"])


def _ranks(texts: list[bytes], bucket: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of texts within their buckets, and how long each agrees with the one before it."""
    block = np.array(texts, dtype=f"S{width}")
    order = np.lexsort((block, bucket))
    sorted_bytes = block[order].view(np.uint8).reshape(len(texts), width)
    differ = sorted_bytes[1:] != sorted_bytes[:-1]
    agree = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    agree[bucket[order][1:] != bucket[order][:-1]] = -1
    return order, np.r_[-1, agree]


def sort_buckets(bucket: np.ndarray, back: np.ndarray, first: np.ndarray, last: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Rows x bytes reached back: whether that suffix agrees with another of its bucket for LENGTH bytes."""
    after, before = _ranks([t[b:] for t, b in zip(texts, back.tolist())], bucket, LENGTH), _ranks([t[:b][::-1] for t, b in zip(texts, back.tolist())], bucket, REACH + 1)
    found = np.zeros((len(texts), REACH + 1), bool)
    for reach in range(int(first.min()), int(last.max()) + 1):
        rows = np.flatnonzero((first <= reach) & (reach <= last))
        if len(rows) < 2:
            continue
        names = np.zeros((2, len(texts)), np.int64)
        for name, (order, agree), needed in zip(names, (after, before), (LENGTH - reach, reach), strict=True):
            name[order] = np.cumsum(agree < needed)
        both = names[0, rows] << 32 | names[1, rows]
        _, where, counts = np.unique(both, return_inverse=True, return_counts=True)
        found[rows[counts[where] > 1], reach] = True
    return found


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket rows, sorted by bucket, to the runs of repeated suffixes around each sampled position."""
    held: list[pa.RecordBatch] = []

    def runs(table: pa.Table) -> pa.RecordBatch:
        bucket, back, first, last = (table[c].to_numpy() for c in ("bucket", "back", "first", "last"))
        found = sort_buckets(bucket, back, first, last, table["text"].to_pylist())
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, low), (_, high) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        columns = [table["sampled"].to_numpy()[row], table["around"].to_numpy()[row], low.astype(np.int32), (high - 1).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["sampled", "around", "low", "high"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SORTED_ROWS:
            table = pa.Table.from_batches(held)
            names = table["bucket"].to_numpy()
            whole = int(np.searchsorted(names, names[-1]))  # the last bucket may go on
            if whole:
                yield runs(table[:whole])
                held = table[whole:].to_batches()
    if sum(b.num_rows for b in held):
        yield runs(pa.Table.from_batches(held))


@F.arrow_udf(_SPANS)
def _merged(spans: pa.Array) -> pa.Array:
    """Overlapping and touching ranges as one."""
    result = []
    for row in spans.to_pylist():
        done: list[dict[str, int]] = []
        for span in sorted(row or [], key=lambda s: s["start"]):
            if done and span["start"] <= done[-1]["end"]:
                done[-1]["end"] = max(done[-1]["end"], span["end"])
            else:
                done.append(dict(span))
        result.append(done)
    return pa.array(result, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(text_key, spans) for every text with repeats; ``texts`` has ``text_key`` (long) and ``text`` (binary).

    Equal texts have one key. ``spans`` holds sorted (start, end) byte ranges that don't touch.
    """
    # Sampling again costs less than keeping all samples: only those that occur twice are written.
    samples = texts.where(F.length("text") >= LENGTH).select("text_key", "text").mapInArrow(_sample, _SAMPLE)
    twice = materialize(samples.groupBy("sampled").agg(F.count("*").alias("n")).where("n > 1").select("sampled"), "repeated-hashes")
    hits = materialize(samples.join(twice, "sampled", "left_semi"), "repeated-samples")

    kinds = hits.groupBy("sampled", "around").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "place")).alias("at"))
    kinds = materialize(kinds, "surroundings")
    several = kinds.groupBy("sampled").agg(F.count("*").alias("kinds")).where("kinds > 1").select("sampled")
    open_kinds = kinds.join(several, "sampled", "left_semi").groupBy("at.text_key").agg(F.collect_list(F.struct("sampled", "around", "at.place")).alias("positions"))
    once = texts.groupBy("text_key").agg(F.first("text").alias("text"))
    around = once.join(open_kinds, "text_key").select("text", "positions").mapInArrow(_surroundings, _BUCKET)
    sorted_runs = around.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_sort, "sampled long, around long, low int, high int")

    alike = kinds.where("n > 1").select("sampled", "around", F.lit(0).alias("low"), F.lit(REACH).alias("high"))
    # Surroundings that occur twice are repeated as a whole; the sorted runs add nothing to them.
    runs = sorted_runs.join(kinds.where("n = 1").select("sampled", "around"), ["sampled", "around"], "left_semi").union(alike)
    start, more, back = F.shiftright("place", 16), F.shiftright("place", 8).bitwiseAND(F.lit(0xFF)), F.col("place").bitwiseAND(F.lit(0xFF))
    first, last = start + back - F.least("high", back), start + F.least(back - F.col("low"), more)
    spans = hits.join(runs, ["sampled", "around"]).select("text_key", F.struct(first.alias("start"), (last + LENGTH).alias("end")).alias("span"))
    return spans.groupBy("text_key").agg(F.collect_set("span").alias("spans")).select("text_key", _merged("spans").alias("spans"))


def with_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``repeats``: sorted (start, end) byte ranges of the text to remove, not touching each other.

    Each row is a text of its own, so equal rows repeat one another. Null texts are empty.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = docs.withColumn("_key", F.xxhash64(whole))
    spans = repeated_spans(docs.select(F.xxhash64(whole).alias("text_key"), whole.alias("text")))
    joined = keyed.join(spans, keyed["_key"] == spans["text_key"], "left")
    return joined.select(*[keyed[c] for c in docs.columns if c != "repeats"], F.coalesce("spans", F.array().cast(_SPANS)).alias("repeats"))


def _kept(text: bytes, spans: list[dict[str, int]]) -> bytes:
    cuts = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
    return b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True))


@F.arrow_udf(StringType())
def without_repeats(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Texts without the given byte ranges; characters that lose some of their bytes are dropped."""
    return pa.array([_kept((t.as_py() or "").encode(), s.as_py()).decode("utf-8", "ignore") for t, s in zip(texts, spans, strict=True)], pa.string())


@F.arrow_udf(StringType())
def _kept_digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(_kept((t.as_py() or "").encode(), s.as_py())).hexdigest() for t, s in zip(texts, spans, strict=True)], pa.string())


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document as repeats, and a digest of what is left."""
    docs = with_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), removed.alias("n_removed"), F.size("repeats").cast("long").alias("n_spans"), _kept_digest("text", "repeats").alias("kept_sha256"))
