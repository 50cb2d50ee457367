"""Near duplicates by SimHash: 64-bit fingerprints linked within a few differing bits.

Equal fingerprints are one node. Two fingerprints within r bits agree on at least one of r + 1
parts of their bits, so each fingerprint joins one shard per part and links are found inside
shards. A shard is searched with a BK-tree: the children of a node are keyed by their distance
to it, and only edges within the radius are followed. Trees are built where the shard's
fingerprints already are, as the set of all trees has no size bound that would let it be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.components import components
from civicflow.session import materialize
from civicflow.sources.tables import read_table

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text as a signed 64-bit number; 0 for a text without words.

    Words end at ASCII white space, A-Z count as a-z, and a text shorter than a shingle is one
    shingle. A bit is set if more than half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(shingle_words)])) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, shingles, repeat(SEED))), np.dtype("<u8"))
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column form of :func:`text_fingerprint`."""

    @F.arrow_udf("long")
    def prints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([text_fingerprint(t.as_py(), shingle_words) for t in batch], pa.int64())

    return prints(F.col(text))


class BkTree:
    """Fingerprints by Hamming distance: node -> {distance: child}."""

    def __init__(self, root: int):
        self.root, self.edges = root, {root: {}}

    def near(self, value: int, radius: int) -> list[int]:
        found, open_nodes = [], [self.root]
        while open_nodes:
            node = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            edges = self.edges[node]
            if len(edges) <= 2 * radius:
                open_nodes += [child for d, child in edges.items() if -radius <= d - distance <= radius]
            else:
                open_nodes += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]
        return found

    def add(self, value: int) -> None:
        node = self.root
        while (distance := (node ^ value).bit_count()) in self.edges[node]:
            node = self.edges[node][distance]
        if distance:
            self.edges[node][distance] = value
            self.edges[value] = {}


def shard_links(values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the fingerprints of one shard as all pairs within the radius would.

    A link whose ends are joined already is left out, so there are fewer links than fingerprints.
    """
    group = {v: v for v in values}

    def root(v: int) -> int:
        while group[v] != v:
            group[v] = v = group[group[v]]
        return v

    tree = BkTree(values[0])
    for value in values[1:]:
        for other in tree.near(value, radius):
            a, b = root(value), root(other)
            if a != b:
                group[a] = b
                yield value, other
        tree.add(value)


def _link_shards(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows (shard, value) sorted by shard to links; a shard may span batches."""
    shard, values = None, []
    for batch in batches:
        out = []
        for now, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if now != shard:
                if len(values) > 1:
                    out += shard_links(values, radius)
                shard, values = now, []
            values.append(value & 0xFFFFFFFFFFFFFFFF)
        if out:
            yield _as_links(out)
    if len(values) > 1:
        yield _as_links(list(shard_links(values, radius)))


def _as_links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    both = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(both[:, 0].copy()), pa.array(both[:, 1].copy())], ["a", "b"])


def fingerprint_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) that join distinct fingerprints (one column) as all pairs within ``radius`` bits would."""
    value = F.col(prints.columns[0])
    cuts = [round(64 * k / (radius + 1)) for k in range(radius + 2)]
    # The part's number is kept in the bits the part doesn't use.
    parts = [F.shiftrightunsigned(value, low).bitwiseAND(F.lit(-1 if radius == 0 else (1 << (high - low)) - 1)) + F.lit(k << 58) for k, (low, high) in enumerate(zip(cuts, cuts[1:]))]
    sharded = prints.select(F.explode(F.array(*parts)).alias("shard"), value.alias("value"))
    sharded = sharded.repartition("shard").sortWithinPartitions("shard", "value")
    return sharded.mapInArrow(lambda batches: _link_shards(batches, radius), "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links of at most ``radius``
    differing bits; rows without an id never lend theirs. Texts that are null or have no word
    share fingerprint 0, which links like any other.
    """
    printed = materialize(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle_words).alias("fingerprint")), "fingerprints")
    nodes = materialize(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    groups = components(fingerprint_links(nodes.select("fingerprint"), radius))
    rooted = nodes.join(groups, nodes["fingerprint"] == groups["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = materialize(rooted.join(firsts, "root").select(F.col("fingerprint").alias("_print"), "component_id"), "fingerprint-components")
    return printed.join(named, printed["fingerprint"] == named["_print"]).select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and component of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
