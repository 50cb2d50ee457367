"""Passages that recur across documents, exactly or nearly: repeated sentences and runs of words.

Sentences are compared by MinHash. Bands are tuned for recall: two sentences of Jaccard similarity
0.8 collide with probability 0.983, at 0.9 with 0.999. Sentences that share a band are compared
exactly; each component of similar sentences is kept in one document and removed from the others.

A passage copied from or into the middle of a sentence is found by its runs of words. Some runs,
chosen by content, are sampled everywhere. Neighbouring samples that the same documents repeat make
a stretch; around its ends every run is compared, so a passage is known to the word. Repeated
sentences and stretches that touch, or that a few changed words part, make up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.llm.components import components
from civicflow.session import broadcast_limit, materialize, small_side
from civicflow.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 4, 2
#: Shorter sentences are part of a passage if those around them are. A sentence with fewer
#: shingles than four can't be 0.8 similar to another without being equal.
LEAST_WORDS = SHINGLE_WORDS + 3
#: Words that make a passage.
PASSAGE_WORDS = 25
#: Words of a run. One of so many neighbouring runs is sampled, so any 23 equal words share a sample.
RUN_WORDS, WINDOW = 8, 16
#: Changed words that a passage may hold in one place.
CHANGED_WORDS = 5
#: A sentence ends at a line break, or after a word that ends in one of these marks.
SENTENCE_ENDS = list(b".!?")

_draw = np.random.default_rng(11)
_FACTORS = _draw.integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


class Words:
    """The words of some texts in a row, as hashes, with the place of each in its text."""

    def __init__(self, texts: list[bytes]):
        words, line_ends, sizes = [], [], []
        for text in texts:
            before = len(words)
            for line in text.lower().split(b"\n"):
                words += line.split()
                line_ends.append(len(words))
            sizes.append(len(words) - before)
        self.hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        marks = np.isin(np.frombuffer(bytes(map(itemgetter(-1), words)), np.uint8), SENTENCE_ENDS)
        ends = np.union1d(np.flatnonzero(marks) + 1, np.array(line_ends, np.int64))
        self.ends = ends[ends > 0]
        sizes = np.array(sizes, np.int64)
        self.owner = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.left = np.repeat(sizes, sizes) - self.place

    def runs(self, width: int) -> np.ndarray:
        """Hash of the ``width`` words from each word on."""
        padded = np.concatenate([self.hashes, np.zeros(width, np.uint64)])
        runs = np.zeros(len(self.hashes), np.uint64)
        for k in range(width):
            runs = _mixed(runs ^ padded[k : k + len(runs)])
        return runs

    def sentences(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, start, end) of all sentences of LEAST_WORDS or more."""
        starts = np.r_[0, self.ends[:-1]]
        if not len(self.ends):
            return np.zeros(0, np.uint64), starts[:0], self.ends
        within = (np.arange(len(self.hashes)) - np.repeat(starts, self.ends - starts)).astype(np.uint64)
        hashes = np.add.reduceat(_mixed(self.hashes ^ _mixed(within + np.uint64(1))), starts)
        long = self.ends - starts >= LEAST_WORDS
        return hashes[long], starts[long], self.ends[long]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    return hashes


def band_keys(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sentences x bands: one key per band from the minima of its hash functions over the sentence's shingles."""
    sizes = ends - starts - SHINGLE_WORDS + 1
    upto = np.cumsum(sizes)
    own = shingles[np.arange(sizes.sum()) + np.repeat(starts - upto + sizes, sizes)]
    keys = np.empty((len(starts), BANDS), np.uint64)
    for band in range(BANDS if len(starts) else 0):
        key = np.full(len(starts), band, np.uint64)
        for k in range(band * ROWS, (band + 1) * ROWS):
            key = _mixed(key ^ np.minimum.reduceat(_mixed((own ^ _FACTORS[k]) * _FACTORS[k]), upto - sizes))
        keys[:, band] = key
    return keys


def sampled_runs(runs: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions of the runs that are the smallest of WINDOW neighbouring ones in their text."""
    if len(runs) < WINDOW:
        return np.zeros(0, np.int64)
    low = (runs & ~np.uint64(0xFFFFFFFF)) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    while width < WINDOW:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    whole = left[: len(low)] >= WINDOW + RUN_WORDS - 1
    return np.unique(low[whole] & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _text_groups(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts) in groups of bounded size."""
    some, size, first = [], 0, 0
    for k, text in enumerate(batch.column("text")):
        some.append(text.as_py())
        size += len(some[-1])
        if size > 1 << 20:
            yield first, some
            some, size, first = [], 0, k + 1
    if some:
        yield first, some


#: Sentences carry their number in the text and their bands, sampled runs have number -1 and none.
_PARTS = "doc long, nr int, first int, last int, hash long, bands array<long>"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, text) to its sentences and its sampled runs of words."""
    for batch in batches:
        docs = batch.column("doc").to_numpy()
        for begin, texts in _text_groups(batch):
            words = Words(texts)
            units, starts, ends = words.sentences()
            keys = band_keys(words.runs(SHINGLE_WORDS), starts, ends)
            runs = words.runs(RUN_WORDS)
            chosen = sampled_runs(runs, words.left)
            owner = words.owner[np.r_[starts, chosen]]
            # Sentences are numbered with the short ones, so that those parted by a short one aren't neighbours.
            nr = np.r_[np.searchsorted(words.ends, ends), np.full(len(chosen), -1)]
            first = words.place[np.r_[starts, chosen]]
            columns = [
                pa.array(docs[begin + owner]),
                pa.array(nr.astype(np.int32)),
                pa.array(first.astype(np.int32)),
                pa.array((first + np.r_[ends - starts, np.full(len(chosen), RUN_WORDS)]).astype(np.int32)),
                pa.array(np.r_[units, runs[chosen]].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.r_[np.arange(len(starts) + 1) * BANDS, np.full(len(chosen), len(starts) * BANDS)].astype(np.int32)), pa.array(keys.ravel().view(np.int64))),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "nr", "first", "last", "hash", "bands"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(text, sentences wanted of it) to (unit, shingles)."""
    for batch in batches:
        found = {}
        for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
            words = Words([text.as_py()])
            shingles, wanted = words.runs(SHINGLE_WORDS).view(np.int64), set(wanted.as_py())
            for unit, start, end in zip(*(x.tolist() for x in _signed(words.sentences())), strict=True):
                if unit in wanted:
                    found[unit] = np.unique(shingles[start : end - SHINGLE_WORDS + 1])
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.list_(pa.int64()))], ["unit", "shingles"])


def _signed(sentences: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return sentences[0].view(np.int64), sentences[1], sentences[2]


def similar_pairs(names: list[int], sets: list[set[int]]) -> Iterator[tuple[int, int]]:
    """Links that join the units of one band as all pairs of the least similarity would.

    Each unit is compared through an index of shingles, and only with units that it isn't joined to
    yet. Of two similar units the smaller lacks at most a fifth of the larger one's shingles, so
    it is enough to look up the first shingles of each in a fixed order.
    """
    group = list(range(len(names)))

    def root(k: int) -> int:
        while group[k] != k:
            group[k] = k = group[group[k]]
        return k

    index: dict[int, list[int]] = {}
    for k, own in enumerate(sets):
        prefix = sorted(own)[: len(own) - -(-len(own) * 4 // 5) + 1]
        for other in dict.fromkeys(o for shingle in prefix for o in index.get(shingle, ())):
            if root(other) != root(k):
                both = len(own & sets[other])
                if both >= SIMILARITY * (len(own) + len(sets[other]) - both):
                    group[root(k)] = root(other)
                    yield names[k], names[other]
        for shingle in prefix:
            index.setdefault(shingle, []).append(k)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(band, unit, shingles) sorted by band to links between similar units."""
    band, members = None, {}
    for batch in batches:
        links = []
        for now, unit, own in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if now != band:
                links += similar_pairs(list(members), list(members.values())) if len(members) > 1 else []
                band, members = now, {}
            members[unit] = set(own)
        yield _links(links)
    if len(members) > 1:
        yield _links(list(similar_pairs(list(members), list(members.values()))))


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _with_texts(texts: DataFrame, wanted: DataFrame, *columns: str) -> DataFrame:
    """Texts of the documents named in ``wanted``, with the list of its ``columns`` (one: plain values).

    Texts are shuffled only if the rows wanted are too many to be copied to every task.
    """
    listed = wanted.groupBy("doc").agg(F.collect_set(F.struct(*columns) if len(columns) > 1 else F.col(columns[0])).alias("wanted"))
    if wanted.count() <= broadcast_limit(wanted.sparkSession):
        listed = F.broadcast(listed)
    return texts.join(listed, "doc")


def similar_sentences(sentences: DataFrame, texts: DataFrame) -> DataFrame:
    """(node, root) for sentences that are similar to another one without being equal."""
    banded = sentences.select(F.explode("bands").alias("band"), F.col("hash").alias("unit"), "doc")
    mixed = banded.groupBy("band").agg(F.min("unit").alias("least"), F.max("unit").alias("most")).where("least != most").select("band")
    hits = banded.join(small_side(materialize(mixed, "shared-bands")), "band").groupBy("band", "unit").agg(F.min("doc").alias("doc"))
    hits = materialize(hits, "shared-band-units")
    wanted = materialize(hits.groupBy("unit").agg(F.min("doc").alias("doc")), "similar-candidates")
    sets = _with_texts(texts, wanted, "unit").select("text", "wanted").mapInArrow(_shingled, "unit long, shingles array<long>").dropDuplicates(["unit"])
    sorted_bands = hits.join(sets, "unit").select("band", "unit", "shingles").repartition("band").sortWithinPartitions("band", "unit")
    return components(sorted_bands.mapInArrow(_verify, "a long, b long"))


def repeated_sentences(sentences: DataFrame, texts: DataFrame) -> DataFrame:
    """Sentences that stand in several places, exactly or nearly: ``doc``, ``first``, ``last``, ``nr``, ``root`` and ``kept``."""
    groups = similar_sentences(sentences, texts)
    # Rows of one document at one place are one place.
    counted = sentences.groupBy("hash").agg(F.min(F.struct("doc", "first")).alias("low"), F.max(F.struct("doc", "first")).alias("high"))
    rooted = counted.join(groups, counted["hash"] == groups["node"], "left").select("hash", "low", "high", F.coalesce("root", "hash").alias("root"))
    several = rooted.where("root != hash or low != high").select("root").union(groups.select("root")).distinct()
    rooted = materialize(rooted.join(several, "root", "left_semi"), "repeated-sentences")
    keepers = rooted.groupBy("root").agg(F.min("low.doc").alias("keeper"))
    repeated = materialize(rooted.select("hash", "root").join(keepers, "root"), "sentence-keepers")
    return sentences.join(small_side(repeated), "hash").select("doc", "first", "last", "nr", "root", (F.col("doc") == F.col("keeper")).alias("kept"))


def _around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc, text, stretches) to the runs of words that begin up to WINDOW words before or after a stretch."""
    for batch in batches:
        for doc, text, stretches in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("wanted"), strict=True):
            words = Words([text.as_py()])
            near = np.zeros(len(words.hashes) + 1, np.int64)
            ends = np.r_[stretches.values.field("first").to_numpy(), stretches.values.field("last").to_numpy() - RUN_WORDS]
            np.add.at(near, np.maximum(ends - WINDOW, 0), 1)
            np.add.at(near, np.minimum(ends + WINDOW + 1, len(words.hashes)), -1)
            chosen = np.flatnonzero((np.cumsum(near)[:-1] > 0) & (words.left >= RUN_WORDS))
            runs = words.runs(RUN_WORDS)[chosen].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(np.full(len(chosen), doc, np.int64)), pa.array(chosen.astype(np.int32))], ["run", "doc", "at"])


def repeated_runs(samples: DataFrame, texts: DataFrame) -> DataFrame:
    """Runs of words that other documents have, too, joined to stretches: ``doc``, ``first``, ``last``, ``nr``, ``root`` and ``kept``."""
    counts = samples.groupBy("hash").agg(F.min("doc").alias("keeper"), F.max("doc").alias("most"), F.count("*").alias("n")).where("keeper != most")
    repeated = counts.select("hash", "keeper", F.xxhash64("keeper", "most", "n").alias("shared_by"))
    found = samples.join(small_side(materialize(repeated, "repeated-samples")), "hash").select("doc", F.col("first").alias("at"), "hash", "shared_by", (F.col("doc") == F.col("keeper")).alias("kept"))
    order = Window.partitionBy("doc").orderBy("at")
    parted = (F.col("at") - F.lag("at").over(order) > WINDOW) | (F.col("shared_by") != F.lag("shared_by").over(order))
    numbered = found.withColumn("parted", parted.cast("int")).withColumn("stretch", F.sum(F.coalesce("parted", F.lit(0))).over(order))
    joined = numbered.groupBy("doc", "stretch").agg(F.min("at").alias("first"), (F.max("at") + RUN_WORDS).alias("last"), F.min_by("hash", "at").alias("root"), F.min("kept").alias("kept"))
    stretches = materialize(joined.drop("stretch"), "repeated-stretches")

    runs = materialize(_with_texts(texts, stretches, "first", "last").select("doc", "text", "wanted").mapInArrow(_around, "run long, doc long, at int"), "runs-around")
    shared = runs.groupBy("run").agg(F.min("doc").alias("keeper"), F.max("doc").alias("most")).where("keeper != most").select("run", "keeper")
    ends = runs.join(small_side(materialize(shared, "shared-runs")), "run").select("doc", F.col("at").alias("first"), (F.col("at") + RUN_WORDS).alias("last"), F.col("run").alias("root"), (F.col("doc") == F.col("keeper")).alias("kept"))
    return stretches.unionByName(ends).withColumn("nr", F.lit(-1))


def _stretches(marked: np.ndarray, gap: int = 0) -> list[tuple[int, int]]:
    """Ranges of marked words; those parted by up to ``gap`` words are one."""
    edge = np.flatnonzero(np.diff(np.pad(marked.astype(np.int8), 1)))
    starts, ends = edge[::2], edge[1::2]
    apart = starts[1:] - ends[:-1] > gap
    return list(zip(starts[np.r_[True, apart]].tolist(), ends[np.r_[apart, True]].tolist(), strict=True)) if len(starts) else []


def join_parts(first: np.ndarray, last: np.ndarray, nr: np.ndarray, root: np.ndarray, kept: np.ndarray, least_words: int) -> list[tuple[int, int, int, bool]]:
    """(first word, last word, root, kept) of the passages that a document's repeated parts make up.

    Parts are sentences, numbered by ``nr``, and runs of words, whose ``nr`` is -1. What lies between
    neighbouring sentences belongs to them. A stretch of ``least_words`` or more is cut where kept
    words meet removed ones.
    """
    order = np.lexsort((first, nr))
    first, last, nr, root, kept = (x[order] for x in (first, last, nr, root, kept))
    whole = nr >= 0
    reach = last.copy()
    follows = np.flatnonzero(whole[:-1] & (nr[1:] == nr[:-1] + 1))
    reach[follows] = first[follows + 1]

    def words(parts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        change = np.zeros(int(last.max()) + 1, np.int64)
        np.add.at(change, first[parts], 1)
        np.add.at(change, ends[parts], -1)
        return np.cumsum(change)[:-1] > 0

    # A short phrase that is kept elsewhere isn't cut out of a passage unless it is a whole sentence.
    gone = words(whole & ~kept, np.where(np.append(kept[1:], True), last, reach))
    for start, end in _stretches(words(~kept, last), CHANGED_WORDS):
        if end - start >= least_words:
            gone[start:end] = True
    passages = []
    for start, end in _stretches(words(np.ones(len(first), bool), reach), CHANGED_WORDS):
        if end - start >= least_words:
            # A few words at the edge that fewer places share don't keep a passage.
            removed = [start, *chain.from_iterable((start + a, start + b) for a, b in _stretches(gone[start:end], CHANGED_WORDS)), end]
            pieces = [(a, b, k % 2 == 0) for k, (a, b) in enumerate(pairwise(removed)) if k % 2 or len(removed) == 2 or b - a > CHANGED_WORDS]
            for a, b, stays in pieces:
                inside = np.flatnonzero((first < b) & (last > a))
                if len(inside):
                    named = inside[np.lexsort((first[inside], ~whole[inside]))[0]]
                    passages.append((a, b, int(root[named]), stays))
    return passages


_PASSAGES = "doc long, first_word int, last_word int, component_id long, kept boolean"


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = PASSAGE_WORDS) -> DataFrame:
    """A row for every passage of ``least_words`` or more that other places of the corpus have, too.

    Returns ``doc_id``, ``first_word`` and ``last_word`` (exclusive, counted from 0), ``n_words``,
    ``component_id`` (the same for all places of a passage's first whole sentence, or first run of
    words if it has none) and ``kept``. Every component of sentences and every run is kept in one
    document; where kept words meet removed ones, a new passage begins, however short. Rows equal in id and text count as one document. Null and empty texts have no
    passages.
    """
    whole = F.coalesce(F.col(text), F.lit("")).cast("binary")
    texts = docs.select(F.xxhash64(doc_id, whole).alias("doc"), whole.alias("text"))
    found = materialize(texts.mapInArrow(_parts, _PARTS), "sentences-and-samples")
    sentences, samples = found.where("nr >= 0"), found.where("nr < 0").select("doc", "first", "hash")

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, parts in zip(batch.column("doc").to_pylist(), batch.column("parts"), strict=True):
                columns = [parts.values.field(k).to_numpy(zero_copy_only=False) for k in range(5)]
                rows += [(doc, *passage) for passage in join_parts(*columns, least_words)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.bool_()))], ["doc", "first_word", "last_word", "component_id", "kept"])

    parts = repeated_sentences(sentences, texts).unionByName(repeated_runs(samples, texts))
    part = F.struct("first", "last", "nr", "root", "kept")
    passages = parts.groupBy("doc").agg(F.collect_set(part).alias("parts")).mapInArrow(joined, _PASSAGES)
    passages = passages.withColumn("n_words", F.col("last_word") - F.col("first_word"))
    names = docs.select(F.xxhash64(doc_id, whole).alias("doc"), F.col(doc_id).alias("doc_id"))
    return names.join(passages, "doc").select("doc_id", "first_word", "last_word", "n_words", "component_id", "kept")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that documents share, with the document that keeps it."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
