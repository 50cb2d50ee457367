"""Language identification by compression: prediction by partial matching over bytes.

For each language a tree of byte contexts (up to three bytes long) is counted on labelled texts
and then frozen. The code length of a byte comes from the longest context it was seen in;
every longer context that was seen without it charges its escape (method C, no exclusions). A
text belongs to the language that needs the fewest bits for it.

The code length of a byte depends on four bytes only, so lengths are tabulated for all pairs of
frequent byte pairs, and whole texts are scored by table lookups. Other bytes take the tree walk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm.batches import use_text_batches
from civicflow.session import small_side
from civicflow.sources.tables import read_table

#: Labelled texts learned from, per language: about so many, drawn by a hash of their id.
TRAINING_TEXTS = 1000
#: Byte that stands before a text, as often as the longest context needs.
START = b"\n" * 3
#: Code lengths kept in the lookup table, over all languages (4 bytes each).
TABLE_ENTRIES = 12_000_000
#: Bytes scored at once within a task.
STRETCH = 1 << 19

UNDETERMINED = "und"


def _grams(texts: list[bytes]) -> np.ndarray:
    """Every byte with its three predecessors, as one number, for all texts."""
    data = np.frombuffer(START + START.join(texts), np.uint8).astype(np.uint32)
    grams = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    ends = np.cumsum([len(t) + 3 for t in texts])[:-1]
    inside = np.ones(len(grams), bool)
    for back in (1, 2, 3):  # the bytes that stand before the next text
        inside[ends - back] = False
    return grams[inside]


class ContextTrees:
    """Frozen statistics of every language: counts of four-byte strings give all shorter contexts."""

    def __init__(self, languages: list[str], counted: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counted``: language -> (sorted four-byte strings, their counts)."""
        self.languages = languages
        self.orders = []  # per language, longest context first: strings, code lengths, contexts, escapes
        pairs = np.zeros(1 << 16)
        for language in languages:
            grams, counts = counted[language]
            levels = []
            for length in (4, 3, 2, 1):
                strings, where = np.unique(grams & np.uint32((1 << 8 * length) - 1), return_inverse=True)
                seen = np.bincount(where, counts, len(strings))
                contexts, owner = np.unique(strings >> np.uint32(8), return_inverse=True)
                total, kinds = np.bincount(owner, seen, len(contexts)), np.bincount(owner, minlength=len(contexts))
                levels.append((strings, np.log2((total + kinds)[owner] / seen), contexts, np.log2((total + kinds) / kinds)))
            self.orders.append(levels)
            pairs[levels[2][0]] += np.bincount(np.unique(grams & np.uint32(0xFFFF), return_inverse=True)[1], counts)
        size = min(int((TABLE_ENTRIES / max(len(languages), 1)) ** 0.5), np.count_nonzero(pairs))
        frequent = np.argsort(-pairs, kind="stable")[:size]
        self.pair_number = np.full(1 << 16, size, np.int32)
        self.pair_number[frequent] = np.arange(size)
        self.size = size
        first, second = np.meshgrid(frequent.astype(np.uint32), frequent.astype(np.uint32), indexing="ij")
        self.table = self.walk((first << np.uint32(16) | second).ravel()).astype(np.float32)

    def walk(self, grams: np.ndarray) -> np.ndarray:
        """Code length in bits of each string's last byte after its first three, per language."""
        bits = np.zeros((len(grams), len(self.languages)))
        find = lambda keys, wanted: np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        for column, levels in enumerate(self.orders):
            left = np.arange(len(grams))
            for length, (strings, lengths, contexts, escapes) in zip((4, 3, 2, 1), levels, strict=True):
                wanted = grams[left] & np.uint32((1 << 8 * length) - 1)
                at = find(strings, wanted)
                seen = strings[at] == wanted
                bits[left[seen], column] += lengths[at[seen]]
                left, wanted = left[~seen], wanted[~seen] >> np.uint32(8)
                at = find(contexts, wanted)
                known = contexts[at] == wanted
                bits[left[known], column] += escapes[at[known]]
            bits[left, column] += 8
        return bits

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """Bits that each language needs for each text."""
        totals = np.zeros((len(texts), len(self.languages)))
        starts = np.cumsum([0, *(len(t) + 3 for t in texts)])
        data = np.frombuffer(START + START.join([*texts, b""]), np.uint8)
        for at in range(0, len(data) - 3, STRETCH):
            part = data[at : at + STRETCH + 3].astype(np.uint16)
            numbers = self.pair_number[part[:-1] << 8 | part[1:]]
            before, after = numbers[:-2], numbers[2:]
            rare = np.flatnonzero((before == self.size) | (after == self.size))
            index = before * self.size + after
            index[rare] = 0
            bits = self.table[index] if self.size else np.zeros((len(index), len(self.languages)), np.float32)
            wide = part.astype(np.uint32)
            bits[rare] = self.walk(wide[rare] << 24 | wide[rare + 1] << 16 | wide[rare + 2] << 8 | wide[rare + 3])
            first, last = np.searchsorted(starts, [at, at + len(bits)], side="right") - 1
            last = min(last, len(texts) - 1)
            for back in (1, 2, 3):
                ends = starts[first + 1 : last + 2] - back - at
                bits[ends[(ends >= 0) & (ends < len(bits))]] = 0
            cuts = np.maximum(starts[first : last + 1] - at, 0)
            inside = cuts < len(bits)
            totals[first : last + 1][inside] += np.add.reduceat(bits, cuts[inside], axis=0, dtype=np.float64)
        return totals


def _lower(texts: pa.Array) -> list[bytes]:
    return pc.utf8_lower(texts.cast(pa.string())).cast(pa.binary()).to_pylist()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(language, text) to counts of four-byte strings; one summary per batch and language."""
    for batch in batches:
        languages = batch.column(0)
        for language in pc.unique(languages):
            texts = [t for t in _lower(batch.column(1).filter(pc.equal(languages, language))) if t]
            if texts:
                grams, counts = np.unique(_grams(texts), return_counts=True)
                rows = [pa.array([language.as_py()] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(counts.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(rows, ["lang", "gram", "n"])


def learn(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", training_texts: int = TRAINING_TEXTS) -> ContextTrees:
    """Context trees from about ``training_texts`` whole texts of each language.

    Texts are drawn by a hash of their id, so reruns learn the same; the sample, and with it what
    reaches the driver, stays as large however many texts there are. Rows that lack a text, a
    language or an id are not learned from.
    """
    usable = labelled.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    shares = usable.groupBy("lang").agg((F.lit(float(training_texts)) / F.count("*")).alias("share"))
    place = F.xxhash64(F.lit("learn"), "doc_id").bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    drawn = usable.join(small_side(shares), "lang").where(place < F.col("share")).select("lang", "text")
    counts = drawn.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.orderBy("lang", "gram").toArrow()
    languages = sorted(pc.unique(found["lang"]).to_pylist())
    counted = {}
    for language in languages:
        own = found.filter(pc.equal(found["lang"], language))
        counted[language] = own["gram"].to_numpy().astype(np.uint32), own["n"].to_numpy().astype(np.float64)
    return ContextTrees(languages, counted)


def predict(trees: ContextTrees, text: str, spark: SparkSession) -> Column:
    """Struct of ``lang`` and ``score`` (its share of the likelihood) for a text column.

    Texts that are null or hold no letter, and all texts if no language was learned, are ``und``
    with score 0. Letter case doesn't matter.
    """
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("lang string, score double")
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            languages, scores = [], []
            for at in range(0, len(batch), 500):
                bits = shared.value.code_lengths(_lower(batch[at : at + 500]))
                best = bits.argmin(axis=1)
                odds = np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
                languages += [shared.value.languages[b] for b in best]
                scores += (1 / odds).tolist()
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not trees.languages:
        return unknown
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, scored(F.when(has_letter, F.col(text)).otherwise(F.lit("")))).otherwise(unknown)


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning, by its id alone; true for a quarter of them."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify(docs: DataFrame, learned_from: DataFrame | None = None) -> DataFrame:
    """``docs`` with a struct ``predicted`` (``lang``, ``score``), learned from the documents not held out."""
    use_text_batches(docs.sparkSession)
    labelled = docs if learned_from is None else learned_from
    trees = learn(labelled.where(~held_out("doc_id")))
    return docs.withColumn("predicted", predict(trees, "text", docs.sparkSession))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, and whether the document was held out from learning."""
    docs = identify(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), F.col("predicted.lang").alias("lang_pred"), "predicted.score")
