"""Exact top-k inner-product search: tiled matrix products, merged top lists.

Queries and candidates are packed into blocks of a few thousand vectors. Each pair of a query
block and a candidate block is one tile: a matrix product and a partial selection of each
query's best rows. The lists of a query meet first within a task, then across tasks. Blocks of
both sides are shuffled, never gathered in one place, and hold components as small integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.session import materialize
from civicflow.sources.tables import read_table

#: Vectors to a block. A tile's score matrix is built in strips of STRIP queries.
BLOCK, STRIP = 4096, 256
#: Tiles whose lists are merged within a task before they are passed on.
MERGED_TILES = 64

_BLOCKS = "ids binary, kind string, vectors binary"
_BEST = "query_row long, query_id long, vec_id long, score long"


def _smallest(vectors: np.ndarray) -> np.ndarray:
    """Whole numbers in the smallest of three types that holds them."""
    largest = np.abs(vectors).max(initial=0)
    return vectors.astype("<i2" if largest < 2**15 else "<i4" if largest < 2**31 else "<f8")


def _unpack(ids: bytes, kind: str, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors, kind).astype(np.float64).reshape(len(ids), -1)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (id, vector of doubles) to blocks of one dimension, sorted by id."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(parts):
        ids, vectors = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
        order = np.argsort(ids, kind="stable")
        packed = _smallest(vectors[order])
        return pa.RecordBatch.from_arrays([pa.array([ids[order].tobytes()]), pa.array([packed.dtype.str]), pa.array([packed.tobytes()])], ["ids", "kind", "vectors"])

    for batch in batches:
        ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
        starts = np.cumsum(ends) - ends
        for dims in np.unique(ends):
            rows = np.flatnonzero(ends == dims)
            for at in range(0, len(rows), BLOCK):
                some = rows[at : at + BLOCK]
                parts = waiting.setdefault(int(dims), [])
                parts.append((ids[some], flat[starts[some][:, None] + np.arange(dims)]))
                if sum(len(p[0]) for p in parts) >= BLOCK:
                    yield block(waiting.pop(int(dims)))
    for parts in waiting.values():
        yield block(parts)


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products; vectors of another length count as filled up with zeros."""
    dims = min(queries.shape[1], rows.shape[1])
    queries, rows = queries[:, :dims], rows[:, :dims]
    largest = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * max(dims, 1)
    if largest < 2**53:
        return (queries @ rows.T).astype(np.int64)
    as_int = np.frompyfunc(int, 1, 1)
    exact = as_int(queries).astype(object) @ as_int(rows).astype(object).T
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def _best(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k best rows of each owner: highest score, then smallest id."""
    order = np.lexsort((ids, ~scores, owner))
    sorted_owner = owner[order]
    first = np.searchsorted(sorted_owner, sorted_owner)
    return order[np.arange(len(order)) - first < k]


def _tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query index, id, score) of each query's k best rows of one candidate block."""
    found = []
    for at in range(0, len(queries), STRIP):
        scores = _products(queries[at : at + STRIP], rows)
        own = query_ids[at : at + STRIP, None] == ids[None, :]
        low = np.iinfo(np.int64).min
        scores[own] = low
        if scores.shape[1] > k:
            least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k][:, None]
            above = scores > least
            # Ids rise along a block, so the first of the tied columns have the smallest ids.
            tied = (scores == least) & (np.cumsum(scores == least, axis=1) <= k - above.sum(axis=1, keepdims=True))
            chosen = above | tied
        else:
            chosen = np.ones_like(scores, dtype=bool)
        query, column = np.nonzero(chosen & ~own)
        found.append((query + at, ids[column], scores[query, column]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_k(vectors: DataFrame, is_query, k: int, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The k rows with the highest inner product for every row that ``is_query`` selects.

    ``vector`` is an array of doubles holding whole numbers. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller id. Rows that carry the query's own id
    aren't candidates. Vectors that are null or hold null or non-finite components, and rows
    without an id, take no part. A repeated query row gets a list of its own.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    clean = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asked")).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & F.coalesce(whole, F.lit(False)))
    number, parts = F.monotonically_increasing_id(), ["ids", "kind", "vectors"]
    asked = materialize(clean.where("asked").select("id", "vector").mapInArrow(_pack, _BLOCKS).select(number.alias("q_block"), *parts), "query-blocks")
    # Every candidate block lies in one group and meets a copy of every query block there.
    groups = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = clean.select("id", "vector").mapInArrow(_pack, _BLOCKS).select(*parts, F.pmod(F.xxhash64("ids"), F.lit(groups)).alias("at"))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))
    queries = asked.select("q_block", *[F.col(c).alias(f"q_{c}") for c in parts], copies.alias("at"))
    # The copies are many times what the query blocks are on disk, so neither side may be broadcast.
    tiles = queries.join(blocks.hint("shuffle_hash"), "at")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def flush():
            rows, query_ids, ids, scores = (np.concatenate(x) for x in zip(*held, strict=True))
            best = _best(rows, ids, scores, k)
            return pa.RecordBatch.from_arrays([pa.array(x[best]) for x in (rows, query_ids, ids, scores)], ["query_row", "query_id", "vec_id", "score"])

        for batch in batches:
            for tile in batch.to_pylist():
                if len(held) == MERGED_TILES:
                    yield flush()
                    held.clear()
                query_ids, queries = _unpack(*(tile[f"q_{c}"] for c in parts))
                ids, rows = _unpack(*(tile[c] for c in parts))
                query, found, scores = _tile(query_ids, queries, ids, rows, k)
                held.append((tile["q_block"] * 2 * BLOCK + query, query_ids[query], found, scores))
        if held:
            yield flush()

    lists = tiles.drop("at").mapInArrow(search, _BEST)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    return lists.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every 50th embedding, over vectors rounded to 1/256."""
    table = read_table(spark, data_dir, "embeddings")
    # Rounding would make whole numbers of NaN and infinity; as nulls they keep their vector out.
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(256 * x.cast("double")).cast("double")))
    return top_k(table.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0, k=5)
