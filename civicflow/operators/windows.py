"""Ordered per-key computations that stay parallel when one key holds much of the data.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; a buyer or a log
key holding a third of all rows would then be sorted by a single task. These operators
split each key's ordered rows into buckets by the first ordering column (a day, say):

* work inside a bucket runs as a window over ``(key, bucket)``;
* what crosses bucket borders is computed on a small per-bucket table (one row per
  bucket for sums, at most ``2 * depth`` border rows per bucket for neighbours), ordered
  per key, and joined back.

The results equal the plain per-key window over the full order ``(bucket, *order)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_add(a: Column, b: Column) -> Column:
    """Sum that ignores NULL parts and is NULL only when both are NULL."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def _bucket_order(bucket: str) -> Column:
    return F.col(bucket).asc_nulls_first()


def _bucket_cols(bucket: str | Sequence[str]) -> list[str]:
    return [bucket] if isinstance(bucket, str) else list(bucket)


def _same(rows: DataFrame, side: DataFrame, cols: Sequence[str]) -> Column:
    """Rows equal in ``cols``, which ``side`` holds as ``_k_<name>``; NULLs are equal."""
    return reduce(lambda a, b: a & b, [rows[c].eqNullSafe(side[f"_k_{c}"]) for c in cols])


def _sums_around(sums: DataFrame, keys: list[str], bcols: list[str]) -> DataFrame:
    """``sums`` (one ``_b_sum`` per key and bucket) with the key's sums before, after and up to each bucket.

    With several bucket columns, each level is summed within the one above it, so the table
    ordered per key alone has one row per value of the first bucket column.
    """
    *above, last = bcols
    window = Window.partitionBy(*keys, *above).orderBy(_bucket_order(last))
    around = sums.select(
        *keys,
        *bcols,
        F.sum("_b_sum").over(window.rowsBetween(Window.unboundedPreceding, -1)).alias("_b_before"),
        F.sum("_b_sum").over(window.rowsBetween(1, Window.unboundedFollowing)).alias("_b_after"),
        F.sum("_b_sum").over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_b_upto"),
    )
    if not above:
        return around
    outer = _sums_around(sums.groupBy(*keys, *above).agg(F.sum("_b_sum").alias("_b_sum")), keys, above)
    outer = outer.select(*[F.col(c).alias(f"_k_{c}") for c in keys + above], F.col("_b_before").alias("_o_before"), F.col("_b_after").alias("_o_after"))
    return around.join(outer, _same(around, outer, keys + above), "inner").select(
        *keys,
        *bcols,
        null_add(F.col("_o_before"), F.col("_b_before")).alias("_b_before"),
        null_add(F.col("_b_after"), F.col("_o_after")).alias("_b_after"),
        null_add(F.col("_o_before"), F.col("_b_upto")).alias("_b_upto"),
    )


def bucketed_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str | Sequence[str],
    order: Sequence[Column],
    value: str,
    prefix: str = "",
) -> DataFrame:
    """Add per-key running sums of ``value`` in the order ``(bucket, *order)``.

    ``bucket`` is one column or several (compared in turn, NULLs first). Adds
    ``{prefix}upto`` (first row through this row), ``{prefix}from`` (this row through the
    last row) and ``{prefix}bucket_upto`` (through the end of this row's bucket, the RANGE
    frame when ``bucket`` is the only order key). Sums ignore NULL values and are NULL when
    all summed values are NULL.
    """
    keys = list(keys)
    bcols = _bucket_cols(bucket)
    inner = Window.partitionBy(*keys, *bcols).orderBy(*order)
    rows = df.select(
        "*",
        F.sum(value).over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_w_upto"),
        F.sum(value).over(inner.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("_w_from"),
    )
    per_bucket = _sums_around(df.groupBy(*keys, *bcols).agg(F.sum(value).alias("_b_sum")), keys, bcols)
    per_bucket = per_bucket.select(*[F.col(c).alias(f"_k_{c}") for c in keys + bcols], "_b_before", "_b_after", "_b_upto")
    joined = rows.join(per_bucket, _same(rows, per_bucket, keys + bcols), "inner")
    return joined.select(
        *df.columns,
        null_add(F.col("_b_before"), F.col("_w_upto")).alias(f"{prefix}upto"),
        null_add(F.col("_w_from"), F.col("_b_after")).alias(f"{prefix}from"),
        F.col("_b_upto").alias(f"{prefix}bucket_upto"),
    )


def bucketed_neighbors(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str | Sequence[str],
    order: Sequence[Column],
    values: Sequence[str],
    depth: int = 2,
) -> DataFrame:
    """Add ``prev{k}_{v}`` and ``next{k}_{v}`` (k = 1..depth): per-key lag and lead.

    Rows deeper than ``depth`` inside their bucket take neighbours from the bucket window;
    the first and last ``depth`` rows of each bucket take them from the per-key sequence of
    border rows, which holds every row they can reach. With several bucket columns, that
    sequence is bucketed in turn, so the rows ordered per key alone are at most ``2 * depth``
    for each value of the first bucket column.
    """
    keys = list(keys)
    bcols = _bucket_cols(bucket)
    values = list(values)
    inner = Window.partitionBy(*keys, *bcols).orderBy(*order)
    whole = Window.partitionBy(*keys, *bcols)
    cols = [F.row_number().over(inner).alias("_rn"), F.count(F.lit(1)).over(whole).alias("_cnt")]
    for v in values:
        for k in range(1, depth + 1):
            cols.append(F.lag(v, k).over(inner).alias(f"_in_prev{k}_{v}"))
            cols.append(F.lead(v, k).over(inner).alias(f"_in_next{k}_{v}"))
    rows = df.select("*", *cols)
    border = rows.where((F.col("_rn") <= depth) | (F.col("_rn") > F.col("_cnt") - depth))
    border = border.select(*dict.fromkeys([*keys, *bcols, *values]), F.col("_rn").alias(f"_rn{len(bcols)}"))
    within = [_bucket_order(bcols[-1]), F.col(f"_rn{len(bcols)}")]
    near = [f"{side}{k}_{v}" for v in values for k in range(1, depth + 1) for side in ("prev", "next")]
    if len(bcols) > 1:
        border = bucketed_neighbors(border, keys, bcols[:-1], within, values, depth)
    else:
        outer = Window.partitionBy(*keys).orderBy(*within)
        moved = {"prev": F.lag, "next": F.lead}
        border = border.select("*", *[moved[side](v, k).over(outer).alias(f"{side}{k}_{v}") for v in values for k in range(1, depth + 1) for side in moved])
    border = border.select(*[F.col(c).alias(f"_k_{c}") for c in keys + bcols], F.col(f"_rn{len(bcols)}").alias("_k_rn"), *[F.col(c).alias(f"_b_{c}") for c in near])
    cond = (rows["_rn"] == border["_k_rn"]) & _same(rows, border, keys + bcols)
    joined = rows.join(border, cond, "left")
    out = []
    for v in values:
        for k in range(1, depth + 1):
            out.append(
                F.when(F.col("_rn") > k, F.col(f"_in_prev{k}_{v}")).otherwise(F.col(f"_b_prev{k}_{v}")).alias(f"prev{k}_{v}")
            )
            out.append(
                F.when(F.col("_rn") <= F.col("_cnt") - k, F.col(f"_in_next{k}_{v}"))
                .otherwise(F.col(f"_b_next{k}_{v}"))
                .alias(f"next{k}_{v}")
            )
    return joined.select(*df.columns, *out)


def first_tile(
    df: DataFrame, bucket: str, order: Sequence[Column], tiles: int, sub_bucket: str | None = None
) -> DataFrame:
    """Rows of tile 1 when all rows, ordered by ``(bucket, *order)``, are cut into ``tiles``.

    Tiles differ in size by at most one, larger first, so tile 1 holds ``ceil(N / tiles)``
    rows. Row counts per bucket (a small table: one row per bucket value) give each
    bucket's starting rank; buckets wholly inside tile 1 are kept without ranking, and only
    the one bucket that the cut falls into is ranked. With ``sub_bucket`` (the first column
    of ``order``), that bucket is split once more by ``sub_bucket`` the same way, so only the
    single (bucket, sub_bucket) group holding the cut is ranked row by row.
    """
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("_cnt"))
    every = Window.orderBy(_bucket_order(bucket))
    counts = counts.select(
        F.col(bucket).alias("_k_bucket"),
        "_cnt",
        F.coalesce(F.sum("_cnt").over(every.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_n"),
    )
    counts = counts.withColumn("_k", F.ceil(F.col("_n") / F.lit(tiles)))
    counts = counts.where(F.col("_before") < F.col("_k"))
    joined = df.join(F.broadcast(counts), df[bucket].eqNullSafe(counts["_k_bucket"]), "inner")
    whole = joined.where(F.col("_before") + F.col("_cnt") <= F.col("_k")).select(*df.columns)
    cut = joined.where(F.col("_before") + F.col("_cnt") > F.col("_k")).select(*df.columns, "_before", "_k")
    if sub_bucket is not None:
        subs = cut.groupBy(sub_bucket).agg(F.count(F.lit(1)).alias("_scnt"), F.first("_before").alias("_b"), F.first("_k").alias("_kk"))
        within = Window.orderBy(F.col(sub_bucket).asc_nulls_first())
        subs = subs.select(
            F.col(sub_bucket).alias("_k_sub"),
            "_scnt",
            "_kk",
            (F.col("_b") + F.coalesce(F.sum("_scnt").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_sbefore"),
        ).where(F.col("_sbefore") < F.col("_kk"))
        cut = cut.join(subs, cut[sub_bucket].eqNullSafe(subs["_k_sub"]), "inner")
        whole = whole.unionByName(cut.where(F.col("_sbefore") + F.col("_scnt") <= F.col("_kk")).select(*df.columns))
        cut = cut.where(F.col("_sbefore") + F.col("_scnt") > F.col("_kk")).select(
            *df.columns, F.col("_sbefore").alias("_before"), F.col("_kk").alias("_k")
        )
        parts = [bucket, sub_bucket]
    else:
        parts = [bucket]
    ranked = cut.withColumn("_rank", F.col("_before") + F.row_number().over(Window.partitionBy(*parts).orderBy(*order)))
    return whole.unionByName(ranked.where(F.col("_rank") <= F.col("_k")).select(*df.columns))


def last_value_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, bucket_rows: int = 100_000, out: str = "last_before"
) -> DataFrame:
    """Add ``out``: per key, the last non-NULL ``value`` among rows with a smaller ``order``.

    ``order`` is a unique integer sequence (such as an arrival number). Rows of a key are
    bucketed by contiguous ranges of ``bucket_rows`` sequence numbers, so no bucket can hold
    more than that many rows however hot the key is. Inside a bucket a window finds the
    last earlier value; across buckets, each bucket's last value is carried forward on a
    per-key table with one row per bucket.
    """
    keys = list(keys)
    bucket = F.floor(F.col(order) / F.lit(bucket_rows)).alias("_bucket")
    rows = df.select("*", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.last(value, ignorenulls=True).over(inner))
    tails = (
        rows.where(F.col(value).isNotNull())
        .groupBy(*keys, "_bucket")
        .agg(F.max_by(value, order).alias("_tail"))
    )
    outer = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    every = rows.select(*keys, "_bucket").distinct()
    marks = every.join(tails.select(*keys, "_bucket", "_tail"), keys + ["_bucket"], "left")
    carry_all = marks.select(
        *keys,
        "_bucket",
        F.last("_tail", ignorenulls=True).over(outer).alias("_carry"),
    )
    joined = rows.join(carry_all, keys + ["_bucket"], "left")
    return joined.select(*df.columns, F.coalesce(F.col("_in"), F.col("_carry")).alias(out))
