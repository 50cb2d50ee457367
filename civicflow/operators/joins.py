"""Join operators Spark does not plan well on its own.

* :func:`any_key_join` — a join whose condition is an OR of equalities. Spark can only
  run that as a nested loop; here each equality becomes its own equi-join branch, and
  branch ``i`` drops pairs already matched by an earlier equality, so the union equals
  the OR join exactly (duplicates and NULL keys included) while every branch is a hash
  or sort-merge join.
* :func:`range_join` — rows joined to value bands by ``lo <= v < hi``. Bands are cut
  into fixed-width bins, each row meets only the bands of its own bin through an
  equi-join, and the exact condition filters the candidates.
* :func:`lookup_with_default` — enrich rows from a keyed lookup; a miss gets a default.
* :func:`hinted_join` — the same equi-join under a caller-chosen physical strategy.
* :func:`nested_loop_join` — an equi-join as a nested loop over blocks of rows, so that the
  loop stays affordable on large tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.session import materialize, small_side

#: Caller-facing strategy names and the Spark join hints that request them.
STRATEGY_HINTS = {
    "broadcast": "broadcast",
    "merge": "merge",
    "shuffle_hash": "shuffle_hash",
    "replicate_nl": "shuffle_replicate_nl",
}

#: Most rows in a block of :func:`nested_loop_join`, however often a key repeats.
BLOCK_ROWS = 1024


def any_key_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[tuple[Column, Column]],
    how: str = "inner",
) -> DataFrame:
    """Join where a pair matches when any ``left_key == right_key`` holds.

    ``keys`` pairs column expressions over ``left`` and ``right``. ``how`` is ``inner``
    or ``left``; a left join adds each unmatched left row once with NULL right columns.
    """
    lk = [f"_lk{i}" for i in range(len(keys))]
    rk = [f"_rk{i}" for i in range(len(keys))]
    lx = left.select("*", *[k.alias(n) for (k, _), n in zip(keys, lk)])
    rx = right.select("*", *[k.alias(n) for (_, k), n in zip(keys, rk)])
    out_cols = left.columns + [c for c in right.columns if c not in left.columns]
    branches = []
    for i in range(len(keys)):
        pair = lx.join(rx, lx[lk[i]] == rx[rk[i]], "inner")
        for j in range(i):
            pair = pair.where(~F.coalesce(lx[lk[j]] == rx[rk[j]], F.lit(False)))
        branches.append(pair.select(*[F.col(c) for c in out_cols]))
    result = branches[0]
    for b in branches[1:]:
        result = result.unionByName(b)
    if how == "left":
        unmatched = lx
        for i in range(len(keys)):
            keys_only = rx.select(rx[rk[i]].alias(f"_m{i}")).where(F.col(f"_m{i}").isNotNull())
            unmatched = unmatched.join(keys_only, unmatched[lk[i]] == keys_only[f"_m{i}"], "left_anti")
        unmatched = unmatched.select(*left.columns)
        result = result.unionByName(unmatched, allowMissingColumns=True)
    elif how != "inner":
        raise ValueError(f"unsupported join type {how!r}")
    return result


def range_join(
    rows: DataFrame,
    value: str,
    bands: DataFrame,
    lo: str = "lo",
    hi: str = "hi",
    bin_width: float = 10.0,
) -> DataFrame:
    """Pair each row with every band where ``lo <= value`` and (``hi`` NULL or ``value < hi``).

    A NULL ``hi`` means the band is open above. Bin numbers of rows are clamped into the
    bands' bin range, so open bands and out-of-range values still meet through one
    equality; the band side, exploded per bin, is small and size-checked.
    """
    bounds = bands.agg(
        F.floor(F.min(lo) / bin_width).cast("long").alias("lo_bin"),
        F.floor(F.greatest(F.max(hi), F.max(lo)) / bin_width).cast("long").alias("hi_bin"),
    ).first()
    lo_bin, hi_bin = int(bounds["lo_bin"]), int(bounds["hi_bin"])
    band_bins = bands.select(
        "*",
        F.explode(
            F.sequence(
                F.floor(F.col(lo) / bin_width).cast("long"),
                F.coalesce(F.floor(F.col(hi) / bin_width).cast("long"), F.lit(hi_bin)),
            )
        ).alias("_bin"),
    )
    row_bin = F.least(F.greatest(F.floor(F.col(value) / bin_width).cast("long"), F.lit(lo_bin)), F.lit(hi_bin))
    keyed = rows.where(F.col(value).isNotNull()).withColumn("_bin", row_bin)
    pairs = keyed.join(small_side(band_bins), "_bin")
    exact = (F.col(value) >= F.col(lo)) & (F.col(hi).isNull() | (F.col(value) < F.col(hi)))
    return pairs.where(exact).drop("_bin")


def lookup_with_default(
    rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str, value: str, default
) -> DataFrame:
    """Left join a keyed lookup; a miss gets ``default``.

    The lookup is usually derived (an aggregate), so its size is only known once it has
    run: adaptive execution measures it and switches to a broadcast join when it is small,
    without computing it a second time for a size check.
    """
    side = lookup.select(F.col(lookup_key).alias("_lookup_key"), F.col(value).alias("_lookup_value"))
    joined = rows.join(side, rows[row_key] == side["_lookup_key"], "left")
    return joined.select(*rows.columns, F.coalesce(F.col("_lookup_value"), F.lit(default)).alias(value))


def hinted_join(left: DataFrame, right: DataFrame, on: Column, strategy: str, how: str = "inner") -> DataFrame:
    """Equi-join with the physical strategy requested through a hint on ``right``."""
    return left.join(right.hint(STRATEGY_HINTS[strategy]), on, how)


def _key_blocks(df: DataFrame, key: str, buckets: int, name: str) -> DataFrame:
    """``(<name>_bucket, <name>)``: the rows of ``df`` with a key, in arrays of one hash bucket each."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")
    keyed = df.where(F.col(key).isNotNull()).select(bucket, F.struct(F.col(key).alias("key"), F.struct("*").alias("row")).alias("item"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("bucket"))
    blocks = keyed.withColumn("block", F.floor((place - 1) / BLOCK_ROWS)).groupBy("bucket", "block")
    packed = blocks.agg(F.collect_list("item").alias(name)).select(F.col("bucket").alias(f"{name}_bucket"), name)
    return materialize(packed, f"join-{name}")  # the loop reads each side many times


def nested_loop_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join by a replicated nested loop that pairs blocks first, then the rows of equal blocks.

    A loop over single rows compares every row with every other. Here the number of blocks grows
    with the cube root of that product, which keeps both loops about equally long.
    """
    buckets = max(1, round((left.count() * right.count()) ** (1 / 3)))
    lefts, rights = _key_blocks(left, left_key, buckets, "lefts"), _key_blocks(right, right_key, buckets, "rights")
    met = hinted_join(lefts, rights, F.col("lefts_bucket") == F.col("rights_bucket"), "replicate_nl")
    each = met.select(F.explode("lefts").alias("l"), "rights")
    pairs = each.select("l", F.explode(F.filter("rights", lambda r: r["key"] == F.col("l.key"))).alias("r"))
    return pairs.select("l.row.*", "r.row.*")
