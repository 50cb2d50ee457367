"""Bucketed per-key operators equal plain per-key windows, with tiny buckets forced."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from civicflow.operators.windows import bucketed_neighbors, bucketed_sums, first_tile, last_value_before


def _rows(spark):
    # Rows built for the test: one hot key, NULL values, NULL days and repeated rows.
    rnd = random.Random(7)
    data = []
    for seq in range(400):
        key = "hot" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        day = rnd.choice([None, 1, 2, 3, 4, 5])
        value = rnd.choice([None, -3, 0, 1, 2, 5, 10])
        data.append((seq, key, day, value))
    data += data[:20]
    return spark.createDataFrame(data, "seq long, key string, day int, v int")


def test_last_value_before_matches_window(spark):
    df = _rows(spark).dropDuplicates(["seq"])
    got = last_value_before(df, ["key"], "seq", "v", bucket_rows=7, out="got")
    w = Window.partitionBy("key").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    expect = df.withColumn("got", F.last("v", ignorenulls=True).over(w))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))


def test_bucketed_sums_and_neighbours_match_windows(spark):
    df = _rows(spark)
    order = [F.col("v").asc_nulls_first(), F.col("seq").asc()]
    full = Window.partitionBy("key").orderBy(F.col("day").asc_nulls_first(), *order)
    sums = bucketed_sums(df, ["key"], "day", order, "v", prefix="r_")
    expect = df.select(
        "*",
        F.sum("v").over(full.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("r_upto"),
        F.sum("v").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("r_from"),
    )
    assert sorted(map(tuple, sums.drop("r_bucket_upto").collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
    near = bucketed_neighbors(df.dropDuplicates(["seq"]), ["key"], "day", order, ["seq"], depth=2)
    base = df.dropDuplicates(["seq"])
    expect = base.select(
        "*",
        F.lag("seq", 1).over(full).alias("prev1_seq"),
        F.lead("seq", 1).over(full).alias("next1_seq"),
        F.lag("seq", 2).over(full).alias("prev2_seq"),
        F.lead("seq", 2).over(full).alias("next2_seq"),
    )
    cols = ["seq", "prev1_seq", "next1_seq", "prev2_seq", "next2_seq"]
    assert sorted(map(tuple, near.select(*cols).collect())) == sorted(map(tuple, expect.select(*cols).collect()))


def test_first_tile_matches_ntile(spark):
    df = _rows(spark)
    order = [F.col("key").asc(), F.col("v").asc_nulls_first(), F.col("seq").asc()]
    got = first_tile(df, "day", order, 5)
    tiled = df.withColumn("t", F.ntile(5).over(Window.orderBy(F.col("day").asc_nulls_first(), *order)))
    expect = tiled.where("t = 1").drop("t")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)


def test_first_tile_two_levels_matches_ntile(spark):
    df = _rows(spark)
    order = [F.col("key").asc_nulls_first(), F.col("v").asc_nulls_first(), F.col("seq").asc()]
    tiled = df.withColumn("t", F.ntile(5).over(Window.orderBy(F.col("day").asc_nulls_first(), *order)))
    expect = tiled.where("t = 1").drop("t")
    for tiles in (5, 3, 7):
        got = first_tile(df, "day", order, tiles, sub_bucket="key")
        tiled = df.withColumn("t", F.ntile(tiles).over(Window.orderBy(F.col("day").asc_nulls_first(), *order)))
        expect = tiled.where("t = 1").drop("t")
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)


def test_composite_buckets_match_windows(spark):
    df = _rows(spark).dropDuplicates(["seq"])
    order = [F.col("v").asc_nulls_first(), F.col("seq").asc()]
    full = Window.partitionBy("key").orderBy(F.col("day").asc_nulls_first(), *order)
    sums = bucketed_sums(df, ["key"], ["day", "v"], order, "v", prefix="r_").drop("r_bucket_upto")
    expect = df.select(
        "*",
        F.sum("v").over(full.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("r_upto"),
        F.sum("v").over(full.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("r_from"),
    )
    assert sorted(map(tuple, sums.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
    near = bucketed_neighbors(df, ["key"], ["day", "v"], order, ["seq"], depth=2)
    expect = df.select("seq", *[f(c, k).over(full).alias(f"{n}{k}_seq") for n, f in [("prev", F.lag), ("next", F.lead)] for k in (1, 2) for c in ["seq"]])
    cols = ["seq", "prev1_seq", "prev2_seq", "next1_seq", "next2_seq"]
    assert sorted(map(tuple, near.select(*cols).collect())) == sorted(map(tuple, expect.select(*cols).collect()))
