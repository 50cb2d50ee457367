"""Top lists against a full brute-force ranking, with ties, odd vectors and huge values."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from civicflow.llm import topk


def brute(rows, k):
    clean = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for q, qv in clean:
        if q % 5 == 0:
            scored = sorted((-sum(int(a) * int(b) for a, b in zip(qv, v)), i) for i, v in clean if i != q)
            result += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return sorted(result)


def found(spark, rows, k):
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").repartition(5)
    return sorted(tuple(r) for r in topk.top_k(table, F.col("vec_id") % 5 == 0, k).collect())


@pytest.mark.parametrize("spread,block", [(2, 4096), (300, 16), (2.0**28, 4096)])
def test_matches_brute_force(spark, monkeypatch, spread, block):
    monkeypatch.setattr(topk, "BLOCK", block)
    draw = random.Random(4)
    rows = [(i, [float(math.floor(draw.uniform(-spread, spread))) for _ in range(3)]) for i in range(150)]
    rows += [(200, None), (205, [None, 1.0, 2.0]), (206, [math.nan, 1.0, 1.0]), (210, [math.inf, 0.0, 0.0]), (None, [1.0, 1.0, 1.0])]
    rows += [(300 + i, [1.0, 1.0, 1.0]) for i in range(20)]
    assert found(spark, rows, 5) == brute(rows, 5)


def test_few_rows(spark):
    rows = [(0, [1.0]), (5, [2.0]), (6, [3.0, 4.0]), (7, [])]
    assert found(spark, rows, 5) == brute(rows, 5)
    assert found(spark, rows[:1], 5) == []
    assert found(spark, [], 5) == []


def test_embeddings_with_odd_components(spark, scratch):
    rows = [(i, [i / 256, 1.0]) for i in range(60)]
    rows += [(100, [math.inf, 0.0]), (101, [math.nan, 9.0]), (102, [-math.inf, 0.0]), (103, [None, 9.0]), (150, [math.nan, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    result = sorted(tuple(r)[:3] for r in topk.nearest_embeddings(spark, scratch).collect())
    # The first components of row 0 are 0, so all scores tie there.
    assert result == [(0, k + 1, k + 1) for k in range(5)] + [(50, k + 1, 59 - k) for k in range(5)]


def test_blocks_are_not_broadcast(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(20)], "vec_id long, vector array<double>")
    plan = topk.top_k(table, F.col("vec_id") % 5 == 0, 2)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
