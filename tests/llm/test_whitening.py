"""Whitened components against numpy on all vectors at once, and odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from civicflow.llm import whitening

SCHEMA = "vec_id long, vector array<long>"


def expected(vectors, components):
    x = np.array(vectors, float)
    centred = x - x.mean(axis=0)
    covariance = centred.T @ centred / len(x)
    values, directions = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    return centred @ directions[:, order] / np.sqrt(values[order]), values[order] / np.trace(covariance)


@pytest.mark.parametrize("block_rows", [7, 1024])
def test_equals_numpy(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(90, 5)) @ draw.normal(size=(5, 5)) * 300 + 100_000).astype(int).tolist()
    vectors += [vectors[0]] * 5
    rows = [*enumerate(vectors), (500, None), (501, [1, None, 3, 4, 5])]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 3).collect()
    assert len(found) == 3 * len(vectors)
    projected, shares = expected(vectors, 3)
    sums, n = np.array(vectors).sum(axis=0), len(vectors)
    for component in (1, 2, 3):
        own = sorted(r for r in found if r["component"] == component)
        values, whole = np.array([r["whitened"] for r in own]), projected[:, component - 1]
        assert np.allclose(values * np.sign(values[0] * whole[0]), whole, atol=1e-9)
        assert np.allclose([r["explained"] for r in own], shares[component - 1], rtol=1e-9)
        assert [r["deviation"] for r in own] == [sum(int(d) ** 2 for d in n * np.array(v) - sums) for v in vectors]
    assert {r["n"] for r in found} == {n}
    assert max(r["identity_error"] for r in found) < 1e-9


def test_directions_without_spread(spark):
    line = [(i, [i, 2 * i, 7]) for i in range(20)]
    assert {r["component"] for r in whitening.whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}
    for rows in ([], [(1, [1, 2])], [(1, [1, 2]), (2, [1, 2])], [(1, []), (2, [])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_short_vectors_and_huge_spread(spark):
    rows = [(1, [5]), (2, [5, 0]), (3, [1, 9]), (4, [10**11, 3])]
    found = {(r["vec_id"], r["component"]): r for r in whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1, 1]["whitened"] == found[2, 1]["whitened"]
    assert found[4, 1]["deviation"] is None


def test_embeddings_with_odd_components(spark, scratch):
    draw = np.random.default_rng(4)
    clean = draw.normal(size=(40, 4)).astype(np.float32)
    rows = [(i, v, "x") for i, v in enumerate(clean.tolist())]
    rows += [(90 + k, [x, 0.0, 0.0, 0.0], "x") for k, x in enumerate([None, math.nan, math.inf, -math.inf, 3e38])] + [(99, None, "x")]
    # An extra column with the name of one of the result's own is left behind.
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").write.parquet(f"{scratch}/embeddings.parquet")
    result = whitening.embedding_whitening(spark, scratch)
    assert result.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    found = result.collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, c) for i in range(40) for c in (1, 2, 3, 4)]
    x = np.floor(1024 * clean.astype(float)).astype(int) + 100_000
    apart = ((40 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    assert all(r["deviation"] == apart[r["vec_id"]] and r["n"] == 40 for r in found)
