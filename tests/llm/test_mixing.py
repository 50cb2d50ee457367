"""Targets against water filling by hand; readings near the targets; order and odd tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from civicflow.llm import mixing
from tests.llm.texts import ODD_TEXTS, documents, prose


def targets(sizes, weights=(1, 2, 3), cap=3):
    """Share all words by weight; what exceeds a cap is shared among the others again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    result, free, left = {}, list(names), sum(sizes.values())
    while free:
        rate = left / sum(weight[s] for s in free)
        full = [s for s in free if rate * weight[s] > cap * sizes[s]]
        if not full:
            return result | {s: rate * weight[s] for s in free}
        for s in full:
            result[s] = cap * sizes[s]
            left -= result[s]
            free.remove(s)
    return result


SHARES = [10, 40, 500, 30, 3, 90, 200]


@pytest.fixture(scope="module")
def docs(spark):
    owners = [k for k, n in enumerate(SHARES) for _ in range(n)]
    texts = [prose(k, 5 + k % 90) for k in range(len(owners))]
    return documents(spark, texts, source=lambda k: [None, "é", "z", "b", "a", "B", "\U0001f600"][owners[k]])


def test_targets_and_readings(docs):
    rows = mixing.plan_mix(docs.withColumn("target", F.lit("x"))).collect()
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in rows}
    sizes, taken, largest = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + words[r.doc_id]
        taken[r.source] = taken.get(r.source, 0) + words[r.doc_id] * r.copies
        largest[r.source] = max(largest.get(r.source, 0), words[r.doc_id])
        assert r.copies <= 3 and len(r.positions) == r.copies
    expected = targets(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source])
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= largest[source]


def test_sources_fade_in_and_out(docs):
    rows = [r for r in mixing.plan_mix(docs).collect() if r.source == "z"]
    early = sum(p < 0.5 for r in rows for p in r.positions) / sum(r.copies for r in rows)
    assert abs(early - 0.5) > 0.08  # a linear fade puts 5/8 of a source in one half


def test_mix_is_ordered_and_repeatable(docs):
    first = [(r.position, r.doc_id) for r in mixing.mix(docs).collect()]
    assert first == sorted(first, key=lambda x: x[0])
    assert sorted(first) == sorted((r.position, r.doc_id) for r in mixing.mix(docs.repartition(7)).collect())
    assert mixing.mix(docs).columns == [*docs.columns, "position"]


@pytest.mark.parametrize("texts", [[], [None, "", " "], ["one word"], ODD_TEXTS * 2])
def test_odd_tables(spark, texts):
    rows = mixing.plan_mix(documents(spark, texts, doc_id=lambda k: None if k == 1 else k % 9)).collect()
    assert len(rows) == len(texts)
