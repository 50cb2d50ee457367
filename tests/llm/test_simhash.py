"""Fingerprints bit by bit; links and components against all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from civicflow.llm import components, simhash
from tests.llm.texts import ODD_TEXTS, documents, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reach(nodes, linked):
    """Smallest node that each node reaches, by repeated passes over all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("radius", [0, 2, 3])
def test_links_join_all_pairs_within_radius(spark, radius):
    draw = random.Random(radius)
    values = {draw.getrandbits(64) for _ in range(30)}
    for value in list(values):
        for _ in range(5):
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
            values.add(value)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    prints = spark.createDataFrame([(signed(v),) for v in values], "v long")
    got = {r.node: r.root for r in components.components(simhash.fingerprint_links(prints, radius)).collect()}
    expected = reach([signed(v) for v in values], lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= radius)
    assert {v: got.get(v, v) for v in expected} == expected


def test_documents(spark):
    texts = [*ODD_TEXTS, *ODD_TEXTS, *[prose(k % 12, 300).replace("ka", "KA", k % 3) for k in range(40)], *[prose(5, 300) + f" x{k}" for k in range(20)]]
    rows = simhash.near_duplicates(documents(spark, texts, doc_id=lambda k: None if k == 2 else 1000 - k)).collect()
    prints = {i: plain_fingerprint(texts[1000 - i]) for i in (r.doc_id for r in rows) if i is not None}
    assert len(rows) == len(texts)
    expected = reach(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    for r in rows:
        if r.doc_id is not None:
            assert r.fingerprint & (2**64 - 1) == prints[r.doc_id]
            assert r.component_id == expected[r.doc_id]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 900)] + [(7, 7), (None, 3)]
    rows = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {k: 100 for k in range(100, 161)} | {k: 500 for k in range(500, 900)}


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
