"""Removed bytes against a plain count of all strings of 200 bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from civicflow.llm import repeats
from civicflow.sources.tables import read_table
from tests.llm.texts import ODD_TEXTS, documents, prose


def plain(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    result = []
    for t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if counts[t[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result.append((len(t), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return result


def check(docs):
    rows = repeats.with_repeats(docs).collect()
    expected = Counter(plain([r.text for r in rows]))
    got = Counter()
    for r in rows:
        data = (r.text or "").encode()
        got[len(data), sum(s.end - s.start for s in r.repeats), len(r.repeats), hashlib.sha256(repeats._kept(data, [s.asDict() for s in r.repeats])).hexdigest()] += 1
    assert got == expected


@pytest.mark.parametrize("stretch,rows", [(1 << 21, 50_000), (5_000, 10)])
def test_shared_passages(spark, monkeypatch, stretch, rows):
    monkeypatch.setattr(repeats, "STRETCH", stretch)
    monkeypatch.setattr(repeats, "SORTED_ROWS", rows)
    draw = random.Random(3)
    source = prose(50, 3000)
    texts = [*ODD_TEXTS, ODD_TEXTS[-1]]
    for k in range(120):
        at = draw.randrange(5000)
        # Passages around the least length, at all offsets, in different surroundings.
        texts.append(prose(k, draw.randint(0, 30)) + source[at : at + draw.choice([150, 199, 200, 201, 230, 500])] + prose(k + 500, draw.randint(0, 30)))
    check(documents(spark, texts))


def test_tables(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        check(read_table(spark, folder, "documents"))


def test_empty_tables(spark):
    assert repeats.with_repeats(documents(spark, [])).count() == 0
    check(documents(spark, [None, "", "short"]))
