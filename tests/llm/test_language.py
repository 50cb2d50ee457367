"""Code lengths against a walk through a dictionary tree; accuracy on held-out documents."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from civicflow.llm import language
from civicflow.sources.tables import read_table
from tests.llm.texts import ODD_TEXTS, documents, prose


def plain_bits(learned, text):
    """Method C by the book: symbol counts per context, escape by the number of distinct symbols."""
    tree = {}
    for known in learned:
        known = language.START + known
        for i in range(3, len(known)):
            for k in range(4):
                tree.setdefault(known[i - k : i], Counter())[known[i]] += 1
    bits, text = 0.0, language.START + text
    for i in range(3, len(text)):
        for k in (3, 2, 1, 0):
            seen = tree.get(text[i - k : i])
            if seen:
                total = sum(seen.values()) + len(seen)
                if text[i] in seen:
                    bits -= math.log2(seen[text[i]] / total)
                    break
                bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


@pytest.mark.parametrize("entries,stretch", [(12_000_000, 1 << 20), (200, 50)])
def test_code_lengths(monkeypatch, entries, stretch):
    monkeypatch.setattr(language, "TABLE_ENTRIES", entries)
    monkeypatch.setattr(language, "STRETCH", stretch)
    learned = {"a": [b"abracadabra", b"cabbage and bread", b"x"], "b": ["Größe über alles".encode(), b"bread"]}
    counted = {k: np.unique(language._grams(v), return_counts=True) for k, v in learned.items()}
    trees = language.ContextTrees(["a", "b"], counted)
    texts = [b"abra bread", b"", "größe".encode(), b"zzz zzz", b"", b"a" * 200, b"\n\n\n"]
    expected = [[plain_bits(learned[k], t) for k in "ab"] for t in texts]
    assert np.allclose(trees.code_lengths(texts), expected, rtol=1e-5)


def test_held_out_accuracy(spark, odd_dir, data_dir):
    docs = read_table(spark, data_dir, "documents")
    rows = language.identify(docs).where(language.held_out("doc_id")).collect()
    judged = [r for r in rows if r.lang and r.text and len(r.text.split()) >= 5]
    assert sum(r.lang == r.predicted.lang for r in judged) >= 0.95 * len(judged)
    assert language.document_languages(spark, odd_dir).count() == read_table(spark, odd_dir, "documents").count()


def test_odd_documents(spark):
    docs = documents(spark, [*ODD_TEXTS, *[prose(k, 30) for k in range(20)]], doc_id=lambda k: None if k == 3 else k)
    rows = {r.doc_id: r.predicted for r in language.identify(docs).collect()}
    assert len(rows) == docs.count()
    assert [rows[k].lang for k in (0, 1, 2, 4, 8, 9)] == ["und", "und", "und", "en", "und", "und"]
    assert all(0 <= p.score <= 1 for p in rows.values())


def test_nothing_to_learn(spark):
    docs = documents(spark, ["some text"], lang=lambda k: None)
    assert [r.predicted.lang for r in language.identify(docs).collect()] == ["und"]
    assert language.identify(documents(spark, [])).count() == 0
