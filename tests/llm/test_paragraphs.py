"""Planted passages are found in every document, others left alone; similar pairs against all pairs."""

from __future__ import annotations

import random
import re

import pytest

from civicflow.llm import paragraphs
from civicflow.sources.tables import read_table
from tests.llm.texts import ODD_TEXTS, documents, prose


def test_planted_passages(spark):
    passage = ". ".join(" ".join(prose(k, 14).replace(".", "").split()) for k in range(900, 907)) + "."
    changed = passage.split()
    changed[30] = "other"
    plain = [prose(k, 200) for k in range(60)]
    planted = {k: f"{prose(k, 90)} {' '.join(changed) if k % 5 == 0 else passage} {prose(k + 300, 50)}" for k in range(100, 130)}
    texts = [*plain, *planted.values()]
    rows = paragraphs.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id for r in rows} == set(range(60, 90))
    assert all(r.n_words >= 25 for r in rows)
    assert len({r.doc_id for r in rows if r.kept}) <= 2
    for r in rows:
        words = texts[r.doc_id].lower().split()[r.first_word : r.last_word]
        assert sum(w in passage.lower().split() for w in words) > 0.8 * len(words)


@pytest.mark.parametrize("length", [30, 51, 80])
def test_passages_cut_within_sentences(spark, length):
    plain = [prose(k, 400).replace(".", "").split() for k in range(40)]
    passage = plain[0][100 : 100 + length]
    texts = [" ".join(plain[0]), *(" ".join([*w[:90], *passage, *w[90:]]) for w in plain[1:6]), *(" ".join(w) for w in plain[6:])]
    rows = paragraphs.repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: (r.first_word, r.last_word) for r in rows} == {0: (100, 100 + length), **{k: (90, 90 + length) for k in range(1, 6)}}
    assert sum(r.kept for r in rows) == 1 and len({r.component_id for r in rows}) == 1


def test_widespread_notice_beside_rarer_sentences(spark):
    def sentence(seed, words):
        return " ".join(prose(seed, words).replace(".", "").replace(",", "").split()) + "."

    notice = sentence(1, 30)
    texts = [f"{sentence(100 + k, 40)} {notice} {sentence(200 + k // 2, 20)} {sentence(300 + k, 40)}" for k in range(12)]
    rows = paragraphs.repeated_passages(documents(spark, texts)).collect()
    with_notice = {k: {r.kept for r in rows if r.doc_id == k and r.first_word <= 50 < r.last_word} for k in range(12)}
    assert sorted(with_notice.values(), key=str) == [{False}] * 11 + [{True}]
    assert sum(r.kept for r in rows if r.first_word <= 80 < r.last_word) == 6


def test_similar_pairs_join_what_all_pairs_would():
    draw = random.Random(2)
    sets = []
    for _ in range(12):
        base = {draw.getrandbits(40) for _ in range(draw.randint(4, 40))}
        for _ in range(6):
            base = {x for x in base if draw.random() > 0.05} | {draw.getrandbits(40)}
            sets.append(base)
    def roots(links):
        root = list(range(len(sets)))
        for _ in sets:
            for a, b in links:
                root[a] = root[b] = min(root[a], root[b])
        return root
    every = [(a, b) for a in range(len(sets)) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    assert every and roots(list(paragraphs.similar_pairs(list(range(len(sets))), sets))) == roots(every)


@pytest.mark.parametrize("texts", [[], [None, "", "short"], ODD_TEXTS])
def test_nothing_shared(spark, texts):
    assert {r.doc_id for r in paragraphs.repeated_passages(documents(spark, texts)).collect()} <= {10}


def test_copies_in_tables(spark, odd_dir):
    docs = read_table(spark, odd_dir, "documents")
    found = {r.doc_id for r in paragraphs.repeated_passages(docs).collect()}
    texts = {}
    for r in docs.collect():
        if r.text and r.doc_id is not None and max(len(s.split()) for s in re.split(r"[.!?]+\s|\n", r.text)) > 30:
            texts.setdefault(r.text, set()).add(r.doc_id)
    assert all(ids <= found for ids in texts.values() if len(ids) > 1)
