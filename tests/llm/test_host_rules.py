"""Document measures against a plain Python statement; host verdicts on a bad host."""

from __future__ import annotations

import re
from collections import Counter

from civicflow.llm import host_rules
from civicflow.sources.tables import read_table
from tests.llm.texts import ODD_TEXTS, documents, prose


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def check(docs):
    got = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in host_rules.judge_documents(docs).collect()}
    expected = set()
    for row in docs.collect():
        m = measures(row.text)
        expected.add((row.doc_id, *m, m[0] < 20 or 100 * m[4] > 30 * m[0]))
    assert got == expected


def test_measures_of_odd_texts(spark):
    check(documents(spark, ODD_TEXTS + ODD_TEXTS[:3]))


def test_measures_of_tables(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        check(read_table(spark, folder, "documents"))


def test_bad_host_loses_its_good_documents(spark):
    texts = [prose(k, 60) if k % 10 else "short" for k in range(300)] + ["short"] * 30 + [prose(k, 60) for k in range(3)]
    docs = documents(spark, texts, source=lambda k: "bad" if k >= 300 else [None, "a", "b"][k % 3])
    rows = host_rules.judge_documents(docs.withColumn("kept", docs.lang)).collect()
    assert len(rows) == len(texts)
    assert all(r.host_failed == (r.source == "bad") for r in rows)
    assert all(r.kept == (r.source != "bad" and not r.base_failed) for r in rows)


def test_empty_table(spark):
    assert host_rules.judge_documents(documents(spark, [])).count() == 0
