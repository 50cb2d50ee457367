"""Keyword, summary, phrase and text-function jobs against brute-force statements."""

from __future__ import annotations

import hashlib

import pytest

from civicflow.plans import ticket_keywords as kw
from tests import rules_text as ref


def _lists(spark, path):
    words = {w.strip().lower() for (w,) in spark.read.parquet(f"{path}/term_dictionary.parquet").select("word").collect() if w.strip()}
    stops = {w.strip().lower() for (w,) in spark.read.parquet(f"{path}/stop_words.parquet").collect() if w.strip()}
    texts = sorted({d for (d,) in spark.read.parquet(f"{path}/work_orders.parquet").select("description").collect() if d is not None})
    return words, stops, texts


def md5(t):
    return hashlib.md5(t.encode("utf-8")).hexdigest()


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_tfidf(spark, request, folder):
    path = request.getfixturevalue(folder)
    words, stops, texts = _lists(spark, path)
    expect = sorted((md5(t), i + 1, term, sc) for t, top in ref.tfidf(texts, words, stops).items() for i, (sc, term) in enumerate(top))
    got = sorted(tuple(r) for r in kw.ticket_keywords_tfidf(spark, path).collect())
    assert got == expect


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_textrank(spark, request, folder):
    path = request.getfixturevalue(folder)
    words, stops, texts = _lists(spark, path)
    expect = sorted((md5(t), i + 1, term, sc) for t in texts for i, (sc, term) in enumerate(ref.textrank(t, words, stops)))
    got = sorted(tuple(r) for r in kw.ticket_keywords_textrank(spark, path).collect())
    assert got == expect


def test_tfidf_looks_terms_up(spark, data_dir):
    """Terms meet their document counts in a lookup, not in a shuffle in which common terms pile up."""
    plan = kw.ticket_keywords_tfidf(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(term" not in plan and "BroadcastHashJoin" in plan


def test_textrank_shuffles_texts_only(spark, data_dir):
    plan = kw.ticket_keywords_textrank(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_summary(spark, request, folder):
    path = request.getfixturevalue(folder)
    words, stops, texts = _lists(spark, path)
    expect = sorted((md5(t), r + 1, i, s, sc) for t in texts for r, (i, s, sc) in enumerate(ref.summary(t, words, stops)))
    got = sorted(tuple(r) for r in kw.ticket_summary_sentences(spark, path).collect())
    assert got == expect


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_key_phrases(spark, request, folder):
    path = request.getfixturevalue(folder)
    words, stops, texts = _lists(spark, path)
    got = [tuple(r) for r in kw.ticket_key_phrases(spark, path).orderBy("rank").collect()]
    assert got == ref.key_phrases(texts, words, stops)


def test_summary_shuffles_texts_only(spark, data_dir):
    plan = kw.ticket_summary_sentences(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Window" not in plan and "SortMergeJoin" not in plan


def test_summary_in_blocks_with_many_stop_words(spark, odd_dir, monkeypatch):
    """Texts ranked one by one, and stop words too many to be listed."""
    whole = sorted(tuple(r) for r in kw.ticket_summary_sentences(spark, odd_dir).collect())
    monkeypatch.setattr(kw, "_PAIRS", 1)
    monkeypatch.setattr(kw.seg, "_LISTED_STOPS", 1)
    assert sorted(tuple(r) for r in kw.ticket_summary_sentences(spark, odd_dir).collect()) == whole


def test_phrases_are_scored_by_bound(spark, odd_dir, monkeypatch):
    """Neighbours are counted only for phrases that can be among the best."""
    asked, score = [], kw.phrase_scores
    monkeypatch.setattr(kw, "phrase_scores", lambda phrases, pairs: asked.append(pairs.count()) or score(phrases, pairs))
    words, stops, texts = _lists(spark, odd_dir)
    assert [tuple(r) for r in kw.ticket_key_phrases(spark, odd_dir, k=1, min_count=1).collect()] == ref.key_phrases(texts, words, stops, 1, 1)
    assert asked[0] == 100 and len(asked) == 2


def test_text_function_matches_segmentation(spark, odd_dir):
    words, stops, _ = _lists(spark, odd_dir)
    rows = spark.read.parquet(f"{odd_dir}/work_orders.parquet").collect()
    expect = sorted(
        (r["id"], t) for r in rows if r["description"] for t in ref.coarse(r["description"], words) if t not in stops
    )
    got = sorted(tuple(r) for r in kw.ticket_text_function(spark, odd_dir).collect())
    assert got == expect


def test_search_index_terms(spark, odd_dir):
    words, _, _ = _lists(spark, odd_dir)
    got = kw.ticket_search_index_load(spark, odd_dir).collect()
    for r in got:
        expect = sorted({t for _, t in ref.fine(r["description"], words)}) if r["description"] is not None else []
        assert r["terms"] == expect


def test_search_documents_are_cut_in_their_rows(spark):
    """Repeated and missing texts stay rows of their own, also with a joined dictionary. The texts are made up."""
    texts = spark.createDataFrame([(1, "市民热线"), (1, "市民热线"), (2, None), (3, "，")], "id long, text string")
    words = spark.createDataFrame([("市民",)], "word string")
    cut = kw.seg.fine_terms(texts, words, ["id"])
    assert "Exchange hashpartitioning" not in cut._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("civicflow.broadcast.maxRows", "0")
    try:
        joined = kw.seg.fine_terms(texts, words, ["id"]).collect()
    finally:
        spark.conf.unset("civicflow.broadcast.maxRows")
    for rows in (cut.collect(), joined):
        assert sorted((r["id"], r["terms"]) for r in rows) == [(1, ["市民", "热", "线"])] * 2 + [(2, None), (3, [])]
