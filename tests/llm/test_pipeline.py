"""The stages in a row over odd documents, and what each of them lets through."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.texts import ODD_TEXTS, documents, prose


def test_stages(spark):
    texts = [*ODD_TEXTS, *[prose(k, 120) for k in range(40)], *[prose(5, 120)] * 30]
    shared = prose(77, 60)
    texts += [f"{prose(k, 60)} {shared} {prose(k + 100, 60)}" for k in range(200, 210)]
    docs = documents(spark, texts, doc_id=lambda k: None if k == 5 else k)
    kept = docs
    sizes = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = spark.createDataFrame(stage(spark, kept, "").collect(), docs.schema)
        sizes[name] = kept.count()
    rows = corpus_pipeline.token_ids(spark, kept, "").collect()
    assert sizes["language"] == len(texts) - sum(not any(c.isalpha() for c in t or "") for t in texts)
    # The made-up words are few, so only equal texts are sure to be near duplicates.
    assert sizes["near_duplicates"] <= sizes["language"] - 30
    # Only texts that are one string over and over have nothing left.
    assert sizes["repeats"] == sizes["near_duplicates"] - 3
    assert rows and all(r.n_tokens * 4 == len(r.ids) for r in rows)


def test_tables(spark, data_dir, odd_dir):
    for folder in (data_dir, odd_dir):
        rows = corpus_pipeline.run(spark, folder)
        assert rows.columns == ["doc_id", "lang", "source", "ids", "n_tokens"]
        assert rows.count() > 100


def test_empty_table(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
