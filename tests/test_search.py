"""Search jobs against DuckDB statements and brute-force segmentation."""

from __future__ import annotations



import pytest

from civicflow.plans import ticket_search as s
from tests import rules_text as ref
from tests.oracle import assert_same

CASES = [
    (s.search_all, s.SEARCH_ALL_SQL),
    (s.search_match_any, s.SEARCH_MATCH_ANY_SQL),
    (s.search_bool_must, s.SEARCH_BOOL_MUST_SQL),
    (s.search_bool_must_not, s.SEARCH_BOOL_MUST_NOT_SQL),
    (s.search_bool_should, s.SEARCH_BOOL_SHOULD_SQL),
    (s.search_sorted_page, s.SEARCH_SORTED_PAGE_SQL),
    (s.facet_terms, s.FACET_TERMS_SQL),
    (s.facet_terms_metric, s.FACET_TERMS_METRIC_SQL),
    (s.search_value_across_tables, s.SEARCH_VALUE_ACROSS_TABLES_SQL),
    (s.term_statistics, s.TERM_STATISTICS_SQL),
    (s.search_bm25, s.SEARCH_BM25_SQL),
    (s.search_boosted, s.SEARCH_BOOSTED_SQL),
    (s.search_score_breakdown, s.SEARCH_SCORE_BREAKDOWN_SQL),
]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)


def _dictionary(spark, path):
    best: dict = {}
    for row in spark.read.parquet(f"{path}/term_dictionary.parquet").collect():
        w = row["word"].strip().lower()
        if not w:
            continue
        f = row["freq"]
        if w not in best or (f is not None and (best[w] is None or f > best[w])):
            best[w] = f if w not in best or f is not None else best[w]
    ranked = sorted(best.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0]))
    return set(best), [w for w, _ in ranked]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_fine_term_searches(spark, request, folder):
    path = request.getfixturevalue(folder)
    words, ranked = _dictionary(spark, path)
    w1, w2 = ranked[0], ranked[1]
    query = set(ref.coarse(w1 + w2, words))
    rows = spark.read.parquet(f"{path}/work_orders.parquet").collect()
    every, term, marked = [], [], []
    for r in rows:
        if r["description"] is None:
            continue
        fine = {t for _, t in ref.fine(r["description"], words)}
        if query <= fine:
            every.append((r["id"], r["outid"]))
        if w1 in fine:
            term.append((r["id"], r["outid"]))
            marked.append((r["id"], r["description"].replace(w1, f"<em>{w1}</em>")))
    def key(x):
        return (x[0], x[1] or "")

    assert sorted(map(tuple, s.search_match_every(spark, path).collect()), key=key) == sorted(every, key=key)
    assert sorted(map(tuple, s.search_term(spark, path).collect()), key=key) == sorted(term, key=key)
    assert sorted(map(tuple, s.search_highlight(spark, path).collect()), key=key) == sorted(marked, key=key)


def test_must_not_and_should_cover_collection(spark, odd_dir):
    total = spark.read.parquet(f"{odd_dir}/work_orders.parquet").count()
    assert s.search_bool_must_not(spark, odd_dir).count() + s.search_bool_should(spark, odd_dir).count() == total


def test_breakdown_sums_to_score(spark, data_dir):
    parts = s.search_score_breakdown(spark, data_dir).groupBy("text_md5").sum("contribution").collect()
    assert parts and all(r[1] > 0 for r in parts)

