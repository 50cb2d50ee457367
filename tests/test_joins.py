"""Joins of landed lines and tickets against DuckDB, plus plan checks."""

from __future__ import annotations

import pytest

from civicflow.operators.joins import any_key_join, nested_loop_join, range_join
from civicflow.plans import ticket_joins as j
from tests.oracle import assert_same

CASES = [
    (j.join_inner, j.JOIN_INNER_SQL),
    (j.join_left, j.JOIN_LEFT_SQL),
    (j.join_right, j.JOIN_RIGHT_SQL),
    (j.join_full, j.JOIN_FULL_SQL),
    (j.join_semi, j.JOIN_SEMI_SQL),
    (j.join_anti, j.JOIN_ANTI_SQL),
    (j.join_cross, j.JOIN_CROSS_SQL),
    (j.in_subquery, j.IN_SUBQUERY_SQL),
    (j.not_in_subquery, j.NOT_IN_SUBQUERY_SQL),
    (j.ticket_or_key_match, j.TICKET_OR_KEY_MATCH_SQL),
    (j.ticket_event_count_lookup, j.TICKET_EVENT_COUNT_LOOKUP_SQL),
    (j.purchase_cost_bands, j.PURCHASE_COST_BANDS_SQL),
    (j.join_with_strategy_hint, j.JOIN_WITH_STRATEGY_HINT_SQL),
    (j.external_numbers_union, j.EXTERNAL_NUMBERS_UNION_SQL),
    (j.ticket_id_reconciliation, j.TICKET_ID_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_or_join_has_no_nested_loop(spark, data_dir):
    plan = _plan(j.ticket_or_key_match(spark, data_dir))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_strategy_hints_take_effect(spark, data_dir):
    from civicflow.operators.joins import hinted_join
    from pyspark.sql import functions as F

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lines = spark.read.parquet(f"{data_dir}/landed_ids.parquet")
        tickets = spark.read.parquet(f"{data_dir}/work_orders.parquet")
        expect = {
            "broadcast": "BroadcastHashJoin",
            "merge": "SortMergeJoin",
            "shuffle_hash": "ShuffledHashJoin",
            "replicate_nl": "CartesianProduct",
        }
        for strategy, node in expect.items():
            df = hinted_join(tickets, lines, tickets["outid"] == lines["line_text"], strategy)
            assert node in _plan(df.select(F.count("*"))), strategy
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_any_key_join_equals_or_join_with_nulls_and_duplicates(spark):
    # Small rows built for the test, with NULL keys and repeated rows on both sides.
    left = spark.createDataFrame(
        [(0, "a"), (1, "b"), (1, "b"), (None, "c"), (2, None), (3, "z")], "lid int, lname string"
    )
    right = spark.createDataFrame(
        [(0, None), (None, "a"), (1, "b"), (1, "b"), (2, "c"), (None, None), (9, "c")], "rid int, rname string"
    )
    from pyspark.sql import functions as F

    keys = [(F.col("lid"), F.col("rid")), (F.col("lname"), F.col("rname"))]
    got = any_key_join(left, right, keys, how="left")
    naive = left.join(right, (left["lid"] == right["rid"]) | (left["lname"] == right["rname"]), "left")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, naive.collect()), key=str)


def test_range_join_equals_condition_join(spark):
    # Values built for the test: NULL, negatives, band edges and values past every bound.
    rows = spark.createDataFrame([(v,) for v in [None, -5.0, 0.0, 9.99, 10.0, 19.99, 20.0, 50.0, 99.0, 100.0, 499.0, 500.0, 1000.0, 5000.0]], "v double")
    bands = spark.createDataFrame([(0.0, 20.0, "low"), (10.0, 100.0, "mid"), (50.0, 1000.0, "high"), (500.0, None, "top")], "lo double, hi double, band string")
    got = range_join(rows, "v", bands, bin_width=7.0).select("v", "band")
    naive = rows.join(bands, (rows["v"] >= bands["lo"]) & (bands["hi"].isNull() | (rows["v"] < bands["hi"]))).select("v", "band")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, naive.collect()))


def test_nested_loop_join_compares_blocks(spark):
    # Made-up keys: one held by more rows than a block takes, NULLs on both sides.
    left = spark.range(6000).selectExpr("id", "CASE WHEN id < 1500 THEN 'hot' WHEN id % 7 > 0 THEN concat('k', id) END AS a")
    right = spark.range(3000).selectExpr("id AS other", "CASE WHEN id < 3 THEN 'hot' WHEN id % 5 > 0 THEN concat('k', 2 * id) END AS b")
    got = nested_loop_join(left, right, "a", "b")
    loop = _plan(got).split("CartesianProduct")
    assert len(loop) == 2 and "lefts_bucket" in loop[1].splitlines()[0]
    expect = left.join(right, left["a"] == right["b"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expect.collect()))
