"""Physical-plan properties that matter at scale: shuffles, pushdown, pruning, no Python."""

from __future__ import annotations

from civicflow.plans import ticket_joins


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_reads_only_needed_columns(spark, data_dir):
    plan = _plan(ticket_joins.join_inner(spark, data_dir))
    assert "description" not in plan and "event_type" not in plan


def test_month_totals_broadcast_the_small_aggregate(spark, data_dir):
    from civicflow.plans import purchases

    plan = _plan(purchases.purchase_month_totals(spark, data_dir))
    assert "BroadcastHashJoin" in plan and "Window" not in plan


def test_relevance_is_scored_from_the_scan(spark, data_dir):
    from civicflow.plans import ticket_search

    for search in (ticket_search.search_bm25, ticket_search.search_boosted):
        plan = _plan(search(spark, data_dir))
        assert plan.count("Exchange hashpartitioning") == 1 and "Exchange hashpartitioning(id" in plan
    assert "Exchange" not in _plan(ticket_search.search_term(spark, data_dir))


def test_full_join_has_no_full_outer_plan(spark, data_dir):
    assert "FullOuter" not in _plan(ticket_joins.join_full(spark, data_dir))
