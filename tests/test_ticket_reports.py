"""Ticket reports and histories against SQL statements and plain Python, on clean and odd tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicflow.plans import ticket_history as th
from civicflow.plans import ticket_reports as tr
from tests.oracle import assert_same
from tests.rules_text import coarse

CASES = [
    (tr.ticket_working_day_report, tr.TICKET_WORKING_DAY_REPORT_SQL),
    (tr.ticket_daily_backlog, tr.TICKET_DAILY_BACKLOG_SQL),
    (th.ticket_version_history, th.TICKET_VERSION_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)


def test_working_calendar(spark):
    """A week with a holiday, across a weekend and a year without holidays."""
    spans = spark.createDataFrame([(dt.date(2024, 12, 30), dt.date(2025, 1, 8)), (dt.date(2025, 1, 3), dt.date(2024, 12, 31))], "start date, end date")
    holidays = spark.createDataFrame([(dt.date(2025, 1, 1),)], "date date")
    numbers = {r["date"].isoformat(): r["number"] for r in tr.working_calendar(spans, holidays).collect()}
    assert list(numbers.values()) == [1, 2, 2, 3, 4, 4, 4, 5, 6, 7] and min(numbers) == "2024-12-30"
    assert tr.working_calendar(spans.limit(0), holidays).collect() == []


def rising(rows, words, stops, k):
    """Made by counting sets of ids per month, class and word."""
    totals, docs = {}, {}
    for row in rows:
        if row["month"] is None:
            continue
        totals.setdefault((row["first_class"], row["month"]), set()).add(row["id"])
        for word in set(coarse(row["description"] or "", words)) - stops:
            docs.setdefault((row["first_class"], row["month"], word), set()).add(row["id"])
    found = {}
    for (kind, month, word), ids in docs.items():
        before = (month.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        if (kind, before) in totals:
            share = len(ids) / len(totals[kind, month])
            rise = round(share - len(docs.get((kind, before, word), ())) / len(totals[kind, before]), 6)
            if rise > 0:
                found.setdefault((month.strftime("%Y-%m"), kind), []).append((-rise, word, len(ids), round(share, 6)))
    return {(*key, rank + 1, w, n, share, -r) for key, rows in found.items() for rank, (r, w, n, share) in enumerate(sorted(rows)[:k])}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_rising_words(spark, request, folder):
    path = request.getfixturevalue(folder)
    read = lambda name: spark.read.parquet(f"{path}/{name}.parquet")
    tickets = read("work_orders").select("id", "first_class", "description", F.to_date(F.date_trunc("month", tr.ticket_time("reporting_time"))).alias("month")).collect()
    words = {r["word"].strip(" ").lower() for r in read("term_dictionary").collect()} - {""}
    stops = {r["word"].strip(" ").lower() for r in read("stop_words").collect()}
    got = {(*r[:5], round(r["share"], 6), r["rise"]) for r in tr.ticket_rising_words(spark, path).collect()}
    assert got == rising(tickets, words, stops, 10) and got


def test_rising_words_cuts_each_month_where_it_lies(spark, data_dir, monkeypatch):
    """Tickets of a month and category are brought together before their words are counted."""
    plans, keep = {}, tr.materialize
    monkeypatch.setattr(tr, "materialize", lambda df, name: plans.update({name: df._jdf.queryExecution().executedPlan().toString()}) or keep(df, name))
    tr.ticket_rising_words(spark, data_dir)
    assert "rangepartitioning(first_class" in plans["word-shares"] and "hashpartitioning(text_md5" not in plans["word-shares"]


def test_history_grows_by_later_loads(spark, odd_dir, scratch):
    """Loads in two parts, the later versions first, end in the same table as one load."""
    tickets = spark.read.parquet(f"{odd_dir}/work_orders.parquet")
    broken = tickets.limit(3).withColumn("update_time", F.lit("soon"))  # made up
    table = th.create_history(spark)
    newer = F.col("update_time") >= "2023-09"
    assert th.load_history(tickets.where(newer).union(broken), table, f"{scratch}/first") > 0
    assert th.load_history(tickets.where(~newer), table, f"{scratch}/second") > 0
    assert th.load_history(tickets, table, f"{scratch}/third") == 0
    history = spark.table(table).drop("valid_month")
    assert_same(history, odd_dir, th.TICKET_VERSION_HISTORY_SQL)
    assert spark.read.parquet(f"{scratch}/first").exceptAll(broken).count() == 0
    assert spark.read.parquet(f"{scratch}/first").count() == 3

    moment = dt.datetime(2023, 6, 1, tzinfo=dt.timezone.utc)
    past = th.state_at(history, moment)
    latest = tickets.withColumn("at", th.ticket_time("update_time")).where(F.col("at") <= F.lit(moment))
    last = latest.groupBy("id").agg(F.max("at").alias("at"))
    expected = latest.join(last, ["id", "at"]).select(*tickets.columns).distinct()
    assert past.select(*tickets.columns).exceptAll(expected).count() == expected.exceptAll(past.select(*tickets.columns)).count() == 0
