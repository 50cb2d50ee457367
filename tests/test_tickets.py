"""Ticket-table jobs against DuckDB statements, plus property checks for sampling and JSON."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from civicflow.plans import tickets as t
from tests.oracle import assert_same

CASES = [
    (t.ticket_conform_types, t.TICKET_CONFORM_TYPES_SQL),
    (t.ticket_handling_time, t.TICKET_HANDLING_TIME_SQL),
    (t.ticket_counts_by_category, t.TICKET_COUNTS_BY_CATEGORY_SQL),
    (t.sample_bernoulli, t.SAMPLE_BERNOULLI_SQL),
    (t.top_k_latest_tickets, t.TOP_K_LATEST_TICKETS_SQL),
    (t.daily_ticket_partition_load, t.DAILY_TICKET_PARTITION_LOAD_SQL),
    (t.purchases_orc_reload, t.PURCHASES_ORC_RELOAD_SQL),
    (t.holiday_calendar_ingest, t.HOLIDAY_CALENDAR_INGEST_SQL),
]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same(query(spark, path), path, sql)


def test_json_pack_leaves_out_nulls(spark, odd_dir):
    def canon(text):
        return None if text is None else json.dumps(json.loads(text), sort_keys=True)

    got = sorted((r["id"], canon(r["packed"])) for r in t.ticket_json_pack(spark, odd_dir).collect())
    expect = []
    for row in spark.read.parquet(f"{odd_dir}/work_orders.parquet").collect():
        fields = {k: row[k] for k in ("outid", "event_status", "reporting_time") if row[k] is not None}
        expect.append((row["id"], json.dumps(fields, sort_keys=True) if fields else None))
    assert got == sorted(expect, key=lambda x: (x[0], x[1] or ""))
    order = [list(json.loads(r["packed"])) for r in t.ticket_json_pack(spark, odd_dir).collect() if r["packed"]]
    names = ["outid", "event_status", "reporting_time"]
    assert all(keys == [k for k in names if k in keys] for keys in order)


def test_poisson_sample_is_seeded_and_near_expectation(spark):
    sf = f"{__import__('os').environ['TEST_DATA_DIR']}/sf0.1"
    first = t.sample_with_replacement(spark, sf)
    n = spark.read.parquet(f"{sf}/work_orders.parquet").count()
    rows = first.count()
    assert abs(rows - 2 * n) <= 0.02 * 2 * n
    assert first.exceptAll(t.sample_with_replacement(spark, sf)).count() == 0
    kept_ids = first.select("id").distinct().count()
    ids = spark.read.parquet(f"{sf}/work_orders.parquet").select("id").distinct().count()
    assert abs((1 - kept_ids / ids) - math.exp(-2)) < 0.03


def test_daily_load_keeps_other_days(spark, data_dir):
    import datetime as dt

    from civicflow.sources import catalog

    tickets = spark.read.parquet(f"{data_dir}/work_orders.parquet")
    table = catalog.create_table(
        spark, "daily_check", f"{t.TICKET_COLUMNS}, {t.PARTITION_COLUMNS}",
        partitioned_by="partition_day, partition_month, partition_year",
    )
    reported = tickets.select(F.to_date(t.ticket_time("reporting_time")).alias("day")).groupBy("day").count().where("day IS NOT NULL")
    (first, rows), (second, more) = (tuple(r) for r in reported.orderBy("day").limit(2).collect())
    for day in (first, second, second):
        t.load_ticket_day(tickets, table, day + dt.timedelta(days=1))
    found = {r["partition_day"]: r["count"] for r in spark.table(table).groupBy("partition_day").count().collect()}
    assert found == {first.strftime("%Y%m%d"): rows, second.strftime("%Y%m%d"): more}
    assert t.partition_values(dt.date(2023, 6, 16)) == ("20230615", "202305", "2023")
    assert t.partition_values(dt.date(2024, 1, 1)) == ("20231231", "202312", "2023")
