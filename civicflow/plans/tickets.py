"""Ticket-table jobs: typed times with quarantine, loads, sampling, summaries and exports."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.functions import dates
from civicflow.sources import catalog
from civicflow.session import scratch_path
from civicflow.sources.tables import Tables

TIME_COLUMNS = ["reporting_time", "processing_time", "create_time", "update_time"]
TICKET_TIME_FORMS = [dates.SECONDS, dates.MILLIS, dates.DAY, dates.SLASHED]


def ticket_time(col: str) -> Column:
    """A ticket time text as a UTC timestamp; NULL when it fits no accepted form."""
    text = F.col(col)
    return F.coalesce(*[dates.parse_form(text, f) for f in TICKET_TIME_FORMS], dates.epoch_millis(text))


def conformed_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with the four typed times and ``parse_ok`` (false if a non-blank time fails)."""
    typed = {c: ticket_time(c) for c in TIME_COLUMNS}
    failures = [~dates.is_blank(F.col(c)) & typed[c].isNull() for c in TIME_COLUMNS]
    ok = ~F.greatest(*failures)
    return tickets.select(
        "*",
        *[typed[c].alias(c.replace("_time", "_ts")) for c in TIME_COLUMNS],
        ok.alias("parse_ok"),
    )


def ticket_conform_types(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed time columns for every ticket row; rows with unreadable times are quarantined.

    Quarantined rows are written unchanged (raw text values) to their own table folder.
    """
    tickets = Tables(spark, data_dir).work_orders
    conformed = conformed_tickets(tickets)
    bad = conformed.where(~F.col("parse_ok")).select(*tickets.columns)
    bad.write.mode("errorifexists").parquet(quarantine_path or scratch_path(spark, "ticket_quarantine"))
    return conformed.select("id", "outid", "reporting_ts", "processing_ts", "create_ts", "update_ts", "parse_ok")


def ticket_handling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed whole seconds, minutes, hours and 24-hour days from report to processing."""
    t = Tables(spark, data_dir).work_orders
    rep, proc = ticket_time("reporting_time"), ticket_time("processing_time")
    micros = F.unix_micros(proc) - F.unix_micros(rep)
    seconds = dates.exact_div(micros, 1_000_000)
    return t.select(
        "id",
        rep.alias("reporting_ts"),
        proc.alias("processing_ts"),
        seconds.alias("diff_seconds"),
        dates.exact_div(seconds, 60).alias("diff_minutes"),
        dates.exact_div(seconds, 3600).alias("diff_hours"),
        dates.exact_div(seconds, 86400).alias("diff_days"),
    )


def ticket_json_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """outid, event_status and reporting_time packed as one JSON object; NULL fields left out."""
    t = Tables(spark, data_dir).work_orders
    packed = F.to_json(F.struct("outid", "event_status", "reporting_time"))
    return t.select("id", F.nullif(packed, F.lit("{}")).alias("packed"))


def ticket_counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tickets and rows per (first, second) category level."""
    t = Tables(spark, data_dir).work_orders
    return t.groupBy("first_class", "second_class").agg(
        F.count_distinct("id").alias("tickets"), F.count(F.lit(1)).alias("row_cnt")
    )


def id_hash_unit(col: str = "id") -> Column:
    """First 32 bits of the MD5 of the id's decimal text, as a fraction of 2^32."""
    head = F.substring(F.md5(F.col(col).cast("string")), 1, 8)
    return F.conv(head, 16, 10).cast("long") / F.lit(4294967296.0)


def sample_bernoulli(spark: SparkSession, data_dir: str, fraction: float = 0.4) -> DataFrame:
    """Repeatable sample: all rows of an id are kept together when its hash is below ``fraction``."""
    t = Tables(spark, data_dir).work_orders
    return t.where(id_hash_unit() < fraction).select("id", "outid", "update_time")


def poisson_count(hashed: Column, mean: float) -> Column:
    """A Poisson draw from a 64-bit hash: the steps of the distribution function below a uniform number."""
    chance, below, steps = math.exp(-mean), 0.0, []
    while chance > 1e-17 or len(steps) < mean:
        below += chance
        steps.append(F.lit(below))
        chance *= mean / len(steps)
    uniform = hashed.bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))
    return F.size(F.filter(F.array(*steps), lambda step: step <= uniform))


def sample_with_replacement(
    spark: SparkSession, data_dir: str, copies: float = 2.0, seed: int = 42
) -> DataFrame:
    """Each row repeated by an independent Poisson draw with mean ``copies``.

    The draw is a hash of the seed and the row's place in its file, so it doesn't depend on how
    Spark splits the table.
    """
    t = Tables(spark, data_dir).work_orders
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return t.select("id", "outid", "update_time", F.explode(F.array_repeat(F.lit(1), poisson_count(place, copies)))).drop("col")


def top_k_latest_tickets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most recently updated ticket rows under a total order (a top-k, not a sort)."""
    t = Tables(spark, data_dir).work_orders
    order = [
        F.col("update_time").desc(),
        F.col("id").asc(),
        F.col("event_status").asc_nulls_first(),
        F.col("outid").asc_nulls_first(),
    ]
    top = t.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "update_time", "event_status")


def partition_values(run_date: dt.date) -> tuple[str, str, str]:
    """Day, month and year partition values of a run: yesterday, the previous month, day's year."""
    day = run_date - dt.timedelta(days=1)
    first_of_month = run_date.replace(day=1)
    prev_month = first_of_month - dt.timedelta(days=1)
    partition_day = day.strftime("%Y%m%d")
    return partition_day, prev_month.strftime("%Y%m"), partition_day[:4]


TICKET_COLUMNS = (
    "id bigint, event_type string, first_class string, second_class string, third_class string, "
    "description string, outid string, event_source string, data_source string, reporting_time string, "
    "processing_time string, event_status string, create_time string, update_time string"
)
PARTITION_COLUMNS = "partition_day string, partition_month string, partition_year string"


def load_ticket_day(tickets: DataFrame, table: str, run_date: dt.date) -> None:
    """Load the tickets reported on the day before ``run_date`` into its partitions.

    Only the partitions written are replaced (dynamic overwrite), so rerunning a day is
    idempotent and other days survive.
    """
    day, month, year = partition_values(run_date)
    reported = F.to_date(ticket_time("reporting_time"))
    rows = tickets.where(reported == F.lit(dt.datetime.strptime(day, "%Y%m%d").date())).select(
        *tickets.columns, F.lit(day).alias("partition_day"), F.lit(month).alias("partition_month"), F.lit(year).alias("partition_year")
    )
    catalog.overwrite_partitions(rows, table)


def daily_ticket_partition_load(
    spark: SparkSession, data_dir: str, run_date: dt.date = dt.date(2023, 6, 16)
) -> DataFrame:
    """Run the daily load twice for ``run_date``; return that day's partition of the table."""
    tickets = Tables(spark, data_dir).work_orders
    table = catalog.create_table(
        spark, "tickets_daily", f"{TICKET_COLUMNS}, {PARTITION_COLUMNS}",
        partitioned_by="partition_day, partition_month, partition_year",
    )
    load_ticket_day(tickets, table, run_date)
    load_ticket_day(tickets, table, run_date)
    day, _, _ = partition_values(run_date)
    return spark.table(table).where(F.col("partition_day") == day)


def reload_orc_table(spark: SparkSession, rows: DataFrame, table: str, location: str) -> None:
    """Drop the table if it exists, recreate it stored as ORC, and overwrite its content."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} (name string, orderdate string, cost string) USING orc LOCATION '{location}'")
    rows.select("name", "orderdate", "cost").write.insertInto(table, overwrite=True)


def purchases_orc_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw purchase rows into an ORC table twice; the table holds one copy."""
    rows = Tables(spark, data_dir).purchases
    table = catalog.unique_name("purchases_orc")
    location = scratch_path(spark, table)
    reload_orc_table(spark, rows, table, location)
    reload_orc_table(spark, rows, table, location)
    return spark.table(table)


HOLIDAY_SCHEMA = (
    "array<struct<date:string,localName:string,name:string,countryCode:string,fixed:boolean,"
    "global:boolean,counties:array<string>,launchYear:int,types:array<string>>>"
)


def holiday_records(payloads: DataFrame) -> dict[str, DataFrame]:
    """Flatten the latest payload per (country, year) into typed holiday records.

    Returns the records and the skipped payloads (NULL, or not a JSON array).
    """
    latest = payloads.groupBy("country_code", "fetch_year").agg(
        F.max_by("payload", "fetched_at").alias("payload"), F.max("fetched_at").alias("fetched_at")
    )
    kind = F.schema_of_variant(F.try_parse_json("payload"))
    is_array = F.col("payload").isNotNull() & F.coalesce(kind.startswith("ARRAY"), F.lit(False))
    skipped = latest.where(~is_array)
    items = latest.where(is_array).select("fetch_year", F.inline(F.from_json("payload", HOLIDAY_SCHEMA)))
    records = items.select(
        "countryCode",
        F.to_date("date").alias("date"),
        "localName",
        "name",
        "fixed",
        "global",
        "counties",
        "launchYear",
        "types",
        "fetch_year",
    )
    return {"records": records, "skipped": skipped}


def holiday_calendar_ingest(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Typed holiday records from the landed yearly payloads, written as JSON Lines."""
    result = holiday_records(Tables(spark, data_dir).holiday_payloads)
    out = out_path or scratch_path(spark, "holidays")
    result["records"].write.mode("errorifexists").json(f"{out}/records")
    result["skipped"].write.mode("errorifexists").parquet(f"{out}/skipped")
    return result["records"]


def _duck_ticket_time(col: str) -> str:
    return rf"""CASE
  WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}}\.\d{{3}}') THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S.%g')
  WHEN regexp_full_match({col}, '\d{{4}}-\d{{2}}-\d{{2}}') THEN try_strptime({col}, '%Y-%m-%d')
  WHEN regexp_full_match({col}, '\d{{4}}/\d{{1,2}}/\d{{1,2}} \d{{1,2}}:\d{{2}}') THEN try_strptime({col}, '%Y/%m/%d %H:%M')
  WHEN regexp_full_match({col}, '\d{{1,15}}') THEN epoch_ms(CAST({col} AS BIGINT))
END"""


def _duck_blank(col: str) -> str:
    return rf"({col} IS NULL OR regexp_full_match({col}, '\s*'))"


TICKET_CONFORM_TYPES_SQL = (
    "SELECT id, outid, "
    + ", ".join(f"{_duck_ticket_time(c)} AS {c.replace('_time', '_ts')}" for c in TIME_COLUMNS)
    + ", NOT ("
    + " OR ".join(f"(NOT {_duck_blank(c)} AND ({_duck_ticket_time(c)}) IS NULL)" for c in TIME_COLUMNS)
    + ") AS parse_ok FROM work_orders"
)

TICKET_HANDLING_TIME_SQL = f"""
SELECT id, rep AS reporting_ts, proc AS processing_ts,
       trunc((epoch_us(proc) - epoch_us(rep)) / 1000000)::BIGINT AS diff_seconds,
       trunc((epoch_us(proc) - epoch_us(rep)) / 60000000)::BIGINT AS diff_minutes,
       trunc((epoch_us(proc) - epoch_us(rep)) / 3600000000)::BIGINT AS diff_hours,
       trunc((epoch_us(proc) - epoch_us(rep)) / 86400000000)::BIGINT AS diff_days
FROM (SELECT id, {_duck_ticket_time('reporting_time')} AS rep, {_duck_ticket_time('processing_time')} AS proc
      FROM work_orders)
"""

TICKET_COUNTS_BY_CATEGORY_SQL = """
SELECT first_class, second_class, count(DISTINCT id) AS tickets, count(*) AS row_cnt
FROM work_orders GROUP BY first_class, second_class
"""

SAMPLE_BERNOULLI_SQL = """
SELECT id, outid, update_time FROM work_orders
WHERE ('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.4
"""

TOP_K_LATEST_TICKETS_SQL = """
SELECT rank, id, update_time, event_status FROM (
  SELECT row_number() OVER (ORDER BY update_time DESC, id ASC, event_status ASC NULLS FIRST,
                                     outid ASC NULLS FIRST) AS rank, *
  FROM work_orders) WHERE rank <= 10
"""

DAILY_TICKET_PARTITION_LOAD_SQL = f"""
SELECT *, '20230615' AS partition_day, '202305' AS partition_month, '2023' AS partition_year
FROM work_orders WHERE CAST({_duck_ticket_time('reporting_time')} AS DATE) = DATE '2023-06-15'
"""

PURCHASES_ORC_RELOAD_SQL = "SELECT name, orderdate, cost FROM purchases"

HOLIDAY_CALENDAR_INGEST_SQL = """
WITH latest AS (
  SELECT country_code, fetch_year, arg_max(payload, fetched_at) AS payload
  FROM holiday_payloads GROUP BY country_code, fetch_year),
ok AS (
  SELECT * FROM latest
  WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END),
el AS (
  SELECT fetch_year, unnest(from_json(payload, '[{"date":"VARCHAR","localName":"VARCHAR","name":"VARCHAR",
    "countryCode":"VARCHAR","fixed":"BOOLEAN","global":"BOOLEAN","counties":["VARCHAR"],
    "launchYear":"INTEGER","types":["VARCHAR"]}]')) AS e FROM ok)
SELECT e.countryCode AS countryCode, CAST(e.date AS DATE) AS date, e.localName AS localName, e.name AS name,
       e.fixed AS fixed, e.global AS global, e.counties AS counties, e.launchYear AS launchYear,
       e.types AS types, fetch_year
FROM el
"""
