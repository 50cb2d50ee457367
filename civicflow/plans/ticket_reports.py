"""Management reports over the ticket table: working days, backlog and rising words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.plans.ticket_text import tickets_per_word
from civicflow.plans.tickets import _duck_ticket_time, holiday_records, ticket_time
from civicflow.session import materialize
from civicflow.sources.tables import Tables


def handled_tickets(tickets: DataFrame, group: str) -> DataFrame:
    """``(group, id, reported, processed)``: each ticket's earliest report and latest processing time."""
    times = F.min(ticket_time("reporting_time")).alias("reported"), F.max(ticket_time("processing_time")).alias("processed")
    return tickets.groupBy(group, "id").agg(*times)


def public_holidays(payloads: DataFrame, country: str) -> DataFrame:
    """Distinct dates of a country's nationwide public holidays."""
    records = holiday_records(payloads)["records"]
    return records.where((F.col("countryCode") == country) & F.col("global") & F.array_contains("types", "Public")).select("date").distinct()


def working_calendar(spans: DataFrame, holidays: DataFrame) -> DataFrame:
    """``(date, number)`` for all dates from the first start to the last end of ``spans``.

    ``number`` counts the working days up to each date, so those between two dates are a difference.
    """
    every = F.explode(F.sequence("first", "last")).alias("date")
    days = spans.agg(F.min("start").alias("first"), F.max(F.greatest("start", "end")).alias("last")).where("first IS NOT NULL").select(every)
    free = days.join(F.broadcast(holidays.withColumn("free", F.lit(True))), "date", "left")
    works = (F.weekday("date") < 5) & F.col("free").isNull()
    return free.select("date", F.sum(works.cast("long")).over(Window.orderBy("date")).alias("number"))


def ticket_working_day_report(spark: SparkSession, data_dir: str, country: str = "CN") -> DataFrame:
    """Working days from report to processing, per month of the report and first category level."""
    tables = Tables(spark, data_dir)
    tickets = handled_tickets(tables.work_orders, "first_class").where("reported IS NOT NULL AND processed IS NOT NULL")
    spans = tickets.select("first_class", F.to_date("reported").alias("start"), F.to_date("processed").alias("end"))
    calendar = materialize(working_calendar(spans, public_holidays(tables.holiday_payloads, country)), "working-days")
    started, ended = (calendar.select(F.col("date").alias(c), F.col("number").alias(f"{c}_number")) for c in ("start", "end"))
    days = F.greatest(F.col("end_number") - F.col("start_number"), F.lit(0))
    counted = spans.join(started, "start").join(ended, "end").select("first_class", F.date_format("start", "yyyy-MM").alias("month"), days.alias("days"))
    return counted.groupBy("month", "first_class").agg(F.count(F.lit(1)).alias("tickets"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days"))


def ticket_daily_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel and day: tickets reported, tickets handled, and those open at the end of the day.

    Every ticket opens once and closes at most once, never before it opened. The events are summed
    per day first, so the running totals pass over days, not tickets.
    """
    tickets = handled_tickets(Tables(spark, data_dir).work_orders, "data_source").where("reported IS NOT NULL")
    closed = F.when(F.col("processed").isNotNull(), F.greatest("processed", "reported"))
    event = lambda time, opens: F.struct(F.to_date(time).alias("day"), F.lit(opens).alias("opens"), F.lit(1 - opens).alias("closes"))
    events = tickets.select("data_source", F.inline(F.array(event(F.col("reported"), 1), event(closed, 0)))).where("day IS NOT NULL")
    daily = events.groupBy("day", "data_source").agg(F.sum("opens").alias("reported"), F.sum("closes").alias("handled"))
    still_open = F.sum(F.col("reported") - F.col("handled")).over(Window.partitionBy("data_source").orderBy("day"))
    return daily.withColumn("open_tickets", still_open)


def ticket_rising_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per month and first category level, the words whose share of tickets rose most in a month."""
    tables = Tables(spark, data_dir)
    month = F.trunc(ticket_time("reporting_time"), "month").alias("month")
    tickets = tables.work_orders.select("id", "first_class", month, "description").where("month IS NOT NULL")
    totals = tickets.groupBy("first_class", "month").agg(F.count_distinct("id").alias("total"))
    docs = tickets_per_word(tables, tickets, ["first_class", "month"]).select("first_class", "month", "word", F.col("tickets").alias("docs"))
    same = F.col("a.first_class").eqNullSafe(F.col("b.first_class"))
    shares = docs.alias("a").join(totals.alias("b"), same & (F.col("a.month") == F.col("b.month"))).select("a.*", (F.col("docs") / F.col("total")).alias("share"))
    shares = materialize(shares, "word-shares")

    # The month before must have tickets; a word missing there had no share.
    following = F.add_months("b.month", 1) == F.col("a.month")
    continued = shares.alias("a").join(totals.alias("b"), same & following, "left_semi")
    earlier = continued.alias("a").join(shares.alias("b"), same & following & (F.col("a.word") == F.col("b.word")), "left")
    rise = F.round(F.col("a.share") - F.coalesce("b.share", F.lit(0.0)), 6).alias("rise")
    order = Window.partitionBy("month", "first_class").orderBy(F.desc("rise"), "word")
    ranked = earlier.select("a.*", rise).where("rise > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.date_format("month", "yyyy-MM").alias("month"), "first_class", "rank", "word", "docs", "share", "rise")


def _duck_handled(group: str) -> str:
    return f"""SELECT {group}, id, min({_duck_ticket_time('reporting_time')}) AS rep, max({_duck_ticket_time('processing_time')}) AS proc
FROM work_orders GROUP BY {group}, id"""


TICKET_WORKING_DAY_REPORT_SQL = f"""
WITH payloads AS (
  SELECT arg_max(payload, fetched_at) AS payload FROM holiday_payloads GROUP BY country_code, fetch_year),
items AS (
  SELECT unnest(from_json(payload, '[{{"date":"DATE","countryCode":"VARCHAR","global":"BOOLEAN","types":["VARCHAR"]}}]')) AS e
  FROM payloads WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' ELSE false END),
holidays AS (SELECT DISTINCT e.date AS d FROM items WHERE e.countryCode = 'CN' AND e.global AND list_contains(e.types, 'Public')),
spans AS (
  SELECT first_class, rep::DATE AS s, proc::DATE AS e FROM ({_duck_handled('first_class')}) WHERE rep IS NOT NULL AND proc IS NOT NULL),
counted AS (
  SELECT first_class, s, (
    SELECT count(*) FROM generate_series(spans.s + 1, spans.e, INTERVAL 1 DAY) g(d)
    WHERE isodow(d) < 6 AND d::DATE NOT IN (SELECT d FROM holidays)) AS n
  FROM spans)
SELECT strftime(s, '%Y-%m') AS month, first_class, count(*) AS tickets, avg(n) AS avg_days, max(n) AS max_days
FROM counted GROUP BY ALL
"""

TICKET_DAILY_BACKLOG_SQL = f"""
WITH t AS (SELECT data_source, rep::DATE AS r, greatest(proc, CASE WHEN proc IS NOT NULL THEN rep END)::DATE AS h
           FROM ({_duck_handled('data_source')}) WHERE rep IS NOT NULL),
days AS (SELECT data_source, r AS day FROM t UNION SELECT data_source, h FROM t WHERE h IS NOT NULL)
SELECT day, data_source, count_if(r = day) AS reported, count_if(coalesce(h = day, false)) AS handled,
       count_if(r <= day) - count_if(coalesce(h <= day, false)) AS open_tickets
FROM days JOIN t USING (data_source) GROUP BY ALL
UNION ALL
SELECT day, NULL, count_if(r = day), count_if(coalesce(h = day, false)), count_if(r <= day) - count_if(coalesce(h <= day, false))
FROM days JOIN t ON days.data_source IS NULL AND t.data_source IS NULL GROUP BY day
"""
