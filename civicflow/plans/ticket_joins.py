"""Landed id files against the ticket table: joins, subqueries and reconciliation.

The landed files list external ticket numbers (``line_text``); tickets carry them in
``outid``. All comparisons are exact text: no trimming, case-sensitive, NULL never
matches. Joins on these keys are shuffle joins by default; adaptive execution splits a
hot key (one number recurs across many ticket versions) into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.filenames import landed_file_attributes
from civicflow.operators.joins import STRATEGY_HINTS, any_key_join, hinted_join, lookup_with_default, nested_loop_join, range_join
from civicflow.plans.purchases import typed_purchases
from civicflow.session import materialize, scratch_path
from civicflow.sources.tables import Tables

LINE_COLUMNS = ["file_name", "line_no", "line_text"]
TICKET_COLUMNS = ["id", "outid", "update_time"]


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, data_dir)
    return t.landed_ids.select(*LINE_COLUMNS), t.work_orders.select(*TICKET_COLUMNS)


def _join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    lines, tickets = _sides(spark, data_dir)
    joined = lines.join(tickets, lines["line_text"] == tickets["outid"], how)
    if how in ("left_semi", "left_anti"):
        return joined.select(*LINE_COLUMNS)
    return joined.select(*LINE_COLUMNS, *TICKET_COLUMNS)


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed line paired with every ticket row carrying its number."""
    return _join(spark, data_dir, "inner")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner pairs plus landed lines that match nothing."""
    return _join(spark, data_dir, "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner pairs plus ticket rows that no line names."""
    return _join(spark, data_dir, "right")


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner pairs plus unmatched lines and unmatched ticket rows; both keys kept.

    Lines with their tickets, then the tickets no line names: unlike a full outer join, both
    can be split on a hot number, and NULL numbers are not gathered in one task.
    """
    lines, tickets = _sides(spark, data_dir)
    named = lines.select(F.col("line_text").alias("_named"))
    unnamed = tickets.where(F.col("outid").isNotNull()).join(named, F.col("outid") == F.col("_named"), "left_anti")
    alone = unnamed.union(tickets.where(F.col("outid").isNull()))
    return _join(spark, data_dir, "left").unionByName(alone, allowMissingColumns=True)


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines naming at least one ticket row, each once."""
    return _join(spark, data_dir, "left_semi")


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines naming no ticket row."""
    return _join(spark, data_dir, "left_anti")


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every region paired with every nation. Both are fixed-size dimension tables."""
    t = Tables(spark, data_dir)
    regions = t.region.select("r_regionkey", "r_name")
    nations = t.nation.select("n_nationkey", "n_name", "n_regionkey")
    return F.broadcast(regions).crossJoin(nations)


def in_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket rows whose number is among the landed lines, as an IN subquery (a semi join)."""
    lines, tickets = _sides(spark, data_dir)
    return spark.sql(
        "SELECT id, outid, update_time FROM {tickets} WHERE outid IN (SELECT line_text FROM {lines})",
        tickets=tickets,
        lines=lines,
    )


def not_in_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket rows whose number is NOT IN the landed lines, with SQL three-valued logic.

    A NULL number is never returned, and a NULL in the list returns nothing, unlike a NOT EXISTS
    test; an empty list returns every row. Both are read off the list first, so what is left is
    an equality join of any size instead of a broadcast of the list.
    """
    lines, tickets = _sides(spark, data_dir)
    rows, nulls = lines.agg(F.count("*"), F.count_if(F.col("line_text").isNull())).first()
    wanted = tickets.select("id", "outid", "update_time")
    if not rows:
        return wanted
    listed = lines.select(F.col("line_text").alias("outid"))
    return wanted.where(F.col("outid").isNotNull() & F.lit(nulls == 0)).join(listed, "outid", "left_anti").select("id", "outid", "update_time")


def ticket_or_key_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines matched to tickets by external number OR by ticket id, unmatched lines kept."""
    t = Tables(spark, data_dir)
    lines = t.landed_ids.select(*LINE_COLUMNS)
    tickets = t.work_orders.select("id", "outid")
    keys = [
        (F.col("line_text"), F.col("outid")),
        (F.col("line_text"), F.col("id").cast("string")),
    ]
    return any_key_join(lines, tickets, keys, how="left").select(*LINE_COLUMNS, "id", "outid")


def ticket_event_count_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticket row with the number of status events logged for its number (0 on a miss).

    Events are counted per key with map-side partial aggregation, which keeps a hot key
    cheap; the count table is broadcast when its size allows.
    """
    t = Tables(spark, data_dir)
    counts = (
        t.log_records.where(F.col("topic") == "work_order_events")
        .groupBy("record_key")
        .agg(F.count(F.lit(1)).alias("events"))
        .where(F.col("record_key").isNotNull())
    )
    tickets = t.work_orders.select(*TICKET_COLUMNS)
    return lookup_with_default(tickets, counts, "outid", "record_key", "events", 0)


#: Cost bands (lower bound inclusive, upper bound exclusive, open when None).
COST_BANDS = [(0, 20, "low"), (10, 100, "mid"), (50, 1000, "high"), (500, None, "top")]


def purchase_cost_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases joined to every overlapping cost band by a range condition."""
    bands = spark.createDataFrame(COST_BANDS, "lo long, hi long, band string").select(
        F.col("lo").cast("decimal(38,2)").alias("lo"), F.col("hi").cast("decimal(38,2)").alias("hi"), "band"
    )
    rows = typed_purchases(spark, data_dir)
    return range_join(rows, "c", bands, bin_width=10.0).select("name", "orderdate", "cost", "band")


def join_with_strategy_hint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed-line to ticket join once per requested strategy, labelled by strategy."""
    lines, tickets = _sides(spark, data_dir)
    runs = []
    for strategy in STRATEGY_HINTS:
        if strategy == "replicate_nl":
            joined = nested_loop_join(tickets, lines, "outid", "line_text")
        else:
            joined = hinted_join(tickets, lines, tickets["outid"] == lines["line_text"], strategy)
        runs.append(joined.select(F.lit(strategy).alias("strategy"), *LINE_COLUMNS, *TICKET_COLUMNS))
    result = runs[0]
    for r in runs[1:]:
        result = result.unionByName(r)
    return result


def external_numbers_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct external numbers from landed lines or tickets (UNION, by position)."""
    lines, tickets = _sides(spark, data_dir)
    return lines.select(F.col("line_text").alias("ext_no")).union(tickets.select("outid")).distinct()


def reconciliation_files(lines: DataFrame) -> DataFrame:
    """One row per landed file with its year and channel (网 for 网信总量 files); NULL if skipped."""
    files = lines.select("file_name").distinct()
    year, channel = landed_file_attributes(F.col("file_name"))
    base = F.regexp_extract(F.col("file_name"), r"([^/]*)$", 1)
    channel = F.coalesce(channel, F.when(base.contains("网信总量"), F.lit("网")))
    return files.select("file_name", year.alias("year"), channel.alias("channel"))


def reconcile(lines: DataFrame, tickets: DataFrame, source: str = "省统一受理平台") -> dict[str, DataFrame]:
    """Missing lines per landed file, per-file counts, and skipped files.

    A file's tickets are rows from ``source`` whose channel is the file's channel and
    whose reporting time text starts with the file's year. A line is missing when no
    such ticket carries its number. The anti join is keyed by (channel, number) with the
    year prefix as an extra condition; NULL ticket numbers never match. The file table is
    small (one row per landed file); adaptive execution broadcasts it once its size is
    measured.
    """
    files = reconciliation_files(lines)
    usable = files.where(F.col("year").isNotNull() & F.col("channel").isNotNull())
    skipped = files.where(F.col("year").isNull() | F.col("channel").isNull()).select("file_name")
    scoped = lines.join(usable, "file_name")
    theirs = tickets.where(F.col("event_source") == source).select(
        F.col("data_source").alias("t_channel"), F.col("reporting_time").alias("t_time"), F.col("outid").alias("t_outid")
    )
    match = (
        (scoped["channel"] == theirs["t_channel"])
        & (scoped["line_text"] == theirs["t_outid"])
        & theirs["t_time"].startswith(scoped["year"])
    )
    missing = scoped.join(theirs, match, "left_anti").select(*LINE_COLUMNS)
    in_scope = theirs.join(
        usable,
        (usable["channel"] == theirs["t_channel"]) & theirs["t_time"].startswith(usable["year"]),
    )
    ticket_rows = in_scope.groupBy("file_name").agg(F.count(F.lit(1)).alias("ticket_rows"))
    line_counts = scoped.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    missing_counts = missing.groupBy("file_name").agg(F.count(F.lit(1)).alias("missing_lines"))
    summary = (
        line_counts.join(ticket_rows, "file_name", "left")
        .join(missing_counts, "file_name", "left")
        .select(
            "file_name",
            "lines",
            F.coalesce("ticket_rows", F.lit(0)).alias("ticket_rows"),
            F.coalesce("missing_lines", F.lit(0)).alias("missing_lines"),
        )
    )
    return {"missing": missing, "summary": summary, "skipped": skipped}


def ticket_id_reconciliation(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Reconcile landed id files with the tickets of their year and channel.

    Writes the per-file summary, the skipped files, and the missing lines of each file
    as headerless CSV (one folder per file); returns the missing lines.
    """
    t = Tables(spark, data_dir)
    result = reconcile(t.landed_ids, t.work_orders)
    out = out_path or scratch_path(spark, "ticket_id_reconciliation")
    result["summary"].write.mode("errorifexists").parquet(f"{out}/summary")
    result["skipped"].write.mode("errorifexists").parquet(f"{out}/skipped")
    missing = materialize(result["missing"], "missing-lines")
    exact = {"header": False, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}
    missing.repartition("file_name").write.mode("errorifexists").options(**exact).partitionBy("file_name").csv(f"{out}/missing")
    return missing


JOIN_SELECT_SQL = "SELECT l.file_name, l.line_no, l.line_text, w.id, w.outid, w.update_time"

JOIN_INNER_SQL = JOIN_SELECT_SQL + " FROM landed_ids l JOIN work_orders w ON l.line_text = w.outid"
JOIN_LEFT_SQL = JOIN_SELECT_SQL + " FROM landed_ids l LEFT JOIN work_orders w ON l.line_text = w.outid"
JOIN_RIGHT_SQL = JOIN_SELECT_SQL + " FROM landed_ids l RIGHT JOIN work_orders w ON l.line_text = w.outid"
JOIN_FULL_SQL = JOIN_SELECT_SQL + " FROM landed_ids l FULL JOIN work_orders w ON l.line_text = w.outid"

JOIN_SEMI_SQL = """
SELECT file_name, line_no, line_text FROM landed_ids l
WHERE EXISTS (SELECT 1 FROM work_orders w WHERE w.outid = l.line_text)
"""

JOIN_ANTI_SQL = """
SELECT file_name, line_no, line_text FROM landed_ids l
WHERE NOT EXISTS (SELECT 1 FROM work_orders w WHERE w.outid = l.line_text)
"""

JOIN_CROSS_SQL = "SELECT r_regionkey, r_name, n_nationkey, n_name, n_regionkey FROM region CROSS JOIN nation"

IN_SUBQUERY_SQL = "SELECT id, outid, update_time FROM work_orders WHERE outid IN (SELECT line_text FROM landed_ids)"

NOT_IN_SUBQUERY_SQL = "SELECT id, outid, update_time FROM work_orders WHERE outid NOT IN (SELECT line_text FROM landed_ids)"

TICKET_OR_KEY_MATCH_SQL = """
SELECT l.file_name, l.line_no, l.line_text, w.id, w.outid
FROM landed_ids l LEFT JOIN work_orders w ON l.line_text = w.outid OR l.line_text = CAST(w.id AS VARCHAR)
"""

TICKET_EVENT_COUNT_LOOKUP_SQL = """
SELECT w.id, w.outid, w.update_time, coalesce(c.events, 0) AS events
FROM work_orders w LEFT JOIN (
  SELECT record_key, count(*) AS events FROM log_records WHERE topic = 'work_order_events' GROUP BY record_key
) c ON w.outid = c.record_key
"""

PURCHASE_COST_BANDS_SQL = r"""
WITH p AS (
  SELECT name, orderdate, cost,
         CASE WHEN regexp_full_match(trim(cost), '-?\d+(\.\d{0,2})?')
              THEN TRY_CAST(trim(cost) AS DECIMAL(38,2)) END AS c
  FROM purchases),
b(lo, hi, band) AS (VALUES (0, 20, 'low'), (10, 100, 'mid'), (50, 1000, 'high'), (500, NULL, 'top'))
SELECT name, orderdate, cost, band FROM p JOIN b ON p.c >= b.lo AND (b.hi IS NULL OR p.c < b.hi)
"""

JOIN_WITH_STRATEGY_HINT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s}' AS strategy, l.file_name, l.line_no, l.line_text, w.id, w.outid, w.update_time "
    "FROM landed_ids l JOIN work_orders w ON l.line_text = w.outid"
    for s in STRATEGY_HINTS
)

EXTERNAL_NUMBERS_UNION_SQL = "SELECT line_text AS ext_no FROM landed_ids UNION SELECT outid FROM work_orders"

TICKET_ID_RECONCILIATION_SQL = r"""
WITH f AS (SELECT DISTINCT file_name, regexp_extract(file_name, '([^/]*)$', 1) AS base FROM landed_ids),
g AS (
  SELECT file_name, nullif(regexp_extract(base, '^(\d+)年', 1), '') AS year,
         coalesce(nullif(regexp_extract(base, '来(.)总量', 1), ''),
                  CASE WHEN contains(base, '网信总量') THEN '网' END) AS channel
  FROM f)
SELECT l.file_name, l.line_no, l.line_text
FROM landed_ids l JOIN g USING (file_name)
WHERE g.year IS NOT NULL AND g.channel IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM work_orders w
  WHERE w.event_source = '省统一受理平台' AND w.data_source = g.channel
    AND starts_with(w.reporting_time, g.year) AND w.outid = l.line_text)
"""
