"""The ticket history: every version of every ticket with the period in which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicflow.plans.tickets import TICKET_COLUMNS, _duck_ticket_time, ticket_time
from civicflow.session import materialize, scratch_path
from civicflow.sources import catalog
from civicflow.sources.tables import Tables

PERIOD_COLUMNS = "valid_from timestamp, valid_to timestamp, is_current boolean"


def _version_key(columns: list[str]) -> Column:
    """Equal for rows that are equal in all columns, nulls included."""
    return F.md5(F.to_json(F.struct(*columns)))


def with_periods(versions: DataFrame) -> DataFrame:
    """Add ``valid_to``, the next later ``valid_from`` of the ticket, and ``is_current``.

    Versions of one moment share a period.
    """
    moments = versions.select("id", "valid_from").distinct()
    periods = moments.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("id").orderBy("valid_from")))
    return versions.join(periods, ["id", "valid_from"]).withColumn("is_current", F.col("valid_to").isNull())


def create_history(spark: SparkSession) -> str:
    """A new, empty history table, partitioned by the month in which versions became valid."""
    return catalog.create_table(spark, "ticket_history", f"{TICKET_COLUMNS}, {PERIOD_COLUMNS}, valid_month date", partitioned_by="valid_month")


def load_history(tickets: DataFrame, table: str, quarantine_path: str) -> int:
    """Add the versions that a history table doesn't hold yet; returns how many months were rewritten.

    A new version also ends the period of the one before it. Only months in which versions are
    added or ended are replaced, so loading the same rows again writes nothing. Rows without a
    readable update time go to ``quarantine_path``, unchanged.
    """
    spark, columns = tickets.sparkSession, tickets.columns
    timed = tickets.withColumn("valid_from", ticket_time("update_time"))
    timed.where("valid_from IS NULL").select(*columns).write.mode("errorifexists").parquet(quarantine_path)

    stored = spark.table(table).withColumn("key", _version_key(columns))
    incoming = timed.where("valid_from IS NOT NULL").distinct().withColumn("key", _version_key(columns))
    added = materialize(incoming.join(stored, "key", "left_anti").drop("key"), "new-versions")
    known = stored.join(added, "id", "left_semi")
    versions = known.select(*columns, "valid_from", F.col("valid_to").alias("valid_before"), F.lit(True).alias("stored"))
    versions = versions.unionByName(added.withColumns({"valid_before": F.lit(None).cast("timestamp"), "stored": F.lit(False)}))
    changed = materialize(with_periods(versions).withColumn("valid_month", F.to_date(F.date_trunc("month", "valid_from"))), "changed-tickets")
    moved = ~F.col("stored") | ~F.col("valid_to").eqNullSafe(F.col("valid_before"))
    months = [r["valid_month"] for r in changed.where(moved).select("valid_month").distinct().collect()]
    if months:
        in_months = F.col("valid_month").isin(months)
        names = spark.table(table).columns
        others = spark.table(table).where(in_months).join(added, "id", "left_anti").select(*names)
        # The table can't be read while it is replaced.
        whole = materialize(others.unionByName(changed.where(in_months).select(*names)), "history-months")
        catalog.overwrite_partitions(whole.repartition("valid_month", F.pmod(F.xxhash64("id"), F.lit(8))), table)
    return len(months)


def state_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The versions that were valid at a moment."""
    at = F.lit(moment).cast("timestamp")
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def ticket_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tickets into a new history table, twice; the second load changes nothing."""
    tickets = Tables(spark, data_dir).work_orders
    table = create_history(spark)
    for _ in range(2):
        load_history(tickets, table, scratch_path(spark, "history_quarantine"))
    return spark.table(table).drop("valid_month")


TICKET_VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT *, {_duck_ticket_time('update_time')} AS valid_from FROM work_orders),
p AS (SELECT id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to
      FROM (SELECT DISTINCT id, valid_from FROM v WHERE valid_from IS NOT NULL))
SELECT v.*, p.valid_to, p.valid_to IS NULL AS is_current FROM v JOIN p USING (id, valid_from)
"""
