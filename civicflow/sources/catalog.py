"""Catalog tables: create, append, overwrite, partitioned loads and partition recovery.

Tables are data-source tables (``USING parquet`` / ``orc`` / ``csv``). Jobs that create
their own table give it a unique name and place it under the shared scratch folder, so
reruns never collide and nothing lands on a machine-local disk.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from civicflow.session import scratch_path


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def create_table(
    spark: SparkSession,
    prefix: str,
    columns: str,
    fmt: str = "parquet",
    partitioned_by: str | None = None,
    location: str | None = None,
) -> str:
    """Create an empty table with the given column list; return its new unique name."""
    name = unique_name(prefix)
    location = location or scratch_path(spark, name)
    parts = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt}{parts} LOCATION '{location}'")
    return name


def append(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, matched by column position."""
    df.write.insertInto(table, overwrite=False)


def overwrite(df: DataFrame, table: str) -> None:
    """Replace a table's rows (only the partitions written, under dynamic overwrite)."""
    df.write.insertInto(table, overwrite=True)


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace only the partitions of a table that ``df`` has rows for.

    Inserts into catalog tables heed the session's overwrite mode, not a writer's option, so the
    mode is set for the time of the write.
    """
    conf, mode = df.sparkSession.conf, "spark.sql.sources.partitionOverwriteMode"
    before = conf.get(mode)
    conf.set(mode, "dynamic")
    try:
        df.write.insertInto(table, overwrite=True)
    finally:
        conf.set(mode, before)
