"""Tables over JDBC: parallel sliced reads, append or overwrite writes, and guarded copies.

Connection settings never live in code: the URL, user and password are read from the
session configuration (``civicflow.jdbc.<name>.url``, ``.user``, ``.password``,
``.driver``), which deployments fill from their secret store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connection(spark: SparkSession, name: str) -> tuple[str, dict[str, str]]:
    """URL and properties of a configured connection."""
    prefix = f"civicflow.jdbc.{name}."
    url = spark.conf.get(prefix + "url", None)
    if not url:
        raise ValueError(f"no JDBC connection configured under {prefix}url")
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(prefix + key, None)
        if value:
            props[key] = value
    return url, props


def read_sliced(
    spark: SparkSession, name: str, table: str, column: str, slices: int, lower: int | None = None, upper: int | None = None
) -> DataFrame:
    """Read ``table`` in ``slices`` parallel range queries on a numeric ``column``.

    Bounds default to the column's minimum and maximum (one small aggregate query). Rows
    outside the bounds fall into the first or last slice and NULLs into the first, so every
    row is read exactly once; the schema comes from the database.
    """
    url, props = connection(spark, name)
    if lower is None or upper is None:
        bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=props)
        row = bounds.first()
        lower, upper = int(row["LO"] if "LO" in row else row["lo"] or 0), int(row["HI"] if "HI" in row else row["hi"] or 0)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=max(upper, lower + 1), numPartitions=slices, properties=props
    )


def write(df: DataFrame, spark: SparkSession, name: str, table: str, mode: str = "append") -> None:
    """Write ``df`` to ``table``: append by default, ``overwrite`` to replace."""
    url, props = connection(spark, name)
    df.write.jdbc(url, table, mode=mode, properties=props)


def copy_first(df: DataFrame, spark: SparkSession, name: str, table: str, order: str, n: int) -> None:
    """Copy the first ``n`` rows by ``order`` into a new table; fail if the table exists."""
    url, props = connection(spark, name)
    df.orderBy(F.col(order)).limit(n).write.jdbc(url, table, mode="errorifexists", properties=props)
