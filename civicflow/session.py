"""Session-level helpers shared by every job.

Jobs never pick a machine-local folder on their own: scratch output goes under the
cluster's shared ``spark.checkpoint.dir``. Only a local-mode session without that
setting (a developer laptop or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Largest number of rows a lookup side may hold before it is joined by shuffle instead of
#: being copied to every task. A setting of the same name in the session overrides it.
BROADCAST_ROWS_SETTING = "civicflow.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

#: Folders written by :func:`materialize` in this process and not yet released.
_materialized: list[str] = []


def use_utc(spark: SparkSession) -> None:
    """All jobs read and write wall-clock times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder named by ``spark.checkpoint.dir``; set one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one job output."""
    return f"{checkpoint_root(spark)}/civicflow/{name}-{uuid.uuid4().hex[:12]}"


def broadcast_limit(spark: SparkSession) -> int:
    value = spark.conf.get(BROADCAST_ROWS_SETTING, None)
    return int(value) if value else DEFAULT_BROADCAST_ROWS


def small_side(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within the configured bound.

    The count is one cheap job over a lookup table. Beyond the bound the frame is
    returned unchanged, so the join falls back to a shuffle join (with adaptive
    skew handling) instead of copying an unbounded table to every task.
    """
    spark = spark or df.sparkSession
    if df.count() <= broadcast_limit(spark):
        return F.broadcast(df)
    return df


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared scratch folder and read it back.

    Used where one intermediate feeds several branches of a job: the branches read the
    written table instead of recomputing it, and the lineage is cut there, so a lost
    executor only costs the work after this point.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    _materialized.append(path)
    return spark.read.schema(df.schema).parquet(path)


def release_scratch(spark: SparkSession) -> int:
    """Delete the intermediates this process wrote with :func:`materialize`; returns how many.

    Call it once the results that read them are written or collected.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    released = 0
    while _materialized:
        path = jvm.org.apache.hadoop.fs.Path(_materialized.pop())
        released += bool(path.getFileSystem(conf).delete(path, True))
    return released
