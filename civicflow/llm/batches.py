"""Size of the batches in which whole texts go to Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Spark's own 10,000 rows suit numbers; so many whole texts take hundreds of megabytes per task.
TEXT_ROWS = 1000


def use_text_batches(spark: SparkSession) -> None:
    """Hand texts over ``TEXT_ROWS`` at a time, unless the session names a number of its own."""
    if spark.conf.get(ROWS_SETTING, None) is None:
        spark.conf.set(ROWS_SETTING, str(TEXT_ROWS))
