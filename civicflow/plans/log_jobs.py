"""Stream jobs over the message log, each run to completion from a checkpoint.

The log table is read as a stream of its Parquet files. Each job writes to a new folder
under the shared scratch folder and returns what its sink holds afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.session import scratch_path
from civicflow.sources.tables import Tables
from civicflow.streaming import log_streams as ls

ADDRESS = ["topic", "partition_no", "record_offset"]


def log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return ls.file_stream(spark, tables.data_dir, ls.LOG_SCHEMA, "log_records.parquet")


def _collect(spark: SparkSession, stream: DataFrame, name: str, partition_by: list[str] | None = None, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, name)
    ls.write_files(stream, f"{root}/sink", f"{root}/checkpoint", partition_by)
    return spark.read.parquet(f"{root}/sink")


def log_subscribe_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the ticket status topic and decode each message into typed fields."""
    records = log_stream(spark, data_dir).where(F.col("topic") == "work_order_events")
    decoded = ls.decode_status(records).drop("record_time", "record_value")
    return _collect(spark, decoded, "status_decoded")


def log_assign_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume only partitions 0 and 3 of the ticket status topic."""
    assignment = [("work_order_events", 0), ("work_order_events", 3)]
    picked = ls.assigned_partitions(log_stream(spark, data_dir), assignment)
    return _collect(spark, picked.select(*ADDRESS, "record_key", "record_value"), "assigned")


def log_replay_from_offset(spark: SparkSession, data_dir: str, topic: str = "first", start: int = 1700) -> DataFrame:
    """Replay every partition of ``topic`` from offset ``start``."""
    replay = ls.from_offset(log_stream(spark, data_dir), topic, start)
    return _collect(spark, replay.select(*ADDRESS, "record_value"), "replay_offset")


REPLAY_AS_OF = dt.datetime(2024, 7, 1, 0, 0, 0)


def log_replay_from_time(
    spark: SparkSession, data_dir: str, topic: str = "first", as_of: dt.datetime = REPLAY_AS_OF
) -> DataFrame:
    """Replay ``topic`` from each partition's first offset at or after ``as_of`` minus 24 hours."""
    target = F.to_timestamp(F.lit((as_of - dt.timedelta(hours=24)).strftime("%Y-%m-%d %H:%M:%S")))
    starts = ls.start_offsets_at(Tables(spark, data_dir).log_records, topic, target)
    replay = ls.from_start_offsets(log_stream(spark, data_dir), topic, starts)
    return _collect(spark, replay.select(*ADDRESS, "record_time"), "replay_time")


#: Consumer groups and their member counts.
CONSUMER_GROUPS = {"test": 3, "other": 1}


def log_consumer_groups(spark: SparkSession, data_dir: str, topic: str = "first") -> DataFrame:
    """Each group reads the topic once with its own checkpoint; members split the partitions.

    Partition ``p`` goes to member ``p % members`` of a group; Spark tasks do the reading.
    """
    outputs = []
    for group, members in CONSUMER_GROUPS.items():
        records = log_stream(spark, data_dir).where(F.col("topic") == topic)
        tagged = records.select(
            F.lit(group).alias("group_id"), (F.col("partition_no") % members).alias("member"), *ADDRESS
        )
        outputs.append(_collect(spark, tagged, f"group_{group}").drop("member"))
    result = outputs[0]
    for other in outputs[1:]:
        result = result.unionByName(other)
    return result.select("group_id", *ADDRESS)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over the text topic kept as streaming state; final counts per word."""
    root = scratch_path(spark, "stream_word_count")
    counts = ls.word_counts(log_stream(spark, data_dir))
    ls.write_batches(counts, f"{root}/updates", f"{root}/checkpoint", mode="update")
    return ls.latest_counts(f"{root}/updates")


def ticket_status_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status per ticket key, upserted batch by batch from the status stream."""
    root = scratch_path(spark, "ticket_status")
    records = log_stream(spark, data_dir).where(F.col("topic") == "work_order_events")
    decoded = ls.decode_status(records).where(F.col("decoded") & F.col("record_key").isNotNull())
    ls.upsert_status_batches(decoded, f"{root}/table", f"{root}/checkpoint")
    final = spark.read.parquet(f"{root}/table")
    return final.select("record_key", "event_status", "op_time", "handler", "record_time", "record_offset")


def log_hourly_status_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Events per hour and status of the ticket status topic, kept up to date from the stream.

    ``root`` holds the counts and the progress: a rerun with the same folder goes on from there.
    """
    root = root or scratch_path(spark, "hourly_status")
    records = log_stream(spark, data_dir).where(F.col("topic") == "work_order_events")
    ls.write_batches(ls.hourly_status_counts(ls.decode_status(records)), f"{root}/updates", f"{root}/checkpoint", mode="update")
    return ls.latest_counts(f"{root}/updates", ["hour", "event_status"], "events")


def log_publish(spark: SparkSession, data_dir: str, topic: str = "work_orders", root: str | None = None) -> DataFrame:
    """Publish every ticket row as a keyless JSON message and read the topic back.

    The value holds the row's non-NULL columns in table order (the id as a number). ``root`` holds
    the topic and the progress: a rerun with the same folder publishes only files that are new.
    """
    tables = Tables(spark, data_dir)
    schema = tables.work_orders.schema
    rows = ls.file_stream(spark, tables.data_dir, schema, "work_orders.parquet")
    messages = rows.select(
        F.lit(topic).alias("topic"),
        F.lit(None).cast("string").alias("record_key"),
        F.to_json(F.struct(*[F.col(c) for c in schema.fieldNames()])).alias("record_value"),
    )
    return _collect(spark, messages, "published", root=root)


#: Largest message that the sink takes, in bytes of its value.
MAX_MESSAGE_BYTES = 1_048_576


def log_delivery_report(spark: SparkSession, data_dir: str, root: str | None = None, max_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Deliver all log records to a partitioned sink, then count deliveries per partition.

    ``root`` holds the delivered ``records``, the ``failed`` ones with their error, and the progress:
    a rerun with the same folder delivers only what is new. See :func:`delivery_errors`.
    """
    root = root or scratch_path(spark, "delivery")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("error", ls.delivery_error(max_bytes))
        good, bad = checked.where("error IS NULL").drop("error"), checked.where("error IS NOT NULL")
        # A few files for each partition, however many tasks write.
        spread = good.repartition("topic", "partition_no", F.pmod(F.xxhash64("record_offset"), F.lit(8)))
        spread.write.mode("overwrite").partitionBy("topic", "partition_no").parquet(f"{root}/records/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{root}/failed/batch={batch_id}")

    query = log_stream(spark, data_dir).writeStream.outputMode("append").foreachBatch(deliver)
    ls.run_to_end(query, f"{root}/checkpoint")
    written = spark.read.schema(ls.LOG_SCHEMA).parquet(f"{root}/records")
    return written.groupBy("topic", "partition_no").agg(F.count(F.lit(1)).alias("delivered"))


def delivery_errors(spark: SparkSession, root: str) -> DataFrame:
    """Records that :func:`log_delivery_report` couldn't deliver, per topic, partition and error."""
    failed = spark.read.schema(f"{ls.LOG_SCHEMA}, error string").parquet(f"{root}/failed")
    return failed.groupBy("topic", "partition_no", "error").agg(F.count(F.lit(1)).alias("failed"))


LOG_SUBSCRIBE_DECODE_SQL = """
SELECT topic, partition_no, record_offset, record_key,
       CASE WHEN ok THEN json_extract_string(record_value, '$.outid') END AS outid,
       CASE WHEN ok THEN json_extract_string(record_value, '$.event_status') END AS event_status,
       CASE WHEN ok THEN try_strptime(json_extract_string(record_value, '$.op_time'), '%Y-%m-%d %H:%M:%S') END AS op_time,
       CASE WHEN ok THEN json_extract_string(record_value, '$.handler') END AS handler,
       ok AS decoded
FROM (SELECT *, CASE WHEN json_valid(record_value) THEN json_type(record_value) = 'OBJECT' ELSE false END AS ok
      FROM log_records WHERE topic = 'work_order_events')
"""

LOG_ASSIGN_PARTITIONS_SQL = """
SELECT topic, partition_no, record_offset, record_key, record_value FROM log_records
WHERE topic = 'work_order_events' AND partition_no IN (0, 3)
"""

LOG_REPLAY_FROM_OFFSET_SQL = """
SELECT topic, partition_no, record_offset, record_value FROM log_records
WHERE topic = 'first' AND record_offset >= 1700
"""

LOG_REPLAY_FROM_TIME_SQL = """
SELECT l.topic, l.partition_no, l.record_offset, l.record_time FROM log_records l
JOIN (SELECT partition_no, min(record_offset) AS s FROM log_records
      WHERE topic = 'first' AND record_time >= TIMESTAMPTZ '2024-06-30 00:00:00+00' GROUP BY partition_no) st
  ON l.partition_no = st.partition_no
WHERE l.topic = 'first' AND l.record_offset >= st.s
"""

LOG_CONSUMER_GROUPS_SQL = """
SELECT g.group_id, topic, partition_no, record_offset
FROM log_records, (VALUES ('test'), ('other')) g(group_id) WHERE topic = 'first'
"""

STREAM_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS cnt FROM (
  SELECT unnest(regexp_split_to_array(record_value, '[\n ]')) AS word
  FROM log_records WHERE topic = 'ticket_text' AND record_value IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

TICKET_STATUS_STREAM_UPSERT_SQL = """
WITH d AS (
  SELECT *, json_extract_string(record_value, '$.event_status') AS event_status,
         try_strptime(json_extract_string(record_value, '$.op_time'), '%Y-%m-%d %H:%M:%S') AS op_time,
         json_extract_string(record_value, '$.handler') AS handler
  FROM log_records
  WHERE topic = 'work_order_events' AND record_key IS NOT NULL
    AND CASE WHEN json_valid(record_value) THEN json_type(record_value) = 'OBJECT' ELSE false END)
SELECT record_key,
       arg_max(event_status, (record_time, record_offset, partition_no)) AS event_status,
       arg_max(op_time, (record_time, record_offset, partition_no)) AS op_time,
       arg_max(handler, (record_time, record_offset, partition_no)) AS handler,
       max(record_time) AS record_time,
       arg_max(record_offset, (record_time, record_offset, partition_no)) AS record_offset
FROM d GROUP BY record_key
"""

LOG_HOURLY_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', op_time) AS hour, event_status, count(*) AS events FROM (
  SELECT DISTINCT record_key, record_value,
         CASE WHEN ok THEN json_extract_string(record_value, '$.event_status') END AS event_status,
         CASE WHEN ok THEN try_strptime(json_extract_string(record_value, '$.op_time'), '%Y-%m-%d %H:%M:%S') END AS op_time
  FROM (SELECT *, CASE WHEN json_valid(record_value) THEN json_type(record_value) = 'OBJECT' ELSE false END AS ok
        FROM log_records WHERE topic = 'work_order_events'))
WHERE op_time IS NOT NULL AND event_status IS NOT NULL GROUP BY ALL
"""

LOG_DELIVERY_REPORT_SQL = """
SELECT topic, partition_no, count(*) AS delivered FROM log_records GROUP BY topic, partition_no
"""
