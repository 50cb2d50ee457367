"""Structured Streaming jobs over a partitioned message log.

A log record is ``(record_key, record_value, topic, partition_no, record_offset,
record_time)``. Jobs take any streaming DataFrame of that shape: a Kafka source after a
cast, or (as here, where no broker is at hand) Parquet files of records picked up by
Spark's file source. Every job runs with a checkpoint, so a restart resumes from saved
progress, and writes through an idempotent sink: Spark's file sink (which commits each
batch once) or a ``foreachBatch`` writer that overwrites a folder named by the batch id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import space_split_words

LOG_SCHEMA = (
    "record_key string, record_value string, topic string, partition_no int, record_offset bigint, "
    "record_time timestamp"
)
STATUS_SCHEMA = "outid string, event_status string, op_time string, handler string"


def file_stream(spark: SparkSession, folder: str, schema: str, file_pattern: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching a glob).

    What matches may be a file or a folder of part files; the last character is put in
    brackets so that a plain name is taken as a pattern, too.
    """
    path = f"{folder}/{file_pattern[:-1]}[{file_pattern[-1]}]" if file_pattern else folder
    return spark.readStream.schema(schema).parquet(path)


def run_to_end(query_builder, checkpoint: str) -> None:
    """Start a query with ``checkpoint``, process everything available, then stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_files(stream: DataFrame, sink: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    """Append a stream to a Parquet folder through Spark's exactly-once file sink."""
    writer = stream.writeStream.format("parquet").option("path", sink).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_to_end(writer, checkpoint)


def write_batches(stream: DataFrame, sink: str, checkpoint: str, mode: str, handle: Callable | None = None) -> None:
    """Write each micro-batch to ``sink/batch=<id>``; a replayed batch replaces its folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = handle(batch, batch_id) if handle else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    run_to_end(stream.writeStream.outputMode(mode).foreachBatch(write), checkpoint)


def decode_status(records: DataFrame) -> DataFrame:
    """Decode ticket status messages: JSON objects with outid, event_status, op_time, handler.

    ``decoded`` is false for NULL values and for text that is not a JSON object; their
    fields are NULL. Missing fields are NULL. ``op_time`` is read as a UTC time.
    """
    value = F.col("record_value")
    is_object = value.isNotNull() & F.json_object_keys(value).isNotNull()
    parsed = F.from_json(value, STATUS_SCHEMA)

    def field(name: str):
        return F.when(is_object, parsed[name])

    return records.select(
        "topic",
        "partition_no",
        "record_offset",
        "record_key",
        field("outid").alias("outid"),
        field("event_status").alias("event_status"),
        F.try_to_timestamp(field("op_time"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("op_time"),
        field("handler").alias("handler"),
        is_object.alias("decoded"),
        "record_time",
        "record_value",
    )


def delivery_error(max_bytes: int) -> Column:
    """Why a log record can't be delivered; NULL if it can. A NULL key or value is no error."""
    return (
        F.when(F.col("topic").isNull(), "no topic")
        .when(F.col("partition_no").isNull() | (F.col("partition_no") < 0), "no such partition")
        .when(F.octet_length("record_value") > max_bytes, "message too large")
    )


def assigned_partitions(records: DataFrame, assignment: list[tuple[str, int]]) -> DataFrame:
    """Only the records of the listed ``(topic, partition)`` pairs."""
    cond = None
    for topic, partition in assignment:
        part = (F.col("topic") == topic) & (F.col("partition_no") == partition)
        cond = part if cond is None else cond | part
    return records.where(cond)


def from_offset(records: DataFrame, topic: str, start: int) -> DataFrame:
    """Records of ``topic`` at or after offset ``start`` on every partition."""
    return records.where((F.col("topic") == topic) & (F.col("record_offset") >= start))


def start_offsets_at(history: DataFrame, topic: str, target) -> DataFrame:
    """Per partition, the first offset whose time is at or after ``target`` (batch lookup).

    A partition without such a record has no row, so it contributes nothing.
    """
    return (
        history.where((F.col("topic") == topic) & (F.col("record_time") >= target))
        .groupBy("partition_no")
        .agg(F.min("record_offset").alias("start_offset"))
    )


def from_start_offsets(records: DataFrame, topic: str, starts: DataFrame) -> DataFrame:
    """Stream-static join: every record at or after its partition's start offset.

    The start table holds one row per partition, so it is broadcast.
    """
    starts = starts.select(F.col("partition_no").alias("_p"), "start_offset")
    joined = records.where(F.col("topic") == topic).join(F.broadcast(starts), F.col("partition_no") == F.col("_p"))
    return joined.where(F.col("record_offset") >= F.col("start_offset")).drop("_p", "start_offset")


def word_counts(records: DataFrame, topic: str = "ticket_text") -> DataFrame:
    """Running word counts (stateful aggregation) over the text records of ``topic``."""
    words = records.where((F.col("topic") == topic) & F.col("record_value").isNotNull()).select(
        F.explode(space_split_words(F.col("record_value"))).alias("word")
    )
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def latest_counts(sink: str, keys: Sequence[str] = ("word",), count: str = "cnt") -> DataFrame:
    """Final counts from the per-batch updates written by :func:`write_batches`; counts only grow."""
    updates = SparkSession.getActiveSession().read.parquet(sink)
    return updates.groupBy(*keys).agg(F.max(count).alias(count))


def hourly_status_counts(decoded: DataFrame) -> DataFrame:
    """Running number of status events per hour of their time and status, re-sent messages once.

    Messages of equal key and value are one event, however far apart they arrive, so their digests
    are kept as state for good: 32 characters an event. Give large topics the RocksDB state store.
    """
    complete = decoded.where(F.col("decoded") & F.col("op_time").isNotNull() & F.col("event_status").isNotNull())
    once = complete.withColumn("event", F.md5(F.to_json(F.struct("record_key", "record_value")))).dropDuplicates(["event"])
    return once.groupBy(F.date_trunc("hour", "op_time").alias("hour"), "event_status").agg(F.count(F.lit(1)).alias("events"))


STATUS_ORDER = ["record_time", "record_offset", "partition_no"]


def latest_status(decoded: DataFrame) -> DataFrame:
    """Per key, the record with the largest (time, offset, partition); partial aggregation."""
    rank = F.struct(*[F.col(c) for c in STATUS_ORDER])
    row = F.struct("event_status", "op_time", "handler", "record_time", "record_offset", "partition_no")
    best = decoded.groupBy("record_key").agg(F.max_by(row, rank).alias("r"))
    return best.select("record_key", "r.*")


#: Hash buckets of the keyed status table; a micro-batch rewrites only the buckets it touches.
STATUS_BUCKETS = 64


def upsert_status_batches(stream: DataFrame, table_root: str, checkpoint: str, buckets: int = STATUS_BUCKETS) -> None:
    """Keep a keyed status table current, updated in place batch by batch.

    The table is partitioned by a hash bucket of the key. Each micro-batch takes its latest
    record per key, merges it with the stored rows of the buckets it touches (the later
    record by time, offset, partition wins, so an older late record never replaces a
    newer one), stages the merged buckets, and overwrites just those buckets.

    A batch that failed while its buckets were being replaced is replayed from its finished
    staging folder, not merged again with a table that may lack a bucket. Staging folders lie
    beside the checkpoint, whose batch numbers they carry; each is dropped once the next batch starts.
    """
    spark = stream.sparkSession
    applied: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        while applied:
            _delete(spark, applied.pop())
        staging = f"{checkpoint}.staged/batch={batch_id}"
        if not _exists(spark, f"{staging}/_SUCCESS"):
            winners = latest_status(batch).withColumn("bucket", F.pmod(F.xxhash64("record_key"), F.lit(buckets)))
            touched = [r["bucket"] for r in winners.select("bucket").distinct().collect()]
            if not touched:
                return
            if _exists(spark, table_root):
                stored = spark.read.parquet(table_root).where(F.col("bucket").isin(touched))
                winners = latest_status(stored.drop("bucket").unionByName(winners.drop("bucket")))
                winners = winners.withColumn("bucket", F.pmod(F.xxhash64("record_key"), F.lit(buckets)))
            winners.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(staging)
            applied.append(staging)
        staged = spark.read.parquet(staging).repartition("bucket")
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table_root)

    query = stream.writeStream.outputMode("append").foreachBatch(merge)
    run_to_end(query, checkpoint)


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _delete(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def consume_log(spark: SparkSession, source: str, sink: str, checkpoint: str) -> None:
    """Consume every log file that has arrived under ``source`` into ``sink``, then stop.

    Progress is saved in ``checkpoint`` after each batch, so the next run picks up only
    files that arrived since; the file sink commits each batch once, so a batch replayed
    after a failure does not duplicate rows.
    """
    stream = spark.readStream.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
    write_files(stream, sink, checkpoint)
