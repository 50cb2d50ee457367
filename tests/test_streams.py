"""Stream jobs across several micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from civicflow.functions.text import space_split_words
from civicflow.plans import log_jobs
from civicflow.streaming import log_streams as ls
from tests.oracle import assert_same


def _stage(spark, odd_dir, folder, part, cond):
    log = spark.read.parquet(f"{odd_dir}/log_records.parquet")
    log.where(cond).repartition(3).write.parquet(os.path.join(folder, f"part={part}"))


def test_word_count_restarts_without_double_counting(spark, odd_dir, scratch):
    source = os.path.join(scratch, "source")
    cutoff = F.to_timestamp(F.lit("2023-07-01 00:00:00"))
    _stage(spark, odd_dir, source, 1, F.col("record_time") < cutoff)

    def run():
        stream = spark.readStream.schema(ls.LOG_SCHEMA).option("recursiveFileLookup", "true").option(
            "maxFilesPerTrigger", 1
        ).parquet(source)
        ls.write_batches(ls.word_counts(stream), os.path.join(scratch, "updates"), os.path.join(scratch, "ck"), "update")

    run()
    _stage(spark, odd_dir, source, 2, F.col("record_time") >= cutoff)
    run()
    run()
    got = sorted(map(tuple, ls.latest_counts(os.path.join(scratch, "updates")).collect()))
    log = spark.read.parquet(f"{odd_dir}/log_records.parquet").where("topic = 'ticket_text' AND record_value IS NOT NULL")
    words = log.select(F.explode(space_split_words(F.col("record_value"))).alias("word"))
    expect = sorted(map(tuple, words.groupBy("word").count().collect()))
    assert got == expect
    batches = [d for d in os.listdir(os.path.join(scratch, "updates")) if d.startswith("batch=")]
    assert len(batches) > 2


def test_status_upsert_keeps_latest_across_batches(spark, odd_dir, scratch):
    source = os.path.join(scratch, "source")
    log = spark.read.parquet(f"{odd_dir}/log_records.parquet").where("topic = 'work_order_events'")
    # Later offsets arrive first, so older records come in later batches and must not win.
    log.where("record_offset >= 200").write.parquet(os.path.join(source, "part=1"))
    log.where("record_offset < 200").write.parquet(os.path.join(source, "part=2"))
    stream = spark.readStream.schema(ls.LOG_SCHEMA).option("recursiveFileLookup", "true").option(
        "maxFilesPerTrigger", 1
    ).parquet(source)
    decoded = ls.decode_status(stream).where(F.col("decoded") & F.col("record_key").isNotNull())
    ls.upsert_status_batches(decoded, os.path.join(scratch, "table"), os.path.join(scratch, "ck"), buckets=4)
    got = spark.read.parquet(os.path.join(scratch, "table")).drop("bucket")
    batch = ls.latest_status(ls.decode_status(log).where(F.col("decoded") & F.col("record_key").isNotNull()))
    cols = ["record_key", "event_status", "op_time", "handler", "record_time", "record_offset", "partition_no"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, batch.select(*cols).collect()))


def test_status_upsert_recovers_a_lost_bucket_on_replay(spark, odd_dir, scratch):
    """A crash while buckets are replaced: the commit is missing and a bucket is gone."""
    log = spark.read.parquet(f"{odd_dir}/log_records.parquet").where("topic = 'work_order_events'")
    source, table, checkpoint = (os.path.join(scratch, name) for name in ("source", "table", "ck"))

    def run():
        stream = spark.readStream.schema(ls.LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(source)
        decoded = ls.decode_status(stream).where(F.col("decoded") & F.col("record_key").isNotNull())
        ls.upsert_status_batches(decoded, table, checkpoint, buckets=2)
        return sorted(map(tuple, spark.read.parquet(table).select("record_key", "record_time", "record_offset").collect()))

    log.where("record_offset < 200").coalesce(1).write.parquet(os.path.join(source, "part=1"))
    run()
    log.where("record_offset >= 200").coalesce(1).write.parquet(os.path.join(source, "part=2"))
    whole = run()
    for name in ("1", ".1.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    for name in os.listdir(os.path.join(table, "bucket=1")):
        os.remove(os.path.join(table, "bucket=1", name))
    assert run() == whole


def test_hourly_counts_know_messages_of_earlier_runs(spark, odd_dir, scratch):
    """Small batches in any order, and every message sent again after a restart, count the same."""
    log = spark.read.parquet(f"{odd_dir}/log_records.parquet")
    source = os.path.join(scratch, "source")

    def run():
        stream = spark.readStream.schema(ls.LOG_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 2).parquet(source)
        decoded = ls.decode_status(stream.where("topic = 'work_order_events'"))
        ls.write_batches(ls.hourly_status_counts(decoded), os.path.join(scratch, "updates"), os.path.join(scratch, "ck"), "update")
        return ls.latest_counts(os.path.join(scratch, "updates"), ["hour", "event_status"], "events")

    log.where("record_offset % 2 = 1").repartition(3).write.parquet(os.path.join(source, "part=1"))
    run()
    log.repartition(3).write.parquet(os.path.join(source, "part=2"))
    assert_same(run(), odd_dir, log_jobs.LOG_HOURLY_STATUS_COUNTS_SQL)


def test_reruns_with_the_same_folder_go_on(spark, data_dir, scratch):
    first = log_jobs.log_publish(spark, data_dir, root=f"{scratch}/topic").count()
    assert first == spark.read.parquet(f"{data_dir}/work_orders.parquet").count()
    assert log_jobs.log_publish(spark, data_dir, root=f"{scratch}/topic").count() == first
    counts = log_jobs.log_hourly_status_counts(spark, data_dir, f"{scratch}/hours")
    assert_same(counts, data_dir, log_jobs.LOG_HOURLY_STATUS_COUNTS_SQL)
    assert_same(log_jobs.log_hourly_status_counts(spark, data_dir, f"{scratch}/hours"), data_dir, log_jobs.LOG_HOURLY_STATUS_COUNTS_SQL)


def test_undeliverable_records_are_reported(spark, data_dir, scratch):
    """The table with a few made-up records that no sink could take."""
    log = spark.read.parquet(f"{data_dir}/log_records.parquet")
    at = log.first()["record_time"]
    broken = [("k", "v", None, 0, 1, at), ("k", "v", "first", None, 2, at), ("k", "é" * 3000, "first", 0, 3, at), ("k", None, "first", 0, 4, at)]
    log.union(spark.createDataFrame(broken, log.schema)).write.parquet(f"{scratch}/log_records.parquet")
    for _ in range(2):
        report = log_jobs.log_delivery_report(spark, scratch, f"{scratch}/out", max_bytes=5000)
        errors = {tuple(r) for r in log_jobs.delivery_errors(spark, f"{scratch}/out").collect()}
        assert {(None, 0, "no topic", 1), ("first", None, "no such partition", 1), ("first", 0, "message too large", 1)} <= errors
        failed = sum(r[3] for r in errors)
        assert report.agg(F.sum("delivered")).first()[0] == log.count() + 4 - failed
