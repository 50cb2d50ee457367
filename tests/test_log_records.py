"""Log record jobs (batch and streaming) against DuckDB statements of the same results."""

from __future__ import annotations

import json

import pytest

from civicflow.plans import log_jobs as lj


def test_publish_round_trip(spark, odd_dir):
    got = lj.log_publish(spark, odd_dir).collect()
    rows = spark.read.parquet(f"{odd_dir}/work_orders.parquet").collect()
    expect = sorted(json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in rows)
    assert all(r["topic"] == "work_orders" and r["record_key"] is None for r in got)
    assert sorted(json.dumps(json.loads(r["record_value"]), sort_keys=True) for r in got) == expect
