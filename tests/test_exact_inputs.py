"""Inputs that simple test tables don't hold: odd line ends, quotes, long digit strings, split tables."""

from __future__ import annotations

import os

import pytest
from civicflow.plans import log_jobs, ticket_joins


def write(path: str, data: bytes) -> str:
    with open(path, "wb") as file:
        file.write(data)
    return path


@pytest.mark.parametrize("lines,expected", [(["a"], {2}), (["a", None], set()), ([], {1, 2, 3})])
def test_not_in_with_nulls_and_empty_lists(spark, scratch, lines, expected):
    spark.createDataFrame([("f", k, v) for k, v in enumerate(lines)], "file_name string, line_no long, line_text string").write.parquet(f"{scratch}/landed_ids.parquet")
    spark.createDataFrame([(1, "a", "t"), (2, "b", "t"), (3, None, "t")], "id long, outid string, update_time string").write.parquet(f"{scratch}/work_orders.parquet")
    found = ticket_joins.not_in_subquery(spark, scratch)
    assert {r.id for r in found.collect()} == expected


def test_streams_read_tables_stored_as_folders(spark, scratch, data_dir):
    spark.read.parquet(f"{data_dir}/log_records.parquet").repartition(3).write.parquet(f"{scratch}/log_records.parquet")
    got, expected = (log_jobs.log_assign_partitions(spark, folder) for folder in (scratch, data_dir))
    assert expected.count() > 0 and got.exceptAll(expected).isEmpty() and got.count() == expected.count()
