"""Texts go to Python in small batches unless the session says otherwise."""

from __future__ import annotations

from civicflow.llm.batches import ROWS_SETTING, TEXT_ROWS, use_text_batches


def test_sets_only_what_is_unset(spark):
    session = spark.newSession()
    use_text_batches(session)
    assert session.conf.get(ROWS_SETTING) == str(TEXT_ROWS)
    session.conf.set(ROWS_SETTING, "7")
    use_text_batches(session)
    assert session.conf.get(ROWS_SETTING) == "7"
