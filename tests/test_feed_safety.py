"""Feed files are loaded whole: whatever the splits, the length of fields, or the files' age and names."""

from __future__ import annotations

import os

import pytest

from showreel.functions.scores import parse_decimal
from showreel.operators.runs import status_events

# All feed lines here are made up for the tests.


def test_score_with_a_line_break_is_no_number(spark):
    frame = spark.createDataFrame([("8.7\n",), ("8.7",), (" 8.7\t",)], "s string")
    assert [r[0] for r in frame.select(parse_decimal(frame.s)).collect()] == [None, 8.7, 8.7]


def test_event_text_keeps_the_hour_in_any_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        runs = spark.sql(
            "SELECT 1L run_id, 'd' dag_id, 't' task_id, timestamp_ntz'2025-03-09 02:30:00' logical_ts, 1 try_number, 'failed' state, "
            "'op' operator, 'h' hostname, timestamp_ntz'2025-03-09 02:31:00' start_ts, timestamp_ntz'2025-03-09 02:32:00' end_ts, "
            "timestamp_ntz'2025-03-09 02:33:00' logged_at"
        )
        assert "2025-03-09 02:30:00" in status_events(runs, "showreel").first()["text"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
