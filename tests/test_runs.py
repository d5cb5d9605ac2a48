"""Task-run events, latest states and daily counts on records built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from showreel.operators.runs import daily_outcomes, latest_states, status_events

SCHEMA = (
    "run_id bigint, dag_id string, task_id string, logical_ts timestamp, try_number int, "
    "state string, logged_at timestamp"
)
T0 = dt.datetime(2025, 1, 1, 6, 0, 0)

# Every task-run record below is made up for the tests.


def rec(run_id, state, try_number=1, minute=0, dag="d", task="t", ts=T0):
    return (run_id, dag, task, ts, try_number, state, T0 + dt.timedelta(minutes=minute))


def test_events_for_failed_and_success_only(spark):
    runs = spark.createDataFrame(
        [rec(1, "failed"), rec(2, "success"), rec(3, "running"), rec(2, "success"), rec(4, None)],
        SCHEMA,
    )
    events = {r.run_id: r for r in status_events(runs, "app").collect()}
    assert sorted(events) == [1, 2]
    assert events[1].alert_type == "error"
    assert events[1].title == "Heeey!, something went wrong with dag: d; failed task: t"
    assert events[2].title == "Dag: d update, task successfully completed: t"
    assert events[2].tags == ["application:app", "process:d"]
    assert "2025-01-01 06:00:00" in events[1].text


def test_event_without_workflow_name_fails(spark):
    runs = spark.createDataFrame([rec(1, "failed", dag=None)], SCHEMA)
    with pytest.raises(Exception):
        status_events(runs, "app").collect()


def test_latest_state_prefers_try_then_rank_then_time_then_id(spark):
    runs = spark.createDataFrame(
        [
            rec(1, "success", try_number=1, minute=9),
            rec(2, "queued", try_number=2, minute=1),
            rec(3, "running", try_number=2, minute=0),
            rec(3, "running", try_number=2, minute=0),
            rec(4, "weird", try_number=2, minute=50),
            rec(5, "up_for_retry", dag="e", minute=1),
            rec(6, "failed", dag="e", minute=1),
        ],
        SCHEMA,
    )
    got = {r.dag_id: (r.run_id, r.state) for r in latest_states(runs).collect()}
    assert got == {"d": (3, "running"), "e": (6, "failed")}


def test_daily_outcomes_count_distinct_runs(spark):
    runs = spark.createDataFrame(
        [rec(1, "success"), rec(1, "success"), rec(2, "failed"), rec(3, "queued", dag="q")], SCHEMA
    )
    got = {r.dag_id: (r.n_success, r.n_failed) for r in daily_outcomes(runs).collect()}
    assert got == {"d": (1, 1), "q": (0, 0)}
    assert daily_outcomes(runs).select(F.col("run_date").cast("string")).first()[0] == "2025-01-01"


def test_retry_summary_counts_instances_by_highest_try(spark):
    from showreel.operators.runs import retry_summary

    runs = spark.createDataFrame(
        [rec(1, "failed", try_number=1), rec(2, "success", try_number=3), rec(2, "success", try_number=3),
         rec(3, "success", task="u"), rec(4, "running", task="v", try_number=2)],
        SCHEMA,
    )
    got = [tuple(r) for r in retry_summary(runs).collect()]
    assert got == [("d", dt.date(2025, 1, 1), 3, 2, 3)]


def test_durations_ignore_the_session_time_zone(spark):
    from showreel.operators.runs import duration_percentiles

    schema = SCHEMA + ", start_ts timestamp_ntz, end_ts timestamp_ntz"
    start, end = dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 3, 30)
    runs = spark.createDataFrame([(*rec(1, "success"), start, end)], schema)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = duration_percentiles(runs).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.n_attempts, row.p50_seconds, row.p95_seconds) == (1, 7200.0, 7200.0)
