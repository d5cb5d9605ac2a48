"""Watching the task-run log while it arrives, on records made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from showreel.operators.runs import peak_load
from showreel.streaming import watch
from tests.test_streaming import forget_last_commit, land

LOG = (
    "run_id bigint, dag_id string, task_id string, logical_ts timestamp_ntz, try_number int, state string, "
    "hostname string, start_ts timestamp_ntz, end_ts timestamp_ntz, logged_at timestamp_ntz"
)
T0 = dt.datetime(2025, 3, 30)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def record(run_id, state, end, logged, start=None, task="t", host="h"):
    return (run_id, "d", task, T0, 1, state, host, None if start is None else at(start), None if end is None else at(end), at(logged))


@pytest.fixture()
def folders(scratch_dir):
    return [os.path.join(scratch_dir, name) for name in ("in", "out", "ck")]


def test_closed_hours_keep_their_counts_and_late_failures_are_listed(spark, folders):
    landing, out, ck = folders
    waves = [
        [record(1, "failed", 0.5, 0.6), record(1, "failed", 0.5, 0.6), record(2, "failed", 1.0, 1.1), record(3, "success", 1.2, 1.3)],
        [record(4, "failed", None, 1.9), record(5, "failed", 0.9, 2.0), record(6, "running", None, 2.5)],  # 5 is just in time
        [record(7, "failed", 0.1, 2.6), record(1, "failed", 0.5, 0.6), record(8, None, None, 4.5)],  # 7 is late, 1 a copy
        [record(9, "failed", 0.2, 1.5)],  # in time by its own words, but after its hour was closed
    ]
    closed = []
    for i, wave in enumerate(waves):
        land(spark, wave, LOG, landing)
        watch.start_hourly_failures(spark.readStream.schema(LOG).parquet(landing), out, ck).awaitTermination()
        if i == 2:
            forget_last_commit(ck)  # the last batch runs again
            watch.start_hourly_failures(spark.readStream.schema(LOG).parquet(landing), out, ck).awaitTermination()
        rows = spark.read.parquet(f"{out}/closed").select("hour_start", "n_failed").collect()
        closed.append({r.hour_start: r.n_failed for r in rows})
        assert len(rows) == len(closed[-1])
    assert closed == [{}, {at(0): 2}, {at(0): 2, at(1): 2}, {at(0): 2, at(1): 2}]
    assert sorted(r.run_id for r in spark.read.parquet(f"{out}/late").collect()) == [7, 9]
    assert sorted(map(tuple, watch.hourly_failures(spark, out).collect())) == [("d", at(0), 2, 2), ("d", at(1), 2, 0)]


def test_hours_are_those_of_the_wall_clock(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # has no 2:30 on that day
    try:
        found = spark.createDataFrame([(at(2.51),)], "t timestamp_ntz").select(watch.hour_start(F.col("t"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == at(2)


def test_stuck_attempts_are_reported_early_and_withdrawn(spark, folders):
    landing, out, ck = folders
    waves = [
        [record(1, "running", None, 0.1, start=0, task="slow"), record(2, "running", None, 0.1, start=0, task="late word"), record(3, "queued", None, 0.2)],
        [record(4, "running", None, 1.5, start=1.4, task="young"), record(5, "running", None, 1.5)],
        [record(6, "success", 0.9, 1.6, start=0, task="late word"), record(7, "success", 1.1, 1.6, start=0, task="slow")],
    ]
    seen = []
    for wave in waves:
        land(spark, wave, LOG, landing)
        watch.start_attempt_watch(spark.readStream.schema(LOG).parquet(landing), out, ck).awaitTermination()
        seen.append(sorted((r.task_id, r.ended_at) for r in watch.stuck_attempts(spark, out).collect()))
    assert seen == [[], [("late word", None), ("slow", None)], [("slow", at(1.1))]]


def test_nothing_arrived_yet(spark, scratch_dir):
    assert watch.hourly_failures(spark, scratch_dir + "/x").count() == 0
    assert watch.stuck_attempts(spark, scratch_dir + "/x").count() == 0


def test_peak_load_equals_counting_at_every_start(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        start = rng.randrange(0, 400) / 4
        length = rng.choice([0, 0.25, 0.5, 3, 60, -1])
        host = rng.choice(["busy"] * 3 + ["a", "b", None])
        end = None if rng.random() < 0.1 else start + length
        rows += [record(i, "success", end, 200, start=start, task=f"t{i}", host=host)] * rng.randrange(1, 3)
    rows.append(record(999, "success", 900, 999, start=1, task="long", host="a"))
    spans: dict[str, set] = {}
    for r in rows:
        if r[6] and r[7] and r[8] and r[8] > r[7]:
            spans.setdefault(r[6], set()).add((r[7], r[8], r[2]))
    expected = []
    for host, own in spans.items():
        loads = {s: sum(a <= s < b for a, b, _ in own) for s, _, _ in own}
        top = max(loads.values())
        expected.append((host, len(own), top, min(t for t, n in loads.items() if n == top)))
    assert sorted(map(tuple, peak_load(spark.createDataFrame(rows, LOG)).collect())) == sorted(expected)
