"""Streaming jobs on records landed here in several waves, with a stop after each."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from showreel.plans.catalogs import CATALOG_B
from showreel.streaming import jobs

RUNS = (
    "run_id bigint, dag_id string, task_id string, logical_ts timestamp_ntz, try_number int, "
    "state string, logged_at timestamp_ntz"
)
T0 = dt.datetime(2025, 3, 1)

# Records, lines, listings and feed files below are made up for the tests.


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_word_total_counts_each_line_once_across_restarts(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("in", "out", "ck"))
    waves = [[("a b",), ("",)], [(" a  b ",)], []]
    for wave in waves:
        if wave:
            land(spark, wave, "value string", landing)
        stream = spark.readStream.schema("value string").parquet(landing)
        jobs.start_word_total(stream, ck, out).awaitTermination()
    assert jobs.word_total(spark, out).first().total_words == 2 + 1 + 5


def test_top_rows_let_late_rows_compete(spark, scratch_dir):
    schema = ("sno bigint, show_name string, release_year int, seasons int, language string, "
              "genre string, imdb_score string, age_rating string")
    landing, state, ck = (os.path.join(scratch_dir, d) for d in ("in", "state", "ck"))
    first = [(i, f"s{i}", 2000, 1, "en", "g", str(5 + i % 3), "7+") for i in range(40)]
    late = [(100, "late best", 2000, 1, "en", "g", " 9.9 ", "7+"), (101, "junk", 2000, 1, "en", "g", "N/A", "7+")]
    for wave in (first, late):
        land(spark, wave, schema, landing)
        stream = spark.readStream.schema(schema).parquet(landing)
        jobs.start_top_rows(stream, CATALOG_B, state, ck).awaitTermination()
    report = jobs.current_report(spark, [(state, CATALOG_B)]).collect()
    assert len(report) == 15
    assert ("late best", 9.9, "Prime") in [tuple(r) for r in report]


def test_status_events_once_per_run_id(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("in", "out", "ck"))
    rec = (7, "d", "t", T0, 1, "failed", T0)
    for wave in ([rec, (8, "d", "t", T0, 1, "running", T0)], [rec], [rec]):
        land(spark, wave, RUNS, landing)
        stream = spark.readStream.schema(RUNS).parquet(landing)
        jobs.start_status_events(stream, "app", out, ck).awaitTermination()
    events = spark.read.parquet(out).collect()
    assert [(e.run_id, e.alert_type) for e in events] == [(7, "error")]


def test_state_upsert_keeps_newer_state_when_older_record_arrives_late(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, d) for d in ("in", "table", "ck"))
    later = T0 + dt.timedelta(hours=1)
    waves = [
        [(1, "d", "t", T0, 1, "queued", T0), (2, "d", "t", T0, 2, "success", later)],
        [(3, "d", "t", T0, 1, "failed", later), (4, "e", "t", T0 + dt.timedelta(days=40), 1, "running", later)],
        [(2, "d", "t", T0, 2, "success", later)],
    ]
    for wave in waves:
        land(spark, wave, RUNS, landing)
        stream = spark.readStream.schema(RUNS).parquet(landing)
        jobs.start_state_upsert(stream, table, ck).awaitTermination()
    got = {r.dag_id: (r.run_id, r.state) for r in jobs.state_table(spark, table).collect()}
    assert got == {"d": (2, "success"), "e": (4, "running")}


def forget_last_commit(checkpoint: str) -> None:
    """Make the stream replay its last batch, as after a crash before the commit.

    Removes only the newest commit marker (and its checksum) of a checkpoint
    this test created.
    """
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def test_replayed_batches_change_nothing(spark, scratch_dir):
    runs_in, lines_in, rows_in = (os.path.join(scratch_dir, d) for d in ("runs", "lines", "rows"))
    state_table, total, top = (os.path.join(scratch_dir, d) for d in ("table", "total", "top"))
    ck = {name: os.path.join(scratch_dir, f"ck_{name}") for name in ("state", "total", "top")}
    schema_b = ("sno bigint, show_name string, release_year int, seasons int, language string, "
                "genre string, imdb_score string, age_rating string")

    def run_all():
        jobs.start_state_upsert(spark.readStream.schema(RUNS).parquet(runs_in), state_table,
                                ck["state"]).awaitTermination()
        jobs.start_word_total(spark.readStream.schema("value string").parquet(lines_in),
                              ck["total"], total).awaitTermination()
        jobs.start_top_rows(spark.readStream.schema(schema_b).parquet(rows_in), CATALOG_B, top,
                            ck["top"]).awaitTermination()

    later = T0 + dt.timedelta(hours=1)
    waves = [
        ([(1, "d", "t", T0, 1, "running", T0)], [("a b",)],
         [(i, f"s{i}", 2000, 1, "en", "g", "5", "7+") for i in range(20)]),
        ([(2, "d", "t", T0, 1, "success", later)], [("c d e",)],
         [(100, "best", 2000, 1, "en", "g", "9", "7+")]),
    ]
    for runs_rows, lines_rows, catalog_rows in waves:
        land(spark, runs_rows, RUNS, runs_in)
        land(spark, lines_rows, "value string", lines_in)
        land(spark, catalog_rows, schema_b, rows_in)
        run_all()
    for checkpoint in ck.values():
        forget_last_commit(checkpoint)
    run_all()

    assert [(r.run_id, r.state) for r in jobs.state_table(spark, state_table).collect()] == [(2, "success")]
    assert jobs.word_total(spark, total).first().total_words == 2 + 3
    report = jobs.current_report(spark, [(top, CATALOG_B)])
    assert report.count() == 15
    assert report.where(F.col("show_name") == "best").count() == 1


def test_status_events_with_bounded_copy_delay(spark, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, d) for d in ("in", "out", "ck"))
    rec = (7, "d", "t", T0, 1, "success", T0)
    for wave in ([rec, (9, "d", "u", T0, 1, "failed", T0)], [rec]):
        land(spark, wave, RUNS, landing)
        stream = spark.readStream.schema(RUNS).parquet(landing)
        jobs.start_status_events(stream, "app", out, ck, max_copy_delay="3650 days").awaitTermination()
    assert sorted(e.run_id for e in spark.read.parquet(out).collect()) == [7, 9]


def test_superseded_state_versions(spark, scratch_dir):
    landing, table, ck = (os.path.join(scratch_dir, d) for d in ("in", "table", "ck"))
    for wave in ([(1, "d", "t", T0, 1, "queued", T0)], [(2, "d", "t", T0, 1, "running", T0)]):
        land(spark, wave, RUNS, landing)
        jobs.start_state_upsert(spark.readStream.schema(RUNS).parquet(landing), table, ck).awaitTermination()
    old = [tuple(r) for r in jobs.superseded_state_versions(spark, table).collect()]
    assert old == [("2025-03", 0)]
    assert [r.state for r in jobs.state_table(spark, table).collect()] == ["running"]
