"""Joins by name and comparisons of deliveries, on listings and files made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from math import log

from showreel.operators.runs import dashboard, incidents
from showreel.operators.tokens import telling_words
from showreel.plans import text
from showreel.plans.deliveries import delivered_shows, delivery_gaps
from showreel.plans.feed_catalog import checked_by_header

A = "Titles string, Year int, Rating string, IMDB_Rating double, Netflix int"
B = "sno bigint, show_name string, release_year int, seasons int, language string, genre string, imdb_score string, age_rating string"


def _words(name):
    return frozenset(re.findall(r"\w+", name.replace("_", " ")))


def _catalogs(spark, folder, a, b):
    spark.createDataFrame([(t, 2000, "7+", s, 1) for t, s in a], A).write.parquet(f"{folder}/catalog_a.parquet")
    rows = [(i, n, 2000, 1, "en", g, s, "7+") for i, (n, g, s) in enumerate(b)]
    spark.createDataFrame(rows, B).write.parquet(f"{folder}/catalog_b.parquet")


def test_gaps_between_deliveries(spark, scratch_dir):
    head = "Titles,Year,Rating,IMDB_Rating,Netflix\n"
    files = {
        "feeds/a/x/1.csv": head + "A,1,,8,1\nB,1,,8,1\n b,1,,8,1\nC,1,,n.a.,1\n",
        "feeds/a/x/2.csv": "imdb_rating,TITLES\r\n8,b\r\n",
        "feeds/a/x/3.csv": head,
        "feeds/a/x/4.csv": head + "A,1,,8,1\n",
        "feeds/a/y/1.csv": head + "A,1,,8,1\nB,1,,8,1\n",
        "feeds/a/y/2.csv": "Name\nA\n",
        "feeds/b/x/1.csv": "Name of the show,IMDb rating\n\"A, b\",1\n",
        "feeds/b/x/2.csv": "Name of the show,IMDb rating\n\"A, B \",2\nnew,\n",
    }
    for name, content in files.items():
        path = os.path.join(scratch_dir, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as f:
            f.write(content)
    found = sorted(tuple(r) for r in delivery_gaps(*delivered_shows(spark, scratch_dir)).collect())
    assert found == [
        ("feeds/a/x/2.csv", "feeds/a/x/1.csv", 2, 1, 1, False),
        ("feeds/a/x/3.csv", "feeds/a/x/2.csv", 1, 0, 1, False),
        ("feeds/a/y/2.csv", "feeds/a/y/1.csv", 2, 0, 2, True),
    ]


def test_dashboard_and_incidents_of_one_task(spark):
    day = [dt.datetime(2025, 1, 30) + dt.timedelta(days=i) for i in range(7)]
    states = ["success", "failed", "skipped", "failed", "success", "failed", "running"]
    rows = [(i, "d", "t", t, 1, s, t) for i, (t, s) in enumerate(zip(day, states))]
    rows += [(20, "d", "t", day[1], 0, "success", day[6]), (21, "d", "u", day[6], 1, "success", day[6])]  # an earlier try, another task
    runs = spark.createDataFrame(rows, "run_id bigint, dag_id string, task_id string, logical_ts timestamp_ntz, try_number int, state string, logged_at timestamp_ntz")
    assert [tuple(r)[2:] for r in incidents(runs).orderBy("first_failed").collect()] == [(day[1], day[3], 2, day[4]), (day[5], day[5], 1, None)]
    board = dashboard(runs).first()
    assert (board.runs_success, board.runs_failed, board.runs_running, board.last_run) == (3, 3, 1, day[6])
    assert (board.last_running, board.last_success, board.last_failed) == (1, 1, 0)


def test_keywords_tell_files_apart(spark, scratch_dir):
    lines = [("a", "the the river"), ("a", "river stone"), ("b", "the lamp"), ("b", ""), ("c", "the")]
    rows = [(i, f, i, v) for i, (f, v) in enumerate(lines)]
    spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string").write.parquet(f"{scratch_dir}/corpus_lines.parquet")
    found = text.file_keywords(spark, scratch_dir).collect()
    best = {r.file_name: r.token for r in found if r["rank"] == 1}
    assert best["a"] == "river" and best["b"] == "lamp"


def test_lines_and_headers_of_deliveries_are_parsed_once(spark, capsys):
    lines = spark.createDataFrame([("x.csv", 1, "a", "b")], "file_name string, line_no int, line string, first_line string")
    checked_by_header(lines, "Titles", "IMDB_Rating").where("not rejected and reason is null").explain()
    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 2
    assert "transform(regexp_extract_all(line" not in plan  # only the fields in use are unquoted


def test_lines_are_dealt_into_bounded_parts_before_words_are_counted(spark, capsys):
    telling_words(spark.createDataFrame([("x", "a b")], "file_name string, value string"), 10).explain()
    assert "REBALANCE" in capsys.readouterr().out


def test_words_of_lines_are_counted_once(spark, capsys):
    telling_words(spark.createDataFrame([("x", "a b")], "file_name string, value string"), 10).explain()
    assert capsys.readouterr().out.count("Generate") == 1


def test_telling_words_of_unnamed_files_null_and_repeated_lines(spark):
    lines = [("x", "a a b"), ("x", "a a b"), ("x", None), ("y", "b  c"), ("y", ""), (None, "b c"), ("z", " ")]
    found = telling_words(spark.createDataFrame(lines, "file_name string, value string"), 10).collect()
    tells = round(log(3 / 2), 6)  # an unnamed file holds words, but isn't one of the three that are told apart
    assert sorted(map(tuple, found), key=str) == sorted(
        [("x", 1, "a", 4, round(4 * log(3), 6)), ("x", 2, "b", 2, 0.0), ("y", 1, "c", 1, tells), ("y", 2, "b", 1, 0.0), (None, 1, "c", 1, tells), (None, 2, "b", 1, 0.0)],
        key=str,
    )
