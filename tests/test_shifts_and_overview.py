"""Task shifts, the catalog overview and stages of drifting types, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
import random
from collections import Counter, defaultdict

import pytest

from showreel.operators.runs import shifts
from showreel.plans.drifting_stage import staged_listings
from showreel.plans.overview import add_delivery, catalog_overview

B = "sno bigint, show_name string, release_year int, language string, genre string"


def test_planted_shift_is_found_across_months(spark):
    start, rows = dt.datetime(2025, 1, 1), []
    for i in range(120):  # a run a day; from the 81st on it takes ten times as long
        begun = start + dt.timedelta(days=i)
        took = (60 if i < 80 else 600) + i % 3
        rows += [(i, "d", "slower", "success", begun, begun + dt.timedelta(seconds=took))] * (1 + i % 2)
        rows.append((1000 + i, "d", "steady", "success", begun, begun + dt.timedelta(seconds=30)))
    rows += [(5000, "d", "once", "success", start, start + dt.timedelta(seconds=5)), (5001, "d", "slower", "failed", start, start + dt.timedelta(days=3))]
    rows += [(5002, "d", "slower", "success", start, None), (5003, "d", "slower", "success", start, start), (5004, "d", "slower", None, start, start)]
    runs = spark.createDataFrame(rows, "run_id long, dag_id string, task_id string, state string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    [r] = shifts(runs).collect()
    assert (r.task_id, r.shift_run, r.n_before, r.n_after) == ("slower", 80, 80, 40)
    assert r.seconds_before == pytest.approx(61, abs=0.1) and r.seconds_after == pytest.approx(601, abs=0.1) and 0.99 < r.explained <= 1


def test_overview_of_deliveries_equals_a_count_of_all_listings(spark, scratch_dir):
    rng = random.Random(5)
    rows = [
        (i, rng.choice([None, " ", *(f"Show {n}" for n in range(80)), "SHOW 1 "]), rng.choice([None, 1999, 2000, 2009]),
         rng.choice([None, "", "English", "english ", "Hindi"]), rng.choice([None, "", " ,", "Drama", "drama, Drama", "Crime, Drama"]))
        for i in range(400)
    ]
    root = os.path.join(scratch_dir, "overview")
    with pytest.raises(FileNotFoundError):
        catalog_overview(spark, root)
    for number, part in enumerate([rows[:150], rows[150:], [], []]):
        add_delivery(spark.createDataFrame(part, B), root, number)
    add_delivery(spark.createDataFrame([], B), root, 3)  # once more, as after a failure
    counts, shows = Counter(), defaultdict(set)
    for _, name, year, language, genre in rows:
        language = (language or "").strip().lower() or None
        genres = {g.strip().lower() for g in (genre or "").split(",")} - {""} or {None}
        decade = year and year // 10 * 10
        for by_l, by_g, by_d in itertools.product([False, True], repeat=3):
            for g in genres if by_g else [None]:
                cell = (by_l, by_g, by_d, language if by_l else None, g, decade if by_d else None)
                counts[cell] += 1
                shows[cell] |= {(name or "").strip().lower()} - {""}
    found = {tuple(r)[:6]: (r.n_listings, r.n_shows_est) for r in catalog_overview(spark, root).collect()}
    assert {cell: n for cell, (n, _) in found.items()} == counts
    assert all(abs(found[cell][1] - len(names)) <= 0.05 * len(names) for cell, names in shows.items())


def test_stage_of_drifting_types_is_read_without_loss(spark, scratch_dir):
    files = {
        "1.json": [{"sno": 1, "show_name": "A", "seasons": 2, "imdb_score": " 8.7 ", "genre": "Drama, Crime,,Drama"}, {"sno": 2, "show_name": "", "imdb_score": "N/A", "genre": ""}],
        "2.json": [{"sno": 3, "show_name": None, "seasons": "12", "imdb_score": 8.7, "genre": ["Drama", " Crime"]}, {"sno": 4, "seasons": "three", "imdb_score": 9, "genre": []}],
        "note.txt": ["not a listing"],
    }
    for name, rows in files.items():
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.writelines(json.dumps(row) + "\n" for row in rows)
    assert sorted(tuple(r) for r in staged_listings(spark, scratch_dir).collect()) == [
        (1, "A", 2, 8.7, ["Drama", "Crime", "Drama"]), (2, "", None, None, []), (3, None, 12, 8.7, ["Drama", "Crime"]), (4, None, None, 9.0, []),
    ]
