"""The command line runs the staged report and the word count."""

from __future__ import annotations

import os

from showreel.__main__ import main
from showreel.sources.files import read_report_csv


def test_staged_report_from_the_command_line(spark, tables, scratch_dir):
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    assert main(["extract-top", "--feed", "a", "--input", f"{tables}/catalog_a.parquet",
                 "--stage", a, "--k", "10"]) == 0
    assert main(["extract-top", "--feed", "b", "--input", f"{tables}/catalog_b.parquet",
                 "--stage", b]) == 0
    report = os.path.join(scratch_dir, "report")
    assert main(["unify", "--stage-a", a, "--stage-b", b, "--report", report]) == 0
    rows = read_report_csv(spark, report, "show_name string, imdb_rating double, source string")
    assert rows.count() == 25
    assert len([f for f in os.listdir(report) if f.endswith(".csv")]) == 1


def test_word_count_from_the_command_line(scratch_dir, capsys):
    path = os.path.join(scratch_dir, "t.txt")
    with open(path, "w") as f:
        f.write("a b\n\n a  b \n")
    assert main(["word-count", "--input", path]) == 0
    assert "|          8|" in capsys.readouterr().out


def test_report_and_status_events_from_the_command_line(spark, tables, scratch_dir):
    work = os.path.join(scratch_dir, "work")
    assert main(["report", "--input-a", f"{tables}/catalog_a.parquet",
                 "--input-b", f"{tables}/catalog_b.parquet", "--work", work]) == 0
    report = read_report_csv(spark, f"{work}/report", "show_name string, imdb_rating double, source string")
    assert report.count() == 25
    out = os.path.join(scratch_dir, "events")
    assert main(["status-events", "--input", f"{tables}/task_runs.parquet",
                 "--application", "shows-report", "--output", out]) == 0
    events = spark.read.parquet(out)
    assert events.columns == ["run_id", "title", "text", "tags", "alert_type"]
    assert events.count() == events.select("run_id").distinct().count() > 0
