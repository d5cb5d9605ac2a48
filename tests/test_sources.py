"""Readers, writers and feed validation on files written here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from showreel.plans.catalogs import CATALOG_A, CATALOG_B
from showreel.plans.jobs import Stage, extract_top, read_stage, unify
from showreel.sources.files import read_csv, read_json, read_report_csv, write_csv, write_json


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_quoted_field_with_doubled_quotes_in_crlf_file(spark, scratch_dir):
    write(f"{scratch_dir}/q/f.csv", 'a,b\r\n1,"say ""hi"", ok"\r\n')
    rows = read_csv(spark, f"{scratch_dir}/q").collect()
    assert [tuple(r) for r in rows] == [(1, 'say "hi", ok')]


def test_csv_round_trip_keeps_null_empty_spaces_and_quotes(spark, scratch_dir):
    rows = [(None, 1.5), ("", None), (' lead, "q" ', 2.0), ("ünï", 0.1), ("\\N", 3.0),
            ("\\", 4.0), ("\\\\x", 5.0), ("two\nlines", 6.0)]
    df = spark.createDataFrame(rows, "show_name string, imdb_rating double")
    path = f"{scratch_dir}/r"
    write_csv(df, path, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = read_report_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_overwrite_replaces_earlier_output(spark, scratch_dir):
    df = spark.range(5).withColumn("s", F.col("id").cast("string"))
    for writer, reader in ((write_json, lambda p: read_json(spark, p, df.schema)),
                           (write_csv, lambda p: read_report_csv(spark, p, df.schema))):
        path = f"{scratch_dir}/{writer.__name__}"
        writer(df, path)
        writer(df.limit(2), path)
        assert reader(path).count() == 2


def test_json_stage_ignores_stray_files_and_keeps_types(spark, scratch_dir):
    df = spark.createDataFrame([(1, None), (2, None)], "a bigint, b int")
    path = f"{scratch_dir}/stage"
    write_json(df, path)
    write(f"{path}/note.txt", "not json\n")
    back = read_json(spark, path, df.schema)
    assert back.schema == df.schema
    assert sorted(tuple(r) for r in back.collect()) == [(1, None), (2, None)]


# A made-up feed file for the test, with deliberately broken lines.
FEED_A = (
    "Titles,Year,Rating,IMDB_Rating,Netflix\r\n"
    "Plain,2001,7+,8.5,1\r\n"
    '"Quoted, title",2002,16+,N/A,0\r\n'
    '"Say ""hi""",,18+,,1\r\n'
    "\r\n"
    '"Broken"x,2003,7+,8,1\r\n'
    "Short,2004,7+,8\r\n"
    "Bad year,20l9,7+,8,1\r\n"
    "Bad score,2005,7+,8,4,1\r\n"
    " Spaced ,+7,all,-1e1,0"
)


def test_unify_fails_on_missing_stage_and_keeps_old_report(spark, scratch_dir):
    a = spark.createDataFrame(
        [("t", 2000, "7+", 9.0, 1)],
        "Titles string, Year int, Rating string, IMDB_Rating double, Netflix int",
    )
    stage = extract_top(a, CATALOG_A, f"{scratch_dir}/stage_a")
    assert read_stage(spark, stage).count() == 1
    report = f"{scratch_dir}/report"
    assert unify(spark, [stage], report).count() == 1
    missing = Stage(f"{scratch_dir}/nope", stage.schema, CATALOG_B.parsed())
    with pytest.raises(Exception):
        unify(spark, [stage, missing], report)
    assert read_report_csv(spark, report, "show_name string, imdb_rating double, source string").count() == 1


def test_staged_rerun_replaces_stages_and_report(spark, scratch_dir):
    from showreel.plans.jobs import staged_report

    schema = "Titles string, Year int, Rating string, IMDB_Rating double, Netflix int"
    first = spark.createDataFrame([("old", 2000, "7+", 9.0, 1)], schema)
    second = spark.createDataFrame([("new", 2001, "7+", 8.0, 0), ("new2", 2002, "7+", None, 1)], schema)
    work = f"{scratch_dir}/work"
    assert [r.show_name for r in staged_report(spark, [(first, CATALOG_A)], work).collect()] == ["old"]
    again = staged_report(spark, [(second, CATALOG_A)], work)
    assert sorted(tuple(r) for r in again.collect()) == [
        ("new", 8.0, "Netflix"), ("new2", None, "Netflix")
    ]


def test_report_path_must_not_be_a_stage(spark, scratch_dir):
    schema = "Titles string, Year int, Rating string, IMDB_Rating double, Netflix int"
    df = spark.createDataFrame([("t", 2000, "7+", 9.0, 1)], schema)
    stage = extract_top(df, CATALOG_A, f"{scratch_dir}/stage")
    with pytest.raises(ValueError):
        unify(spark, [stage], f"{scratch_dir}/stage/")
    assert read_stage(spark, stage).count() == 1


def test_unify_with_an_empty_stage_and_an_unrated_stage(spark, scratch_dir):
    schema = "Titles string, Year int, Rating string, IMDB_Rating double, Netflix int"
    rows = spark.createDataFrame([("t", 2000, "7+", None, 1), ("u", 2001, "7+", float("nan"), 0)], schema)
    empty = extract_top(rows, CATALOG_A, f"{scratch_dir}/empty", k=0)
    unrated = extract_top(rows, CATALOG_A, f"{scratch_dir}/unrated")
    report = unify(spark, [empty, unrated], f"{scratch_dir}/report")
    assert report.columns == ["show_name", "imdb_rating", "source"]
    assert sorted(tuple(r) for r in report.collect()) == [("t", None, "Netflix"), ("u", None, "Netflix")]


def test_first_tokens_do_not_depend_on_line_order(spark, scratch_dir):
    from showreel.plans.text import first_tokens

    rows = [(i, f"f{i % 3}.txt", i, f"w{i} x{i}") for i in range(40)]
    folder = f"{scratch_dir}/tables"
    df = spark.createDataFrame(rows, "line_id long, file_name string, line_no int, value string")
    df.orderBy(F.rand(7)).repartition(5).write.parquet(f"{folder}/corpus_lines.parquet")
    got = [(r.file_name, r.line_no, r.pos, r.token) for r in first_tokens(spark, folder).collect()]
    want = sorted(
        [(f, n, p, t) for _, f, n, v in rows for p, t in enumerate(v.split(" "))]
    )[:10]
    assert got == want
