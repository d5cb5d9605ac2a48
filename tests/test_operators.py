"""Operators on small tables built here, including odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from showreel.functions import column, n_tokens, n_words, nan_to_null, parse_decimal, quote_name
from showreel.operators.conform import conform, project, tag_source, union_all
from showreel.operators.inspection import describe_schema, preview, truncate_cell
from showreel.operators.ranking import (
    limit_rows,
    number_rows,
    sort_desc,
    top_k,
    top_k_per_group,
    top_k_with_ties,
)
from showreel.operators.tokens import explode_tokens, total_tokens, total_words
from showreel.plans.catalogs import CATALOG_A, CATALOG_B, top_report


def test_top_k_breaks_ties_the_same_in_any_partitioning(spark):
    df = spark.createDataFrame([("c", 8.0), ("a", 9.0), ("b", 8.0)], "name string, score double")
    order = [F.col("score").desc_nulls_last(), F.col("name").asc()]
    for parts in (1, 2, 3):
        got = [r.name for r in top_k(df.repartition(parts), order, 2).collect()]
        assert got == ["a", "b"]


def test_row_counts_zero_and_negative(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    assert top_k(df, [F.col("x")], 0).count() == 0
    assert top_k(df, [F.col("x")], 0).columns == ["x"]
    assert top_k(df, [F.col("x")], 5).count() == 3
    assert limit_rows(df, 2).count() == 2
    with pytest.raises(ValueError):
        top_k(df, [F.col("x")], -1)
    with pytest.raises(ValueError):
        limit_rows(df, -1)


def test_text_scores_parse_or_become_null(spark):
    raw = ["9.5", "10.0", "N/A", "NaN", "", " 8 ", "8,4", "12.5", "\t7.1 ", "-1e1", ".5", None]
    df = spark.createDataFrame([(s,) for s in raw], "s string")
    got = [r[0] for r in df.select(parse_decimal(F.col("s"))).collect()]
    assert got == [9.5, 10.0, None, None, None, 8.0, None, 12.5, 7.1, -10.0, 0.5, None]


def test_nan_scores_rank_last_and_are_kept(spark):
    rows = [("x", float("nan")), ("y", None), ("z", 1.0), ("w", 9.0)]
    df = spark.createDataFrame(rows, "Titles string, IMDB_Rating double")
    order = [nan_to_null(F.col("IMDB_Rating")).desc_nulls_last(), F.col("Titles").asc()]
    assert [r.Titles for r in sort_desc(df, nan_to_null(F.col("IMDB_Rating")),
                                         [F.col("Titles")]).collect()] == ["w", "z", "x", "y"]
    assert [r.Titles for r in top_k(df, order, 4).collect()] == ["w", "z", "x", "y"]


def test_names_with_spaces_dots_and_backticks(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], ["S.no.", "Name of `the` show", "IMDb rating"])
    assert quote_name("a`b") == "`a``b`"
    out = conform(df, {"serial": "S.no.", "name": "Name of `the` show", "score": "IMDb rating"})
    assert out.collect()[0].asDict() == {"serial": 1, "name": "a", "score": 2.0}
    assert df.select(column("S.no.")).first()[0] == 1


def test_project_tag_and_union(spark):
    a = spark.createDataFrame([("x", 1.0)], "Titles string, IMDB_Rating double")
    p = project(a, ["Titles AS show_name", "IMDB_Rating AS imdb_rating"])
    assert p.columns == ["show_name", "imdb_rating"]
    t = tag_source(p, "Netflix")
    assert t.first().source == "Netflix"
    u = union_all(t, t)
    assert u.count() == 2


def test_same_title_in_both_catalogs_appears_twice(spark):
    a = spark.createDataFrame(
        [("Same", 2000, "7+", 9.0, 1)],
        "Titles string, Year int, Rating string, IMDB_Rating double, Netflix int",
    )
    b = spark.createDataFrame(
        [(1, "Same", 2000, 1, "English", "Drama", "9.0", "7+")],
        "sno bigint, show_name string, release_year int, seasons int, language string, "
        "genre string, imdb_score string, age_rating string",
    )
    rows = sorted(tuple(r) for r in top_report([(a, CATALOG_A), (b, CATALOG_B)]).collect())
    assert rows == [("Same", 9.0, "Netflix"), ("Same", 9.0, "Prime")]


def test_tokens_keep_empty_pieces(spark):
    lines = ["a b", "", " a  b ", "x\ty", "last"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert total_tokens(df).first()[0] == 2 + 1 + 5 + 1 + 1
    assert total_words(df).first()[0] == 2 + 0 + 2 + 1 + 1
    counts = [r[0] for r in df.select(n_tokens(F.col("value"))).collect()]
    assert counts == [2, 1, 5, 1, 1]
    assert [r[0] for r in df.select(n_words(F.col("value"))).collect()] == [2, 0, 2, 1, 1]
    exploded = explode_tokens(df.where(F.col("value") == " a  b "))
    assert [(r.pos, r.token) for r in exploded.collect()] == [
        (0, ""), (1, "a"), (2, ""), (3, "b"), (4, "")
    ]


def test_empty_corpus_counts_zero(spark):
    df = spark.createDataFrame([], "value string")
    assert total_tokens(df).first()[0] == 0
    assert total_words(df).first()[0] == 0


def test_top_k_with_ties_extends_to_the_cut(spark):
    scores = [10.0, 9.0, 9.0, 8.0, 8.0, 8.0, None, float("nan")]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(scores)], "id int, s double")
    got = sorted(r.id for r in top_k_with_ties(df, nan_to_null(F.col("s")), 4).collect())
    assert got == [0, 1, 2, 3, 4, 5]
    assert top_k_with_ties(df, nan_to_null(F.col("s")), 100).count() == 6
    assert top_k_with_ties(df, nan_to_null(F.col("s")), 0).count() == 0


def test_top_k_per_group_with_a_hot_group(spark):
    rows = [("hot", i, float(i % 7)) for i in range(5000)] + [("cold", 1, 1.0)]
    df = spark.createDataFrame(rows, "g string, id int, s double").repartition(7)
    out = top_k_per_group(df, ["g"], [F.col("s").desc(), F.col("id").asc()], 3)
    got = sorted((r.g, r["rank"], r.id) for r in out.collect())
    assert got == [("cold", 1, 1), ("hot", 1, 6), ("hot", 2, 13), ("hot", 3, 20)]


def test_number_rows_gives_positions_without_gaps(spark):
    rows = [(i, float(i % 13) if i % 5 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, s double").repartition(9)
    order = [F.col("s").desc_nulls_last(), F.col("id").asc()]
    got = [(r.id, r["rank"]) for r in number_rows(df, order).orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [rank for _, rank in got] == list(range(1, 2001))
    assert [i for i, _ in got] == [r[0] for r in want]


def test_preview_cuts_long_text(spark):
    df = spark.createDataFrame(
        [(2, "b" * 25, 1.5), (1, "ą" * 20, None), (3, None, 2.0)], "k int, t string, x double"
    )
    got = preview(df, n=2, width=20, order=[F.col("k")]).collect()
    assert [tuple(r) for r in got] == [(1, "ą" * 20, None), (2, "b" * 17 + "...", 1.5)]
    assert df.select(truncate_cell(F.col("t"), 3)).where(F.col("k") == 2).first()[0] == "bbb"


def test_describe_schema_lists_columns(spark):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    assert [tuple(r) for r in describe_schema(df).collect()] == [
        (0, "n", "int", True), (1, "s", "string", True)
    ]


def test_missing_input_fails_before_output(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        spark.read.parquet(os.path.join(scratch_dir, "missing"))
