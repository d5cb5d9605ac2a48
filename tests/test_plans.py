"""Physical plans: top-k without a full sort, partial aggregation, pruned scans, no Python."""

from __future__ import annotations

import contextlib
import io

from showreel.plans import catalogs, runs, text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_report_is_two_top_k_over_pruned_scans(spark, tables):
    p = plan(catalogs.top_shows_report(spark, tables))
    assert p.count("TakeOrderedAndProject") == 2
    assert "Exchange rangepartitioning" not in p
    assert "ReadSchema: struct<sno:bigint,show_name:string,imdb_score:string>" in p


def test_per_language_top_limits_groups_before_the_shuffle(spark, tables):
    p = plan(catalogs.catalog_b_top_per_language(spark, tables))
    # Plans print top-down: the partial limit sits below (runs before) the exchange.
    assert p.index("WindowGroupLimit") < p.index("Exchange hashpartitioning")
    assert p.index("Exchange hashpartitioning") < p.index(", Partial")


def test_counts_use_partial_aggregation(spark, tables):
    for df in (
        catalogs.catalog_a_copies(spark, tables),
        text.word_frequencies(spark, tables),
        text.word_count_per_file(spark, tables),
        runs.task_state_latest(spark, tables),
    ):
        p = plan(df)
        assert "partial_" in p, p


def test_event_state_filter_reaches_the_scan(spark, tables):
    p = plan(runs.run_status_events(spark, tables))
    assert "PushedFilters: [In(state, [failed,success])]" in p


def test_no_python_evaluation_in_any_table_query(spark, tables):
    for query in (
        catalogs.top_shows_report, catalogs.catalog_b_sorted, catalogs.rating_quality_report,
        text.word_count, text.line_tokens, text.approx_frequent_words,
        text.approx_distinct_word_count, runs.run_status_events, runs.run_outcome_counts,
    ):
        p = plan(query(spark, tables))
        assert not any(node in p for node in PYTHON_NODES), query.__name__
