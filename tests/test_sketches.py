"""Sketch-based queries against exact counts on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from showreel.plans import text


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_distinct_estimate_within_five_percent(request, spark, which):
    folder = request.getfixturevalue(which)
    exact = text.distinct_word_count(spark, folder).first()[0]
    est = text.approx_distinct_word_count(spark, folder).first()[0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_frequent_words_bounds(request, spark, which):
    folder = request.getfixturevalue(which)
    freq = text.word_frequencies(spark, folder)
    total = freq.agg(F.sum("n")).first()[0]
    exact = {r.token: r.n for r in freq.collect()}
    got = {r.token: r.est_count for r in text.approx_frequent_words(spark, folder).collect()}
    must = {w for w, c in exact.items() if c >= 0.001 * total}
    assert must <= set(got)
    for word, est in got.items():
        assert exact[word] >= 0.0005 * total
        assert abs(est - exact[word]) <= 0.01 * exact[word]


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_duration_percentiles_within_rank_error(request, spark, which):
    import duckdb

    from showreel.plans import runs

    folder = request.getfixturevalue(which)
    got = {(r.dag_id, r.task_id): r for r in runs.run_duration_percentiles(spark, folder).collect()}
    con = duckdb.connect()
    durations = con.execute(
        f"""
        SELECT dag_id, task_id, list(secs ORDER BY secs) FROM (
          SELECT DISTINCT run_id, dag_id, task_id,
                 epoch_us(end_ts) / 1e6 - epoch_us(start_ts) / 1e6 AS secs
          FROM read_parquet('{folder}/task_runs.parquet')
          WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL)
        GROUP BY 1, 2
        """
    ).fetchall()
    assert len(got) == len(durations)
    for dag, task, values in durations:
        row = got[(dag, task)]
        assert row.n_attempts == len(values)
        for q, est in ((0.5, row.p50_seconds), (0.95, row.p95_seconds)):
            # The estimate is a real duration whose rank is within 1% of the target.
            assert est in [round(v, 6) for v in values] or any(abs(est - v) < 1e-6 for v in values)
            rank = sum(v <= est + 1e-9 for v in values)
            assert abs(rank - q * len(values)) <= 0.01 * len(values) + 1
