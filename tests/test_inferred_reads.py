"""Reads that infer names and types, and outputs published in versions."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from showreel.operators.tokens import frequent_words
from showreel.sources.files import read_json, write_json
from showreel.streaming import jobs
from showreel.streaming.versions import latest, publish


def test_inferred_json_keeps_scores_numeric(spark, scratch_dir):
    df = spark.createDataFrame([("NaN", 8.5, 1), ("7", math.nan, 2), ("x", None, 3)], "name string, score double, n long")
    write_json(df, f"{scratch_dir}/json")
    back = read_json(spark, f"{scratch_dir}/json")
    assert dict(back.dtypes) == dict(df.dtypes)
    assert {(r.n, r.name, str(r.score)) for r in back.collect()} == {(1, "NaN", "8.5"), (2, "7", "nan"), (3, "x", "None")}


def test_latest_skips_an_unfinished_version(spark, scratch_dir):
    root = f"{scratch_dir}/out"
    assert latest(spark, root) is None
    for version in (2, 9, 10):
        publish(spark.range(version), root, version)
    os.rename(f"{root}/v=000000000010/_SUCCESS", f"{root}/v=000000000010/_started")
    assert latest(spark, root).count() == 9 and latest(spark, root, before=9).count() == 2


def test_state_table_reads_only_the_newest_version_of_each_month(spark, scratch_dir):
    rows = [(i, "d", "t", f"2025-0{1 + (v + m) % 3}", v) for i, (v, m) in enumerate((v, m) for v in range(5) for m in range(2))]
    table = spark.createDataFrame(rows, "run_id long, dag_id string, task_id string, logical_month string, v int")
    table.write.partitionBy("logical_month", "v").parquet(f"{scratch_dir}/table")
    found = jobs.latest_month_versions(spark.read.parquet(f"{scratch_dir}/table"))
    newest = {month: max(r[4] for r in rows if r[3] == month) for month in {r[3] for r in rows}}
    assert {(r.logical_month, r.v) for r in found.collect()} == set(newest.items())
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in scan and "PartitionFilters: [((" in scan


def test_frequent_words_among_very_many_distinct_ones(spark):
    n = 3_000_000
    rare = F.concat(F.lit("w"), F.col("id"))
    word = F.when(F.col("id") % 10 == 0, "often").when(F.col("id") % 800 == 1, "seldom").otherwise(rare)
    found = {r.token: r.est_count for r in frequent_words(spark.range(n).select(word.alias("value"))).collect()}
    assert found.keys() == {"often", "seldom"}
    assert abs(found["often"] - n / 10) <= n / 1000 and abs(found["seldom"] - n / 800) <= 0.01 * n / 800
