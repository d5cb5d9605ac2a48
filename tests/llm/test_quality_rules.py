"""Quality rules that reject bad texts and keep their promise for good ones.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from showreel.llm import quality


def _document(rng, bad):
    words = [f"w{rng.randrange(3000)}" for _ in range(60)]
    if bad:
        words = [w + rng.choice(["!!", " ##", " $$"]) for w in words]
    elif rng.random() < 0.006:
        words = [w.upper() for w in words]  # good, but like shouting
    return " ".join(words)


def test_rules_reject_bad_texts_and_few_good_ones(spark):
    rng = random.Random(11)
    rows = [(i, _document(rng, i % 5 == 0), "xy"[i % 3 == 0], int(i % 5 != 0)) for i in range(6000)]
    rows += [(9000 + i, rows[1][1], "few labels", 1) for i in range(800)]  # one text again and again
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    labels = docs.filter("doc_id < 4000 or doc_id >= 9000").select("doc_id", "quality")
    judged = quality.judge(docs, labels).join(docs.select("doc_id", "quality", "lang"), "doc_id")
    shares = {(r.lang, r.quality): r.kept for r in judged.groupBy("lang", "quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares["x", 0] == shares["y", 0] == 0
    assert shares["x", 1] >= 0.99 and shares["y", 1] >= 0.99 and shares["few labels", 1] == 1
    promised = {r.stratum: r.most for r in quality.proven_cutoffs(quality.measures(docs), labels).collect()}
    assert set(promised) == {"x", "y"}


def test_steps_only_tighten():
    reached = {}
    for rule, cutoff in quality.STEPS:
        assert cutoff < reached.get(rule, 2)
        reached[rule] = cutoff
    assert reached == {rule: min(cuts) for rule, cuts in quality.RULES.items()}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, "a"), (1, "", "x", "b"), (None, "one two", "x", "c")], "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (2, None)], "doc_id long, quality int")
    assert [tuple(r) for r in quality.judge(docs, labels).select("n_words", "base_failed", "kept").orderBy("n_words").collect()] == [(0, True, False)] * 2 + [(2, True, False)]
