"""Repeated passages of little more than the words asked for, in lines of any length.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from showreel.llm.line_dedup import drop_repeated_passages


def _lines(rng, n_words, shortest, longest):
    lines = []
    while n_words > 0:
        n = min(n_words, rng.randint(shortest, longest))
        lines.append(" ".join(f"{rng.choice('abcdefgh')}{rng.randrange(4000)}" for _ in range(n)))
        n_words -= n
    return lines


@pytest.mark.parametrize("shortest, longest", [(1, 4), (1, 12), (3, 12), (9, 30)])
def test_nearly_all_passages_are_found(spark, shortest, longest):
    rng = random.Random(longest)
    passages = [_lines(rng, rng.randint(50, 60), shortest, longest) for _ in range(200)]
    own = [[_lines(rng, rng.randint(5, 60), shortest, longest) for _ in range(2)] for _ in range(400)]
    texts = [[*own[i][0], *passages[i % 200], *own[i][1]] for i in range(400)]
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    left = {r.doc_id: r.text.split("\n") for r in drop_repeated_passages(docs).collect()}
    assert all(left[i] == texts[i] for i in range(200))
    found = [left[i] == own[i][0] + own[i][1] for i in range(200, 400)]
    assert all(f or left[i] == texts[i] for i, f in enumerate(found, 200))  # never a part of one
    assert sum(found) >= 180
