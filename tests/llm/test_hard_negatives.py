"""Hard negatives against a search in whole numbers over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from showreel.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, rank int"


def _expected(rows, n_positives=5, n_negatives=3):
    used = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, _ in rows if y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    for a, u, label in used:
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(u, v)), i, y) for i, v, y in used if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            near = [s for s in scored if s[2] != label and -50 * p <= -100 * s[0] <= -95 * p][:n_negatives]
            yield from ((a, positive, k, i, -p, -s) for k, (s, i, _) in enumerate(near, 1))


def test_negatives_equal_a_search_over_all_rows(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(0, 1, (6, 12))
    rows = [(int(i), [float(x) for x in np.round(centers[i % 6] + rng.normal(0, 0.8, 12), 1)], "abcd"[i % 4], 0) for i in rng.permutation(300)]
    rows += [(400, [float("nan")] * 12, "a", 0), (410, None, "a", 0), (420, [1.0, None], "b", 0), (430, [1.0] * 12, None, 0), (440, [0.5, 0.25], "b", 0), (450, [1.0, float("inf")], "b", 0), (460, [], "c", 0)]
    rows += [(500 + i, rows[0][1], "abcd"[i % 4], 0) for i in range(40)]  # the same vector again and again
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected = sorted(_expected(rows))
    assert len(expected) > 300
    for block in (20_000, 7):
        found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, block_anchors=block)
        assert sorted(map(tuple, found.collect())) == expected


@pytest.mark.parametrize("dimensions, most", [(1, 10), (64, 900), (1024, 30_000)])
def test_scores_are_exact(dimensions, most):
    rng = np.random.default_rng(dimensions)
    a, b = (rng.integers(-most, most + 1, (9, dimensions)) for _ in range(2))
    a[0], b[0], b[1] = most, most, -most
    primes = hard_negatives.primes_for(dimensions, dimensions * most**2)
    assert (hard_negatives.exact_scores(*(hard_negatives.residues(x, primes) for x in (a, b)), primes) == a @ b.T).all()


def test_empty_tables_and_huge_components(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, F.col("vec_id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(10, [1.0], "a", 0), (10, [2.0], "a", 0), (None, [1.0], "a", 0)], SCHEMA)
    assert hard_negatives.mine_hard_negatives(alone, F.col("vec_id") % 10 == 0).count() == 0
    with pytest.raises(ValueError):
        hard_negatives.mine_hard_negatives(spark.createDataFrame([(1, [1e9], "a", 0)], SCHEMA), F.col("vec_id") % 10 == 0)
