"""Copied word sequences against a search over all windows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from showreel.llm import copied_spans


def _expected(rows, n):
    """Texts left and words removed, by a plain pass over the windows in order of key, text and start."""
    seen, out = set(), []
    for key, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1])):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - n + 1):
            window = tuple(words[i : i + n])
            if window in seen:
                gone[i : i + n] = [True] * n
            seen.add(window)
        out.append((key, " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone)))
    return out + [(None, " ".join((t or "").split()), len((t or "").split()), 0) for k, t in rows if k is None]


def _texts(rng):
    words = [f"w{i}" for i in range(300)]
    common = [rng.choice(words) for _ in range(12)]  # a phrase that stands everywhere, among other words
    passages = [[rng.choice(words) for _ in range(rng.randrange(5, 80))] for _ in range(12)]
    for i in range(250):
        parts = [[rng.choice(words) for _ in range(rng.randrange(40))]]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += [p[a:] if rng.random() < 0.5 else p, common, [rng.choice(words) for _ in range(rng.randrange(9))]]
        yield rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)


@pytest.mark.parametrize("window_words, share", [(20, 1 / 20_000), (20, 1 / 200), (7, 1 / 300)])
def test_copied_words_go_as_by_a_search_over_all_windows(spark, window_words, share):
    rng = random.Random(window_words)
    texts = list(_texts(rng))
    rows = list(enumerate(texts)) + [(300 + i, texts[5]) for i in range(60)]
    rows += [(400, None), (401, ""), (402, " \n"), (403, "ha " * 500), (404, "ha\n" * 30), (405, "é\x1cü " * 25), (None, texts[5]), (None, None), (7, texts[9]), (7, texts[7]), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = copied_spans.drop_copied_spans(docs, window_words, share)
    assert sorted((tuple(r)[:4] for r in found.collect()), key=str) == sorted(_expected(rows, window_words), key=str)


def test_spans_name_their_source(spark):
    passage = " ".join(f"p{i}" for i in range(50))
    docs = spark.createDataFrame([("a", f"x y {passage} z"), ("b", f"u {passage} v w")], "doc_id string, text string")
    found = {r.doc_id: r for r in copied_spans.drop_copied_spans(docs).collect()}
    assert [tuple(s) for s in found["b"].spans] == [(1, 51, "a", 2)] and found["b"].text == "u v w"
    assert found["a"].spans == [] and copied_spans.drop_copied_spans(docs.limit(0)).count() == 0


def test_phrases_and_their_shares(spark):
    texts = spark.createDataFrame([("so it is said here once more today and",)] * 50 + [(" ".join(f"w{i}{k}" for k in range(40)),) for i in range(50)], "text string")
    frequent = copied_spans.frequent_phrases(texts, 20, 0.01)
    words, _ = copied_spans.word_hashes(pa.array(["so it is said here once more today and"]))
    assert set(copied_spans.run_hashes(words, 8)) <= set(frequent) and len(frequent) < 30


def test_run_hashes_depend_on_the_run_alone():
    words = np.random.default_rng(1).integers(0, 5, 4000).astype(np.uint64)
    for n in (1, 3, 8, 20):
        hashes = copied_spans.run_hashes(words, n)
        runs = [tuple(words[i : i + n].tolist()) for i in range(len(words) - n + 1)]
        assert len(hashes) == len(runs) and len(set(zip(hashes.tolist(), runs))) == len(set(runs)) == len(set(hashes.tolist()))
    assert len(copied_spans.run_hashes(words[:5], 8)) == 0
