"""The string kernel, other scripts, and held-out accuracy.  All texts and insults are made up for the tests."""

from __future__ import annotations

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showreel.llm import toxicity

LATIN = "river stone lamp quiet garden paper window silver morning letter".split(), ["blorgface", "snivelwit"]
CYRILLIC = "река камень лампа тихий садовый бумага окошко серебро утренний письмо".split(), ["дурнохвост", "Гнусолоб"]
CJK = "河流 石頭 燈光 安靜 花園 紙張 窗戶 銀色 早晨 信件".split(), ["笨蛋鬼", "臭傻瓜"]


def _texts(words, insults, n, seed):
    rng, toxic = random.Random(seed), np.arange(n) % 4 == 0
    texts = []
    for bad in toxic:
        text = [rng.choice(words) for _ in range(rng.randrange(5, 80))]
        for _ in range(bad * rng.randrange(1, 4)):
            text.insert(rng.randrange(len(text)), rng.choice(insults))
        texts.append(" ".join(text))
    return texts, toxic


@pytest.mark.parametrize("words, insults", [LATIN, CYRILLIC, CJK])
def test_insults_are_found_in_any_script(words, insults):
    model = toxicity.train(*_texts(words, insults, 300, 1))
    texts, toxic = _texts(words, insults, 300, 2)
    assert ((model.probabilities(pa.array(texts)) >= 0.5) == toxic).mean() > 0.97


def _sequences(word):
    """Weights of the four-letter sequences of a word between its ends, scaled to one, by their definition."""
    word = "{" + word + "{"
    found = {}
    for at in combinations(range(len(word)), 4):
        if at[-1] - at[0] < 9:
            key = "".join(word[i] for i in at)
            found[key] = found.get(key, 0) + 0.5 ** (at[-1] - at[0] - 3)
    norm = sum(0.25 ** (at[-1] - at[0] - 3) for at in combinations(range(len(word)), 4) if at[-1] - at[0] < 9) ** 0.5
    return {k: v / norm for k, v in found.items()}


def test_kernel_equals_its_definition():
    words, marks = ["grumble", "grxumble", "tumble", "lamp", "ab"], ["grumble", "lamp"]
    sequences = sorted({s for w in marks for s in _sequences(w)})
    codes = {s: int(sum((ord(c) - 96) * 28**i for i, c in enumerate(reversed(s)))) for s in sequences}
    columns, landmarks = np.zeros(28**4, np.int32), np.zeros((len(sequences) + 1, 2), np.float32)
    for i, s in enumerate(sequences, 1):
        columns[codes[s]] = i
        landmarks[i] = [_sequences(w).get(s, 0) for w in marks]
    expected = [[sum(v * _sequences(m).get(s, 0) for s, v in _sequences(w).items()) ** toxicity._POWER for m in marks] for w in words]
    assert toxicity._kernel(words, landmarks, columns) == pytest.approx(np.array(expected), abs=1e-4)


def test_kernel_with_many_landmarks_takes_little_memory():
    columns = np.arange(28**4, dtype=np.int32) % 3000
    landmarks = np.random.default_rng(1).random((3000, 64), np.float32)
    toxicity._kernel(["abcdefghij"], landmarks, columns)
    tracemalloc.start()
    toxicity._kernel(["abcdefghij"] * 2000, landmarks, columns)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6


def test_null_empty_and_repeated_texts():
    texts, toxic = _texts(*LATIN, 200, 6)
    scores = toxicity.train(texts, toxic).probabilities(pa.array([None, "", texts[0], "   ", texts[0], "?!"]))
    assert scores[0] == scores[1] and scores[2] == pytest.approx(scores[4]) and scores[2] > 0.5 > scores.take([0, 3, 5]).max()


def test_fitting_on_tables(spark):
    texts, toxic = _texts(*LATIN, 200, 3)
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "x" * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(t)) for i, t in enumerate(toxic)), (900, 0), (901, 1), (902, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs.withColumn("toxicity", F.lit("old")), toxicity.fit_toxicity(docs, labels))
    assert scored.columns == ["doc_id", "text", "toxicity"] and scored.count() == 202
    found = {r.doc_id: r.toxicity >= 0.5 for r in scored.collect()}
    assert np.mean([found[i] == t for i, t in enumerate(toxic)]) > 0.97
    nothing = toxicity.fit_toxicity(docs.limit(0), labels.limit(0))
    assert 0 < toxicity.with_toxicity(docs, nothing).agg(F.max("toxicity")).first()[0] < 0.5


def test_clean_sentences_are_sampled_evenly():
    texts, toxic = _texts(*LATIN, 400, 4)
    model = toxicity.train(texts, toxic, most_clean=500)
    texts, toxic = _texts(*LATIN, 200, 5)
    assert ((model.probabilities(pa.array(texts)) >= 0.5) == toxic).mean() > 0.95
