"""What the pipeline keeps, on a small table with cases planted for each stage.  All texts and insults are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from showreel.llm.token_ids import vocabulary_path

WORDS = [a + b for a in "riv sto lam qui gar pap win sil mor let bri clo mar tab mus".split() for b in "er ne ip et den or dow ver ning ter ge ud ket le ic".split()]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, toxicity_score string"


def _prose(rng, n, per_line=12):
    words = [rng.choice(WORDS) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + per_line]) for i in range(0, n, per_line))


def _insulted(rng, text):
    words = text.split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(["blorgface", "snivelwit"]))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(9)
    texts = {i: _prose(rng, 150) for i in range(200)}
    toxic = {i for i in texts if i % 5 == 0}
    texts |= {i: _insulted(rng, texts[i]) for i in toxic}
    item, passage = _prose(rng, 30, 30), _prose(rng, 70)
    texts[301] = f"{_prose(rng, 100)}\n{passage}\n{_prose(rng, 60)}"
    texts[302] = (own := _prose(rng, 90)) + "\n" + passage  # loses the passage
    texts[303] = _prose(rng, 400, 5)
    texts[304] = " ".join(texts[303].split()[:-1])  # near copy on one line, so that line dedup leaves it
    texts[305] = f"{_prose(rng, 80)} {item} {_prose(rng, 80)}"  # holds a benchmark item
    texts[306], texts[307] = None, ""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "x", len(t or ""), "old") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts | {302: own}, toxic | {304, 305, 307}


def test_exactly_the_planted_documents_go(spark, corpus):
    folder, texts, gone = corpus
    pieces = corpus_pipeline.run(spark, folder).select("doc_id", "start", "ids").collect()
    assert {r.doc_id for r in pieces} == set(texts) - gone
    plain = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    for key in (1, 301, 302, 306):
        ids = np.frombuffer(b"".join(r.ids for r in sorted(pieces, key=lambda r: r.start) if r.doc_id == key), "<u4").tolist()
        assert ids == [*plain.encode(texts[key] or "", add_special_tokens=False).ids, 1]


def test_stages_keep_columns_and_take_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, corpus[0])
        assert found.schema.names == docs.columns and found.filter(F.col("toxicity_score") != "old").count() == 0
        assert stage(spark, docs.limit(0), corpus[0]).count() == 0
