"""From raw documents to packed training sequences, in stages that each write a table.

Toxic documents go first, then passages that other documents hold, then near duplicates
(one document of each group stays), then documents that contain benchmark items; what is
left is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showreel.llm.decontamination import drop_contaminated
from showreel.llm.line_dedup import drop_repeated_passages
from showreel.llm.packing import pack_documents
from showreel.llm.simhash import drop_near_duplicates
from showreel.llm.token_ids import vocabulary_path
from showreel.llm.toxicity import drop_toxic, fit_toxicity
from showreel.plans.tables import read_table
from showreel.session import fresh_dir


def drop_insults(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a toxicity below one half, by a model of the tables' labels."""
    model = fit_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return drop_toxic(docs, model)


def drop_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; their lengths follow."""
    kept = drop_repeated_passages(docs)
    kind = docs.schema["n_chars"].dataType
    return kept.withColumn("n_chars", F.length("text").cast(kind))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Sequences of up to 2048 token ids, none of which crosses documents."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_insults),
    ("repeated passages", drop_passages),
    ("near duplicates", drop_copies),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's rows are written to shared storage before the next reads them."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
