"""Packing of tokenized documents into training sequences that never cross documents.

Every document, with an end id after it, is cut into pieces whose lengths are
powers of two: full-length pieces first, then one piece for each bit set in
the length of the rest.  Each piece is a sequence of its own, so there is no
padding, and sequences of one length form a bucket from which batches are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showreel.llm.token_ids import binary_column, encode_documents, vocabulary_path
from showreel.plans.tables import read_table


def binary_lengths(n_tokens: np.ndarray, max_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of all pieces in order, and the number of pieces of each document."""
    powers = max_length >> np.arange(max_length.bit_length())
    times = (n_tokens[:, None] // powers) % 2
    times[:, 0] = n_tokens // max_length
    return np.repeat(np.tile(powers, len(n_tokens)), times.ravel()), times.sum(axis=1)


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    joined: str = "word",
    end_id: int = 1,
    max_length: int = 2048,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Sequences of at most ``max_length`` (a power of two) ids, one row each.

    Columns: the document's key, ``start`` (its ids before the piece), ``length``
    (also the bucket), ``doc_tokens`` (its ids, with the end id), ``ids`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset`` (always 0).

    A null or empty text is one sequence of just the end id.  Rows that repeat a key
    are packed each on its own; a null key stays null.  Other columns are left out.
    No row moves between tasks, so a source or text of any size costs what its length does.
    """
    if max_length & (max_length - 1) or max_length < 1:
        raise ValueError("max_length must be a power of two")
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, ids, ends in encode_documents(batch, vocabulary, joined, end_id):
                tokens = np.diff(ends, prepend=0)
                lengths, pieces = binary_lengths(tokens, max_length)
                upto, doc = np.cumsum(lengths), np.repeat(np.arange(len(keys)), pieces)
                yield pa.RecordBatch.from_arrays(
                    [
                        keys.take(pa.array(doc)),
                        pa.array(upto - lengths - (ends - tokens)[doc]),
                        pa.array(lengths.astype(np.int64)),
                        pa.array(tokens[doc]),
                        binary_column(ids, upto),
                    ],
                    ["key", "start", "length", "doc_tokens", "ids"],
                )

    packed = rows.mapInArrow(pack, f"key {kind}, start long, length long, doc_tokens long, ids binary")
    return packed.select(
        F.col("key").alias(key), "start", "length", "doc_tokens", "ids",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, one folder per length, for a loader that batches equal lengths."""
    sequences.withColumn("bucket", F.col("length")).write.partitionBy("bucket").parquet(path)


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Every document packed into sequences of up to 2048 ids, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, tables, "documents"), vocabulary_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
