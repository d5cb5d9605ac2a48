"""A file format for token ids with keyed access, written and read by Spark.

A store is a Parquet folder of blocks in ascending key order.  A block holds the
raw ids of some documents as one payload (unsigned, little-endian, 16 bits where
the vocabulary allows), where each document ends, the documents' keys, and a
minimal perfect hash index from key to document with fingerprints.  One key is
found by its block's key range (Parquet statistics), then by one index probe.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showreel.llm.key_index import build_index, find_slots
from showreel.llm.token_ids import binary_column, encode_documents, tokenizer, vocabulary_path
from showreel.plans.tables import read_table
from showreel.session import fresh_dir

_BLOCK = (
    "part int, block int, before long, n_ids long, first_key long, last_key long, width int, "
    "keys array<long>, ends binary, seeds binary, prints binary, slots binary, payload binary"
)


def write_token_store(
    docs: DataFrame, path: str, vocabulary: str, joined: str = "byte", end_id: int = 0, key: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending order of the integer key.

    Null and empty texts are documents of just the end id.  Documents with a null key
    come first; keyed access does not find them.  Rows that repeat a key lie side by
    side, in the order of their texts, and are found together.  Other columns are left out.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for keys, ids, ends in encode_documents(batch, vocabulary, joined, end_id):
                width = 2 if len(tokenizer(vocabulary, joined).edge) <= 2**16 else 4
                numbers = keys.drop_null().to_numpy()
                distinct, first = np.unique(numbers, return_index=True)
                seeds, prints, position = build_index(distinct)
                row = {
                    "part": part, "block": block, "before": before, "n_ids": len(ids),
                    "first_key": numbers[0] if len(numbers) else None,
                    "last_key": numbers[-1] if len(numbers) else None, "width": width,
                    "keys": keys.to_pylist(), "ends": ends.astype("<i8").tobytes(), "seeds": seeds.astype("<i8").tobytes(),
                    "prints": prints.astype("<u4").tobytes(),
                    "slots": (first[position] + keys.null_count).astype("<u4").tobytes(),
                    "payload": ids.astype(f"<u{width}").tobytes(),
                }
                yield pa.RecordBatch.from_pylist([row], schema=_SCHEMA)
                block, before = block + 1, before + len(ids)

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


_SCHEMA = pa.schema(
    [(n, pa.int32()) for n in ("part", "block")]
    + [(n, pa.int64()) for n in ("before", "n_ids", "first_key", "last_key")]
    + [("width", pa.int32()), ("keys", pa.list_(pa.int64()))]
    + [(n, pa.binary()) for n in ("ends", "seeds", "prints", "slots", "payload")]
)


def _documents(row: dict, wanted: np.ndarray) -> pa.RecordBatch:
    """The documents of one block that have a wanted key, by one index probe for each key."""
    ends = np.frombuffer(row["ends"], "<i8")
    slot = find_slots(wanted, np.frombuffer(row["seeds"], "<i8"), np.frombuffer(row["prints"], "<u4"))
    keys, first = wanted[slot >= 0], np.frombuffer(row["slots"], "<u4")[slot[slot >= 0]].astype(np.int64)
    order = np.sort(np.frombuffer(row["slots"], "<u4")).astype(np.int64)  # where each key's documents begin
    copies = np.append(order, len(ends))[np.searchsorted(order, first) + 1] - first
    at = np.repeat(first - np.cumsum(copies) + copies, copies) + np.arange(copies.sum())
    return _taken(row, pa.array(np.repeat(keys, copies)), ends, at)


def _taken(row: dict, keys: pa.Array, ends: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    payload, starts = np.frombuffer(row["payload"], f"<u{row['width']}"), np.concatenate([[0], ends])[at]
    n = ends[at] - starts
    upto = np.cumsum(n)
    ids = payload[np.repeat(starts - upto + n, n) + np.arange(n.sum())].astype("<u4")
    part = pa.array(np.full(len(at), row["part"], np.int32))
    return pa.RecordBatch.from_arrays(
        [keys, part, pa.array(row["before"] + starts), pa.array(n), binary_column(ids, upto)],
        ["key", "part", "start", "n_tokens", "ids"],
    )


def read_token_store(spark: SparkSession, path: str, keys: Iterable[int] | None = None) -> DataFrame:
    """Documents of a store: ``key``, ``start`` (ids before it in the store), ``n_tokens``, ``ids``.

    With ``keys`` only those documents, read from just the blocks whose range holds a key.
    Ids come as little-endian unsigned 32-bit numbers.
    """
    store = spark.read.parquet(path)
    asked = None if keys is None else np.unique(np.fromiter(keys, np.int64))
    blocks = store.drop("n_ids")
    if asked is not None:
        near = F.lit(False)
        for k in asked.tolist():
            near = near | ((F.col("first_key") <= k) & (F.col("last_key") >= k))
        blocks = blocks.filter(near).withColumn("keys", F.lit(None).cast("array<long>"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names if n != "keys"}
                if asked is not None:
                    yield _documents(row, asked[(asked >= row["first_key"]) & (asked <= row["last_key"])])
                    continue
                stored = batch.column("keys")[i].values
                if stored.null_count:
                    unnamed = np.arange(stored.null_count)
                    yield _taken(row, stored.slice(0, len(unnamed)), np.frombuffer(row["ends"], "<i8"), unnamed)
                if stored.null_count < len(stored):
                    yield _documents(row, np.unique(stored.drop_null().to_numpy()))

    found = blocks.mapInArrow(documents, "key long, part int, start long, n_tokens long, ids binary")
    # One row for each range partition of the writer, whatever the number of documents.
    sizes = store.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base = sizes.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    return found.join(F.broadcast(base), "part").select("key", (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids")


def stored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written to a token store and read back: place, size and checksum of each one's ids."""
    path = fresh_dir(spark, "token-store")
    write_token_store(read_table(spark, tables, "documents"), path, vocabulary_path("byte_bpe_50k.json"))
    return read_token_store(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
