"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint is embedded as the number of ones in each of its two-bit segments.
The Manhattan distance of two embeddings is a lower bound of the number of differing
bits.  Written as unary digits (00, 01, 11) an embedding fits 64 bits again, and that
distance is the number of differing digits.  Split into eight blocks, embeddings at a
distance of at most ``d`` agree in all but ``d`` blocks, so a grid whose cells are the
contents of ``8 - d`` blocks brings every such pair together in some cell.  Pairs in a
cell are held against the lower bound, then against the fingerprints themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from showreel.llm.components import connected_components
from showreel.plans.tables import read_table
from showreel.session import shared_root

_BLOCKS = 8
_LOW_BITS = 0x5555555555555555
#: Members of a cell up to which all its pairs are compared side by side.
_SMALL_CELL = 8
#: Comparisons with all other members of a large cell, after which the rest of it is gridded again.
_SWEEPS = 64
#: Shingles whose bits are counted at once.
_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) text over word shingles, repeats included; 0 without words.

    A bit is one if it is set in over half of the shingles' XXH64 values (seed 42).  A
    text of fewer words than a shingle has one shingle, all its words.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle_words + 1)
    starts, stops = [0, *ends[: n - 1].tolist()], (ends[-n:] - 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, _AT_ONCE):
        some = hashes[i : i + _AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a long) of every row."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["key", "fingerprint"])

    return rows.mapInArrow(simhash, f"key {kind}, fingerprint long")


def _unary_counts(x: Column) -> Column:
    """The ones in each two-bit segment, as unary digits in the same two bits."""
    shifted = F.shiftrightunsigned(x, 1)
    either, both = x.bitwiseOR(shifted).bitwiseAND(F.lit(_LOW_BITS)), x.bitwiseAND(shifted).bitwiseAND(F.lit(_LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _unary(x: np.ndarray) -> np.ndarray:
    low, one = np.uint64(_LOW_BITS), np.uint64(1)
    return ((x | (x >> one)) & low) | ((x & (x >> one) & low) << one)


def _near(x: np.ndarray, y: np.ndarray | np.uint64, max_bits: int) -> np.ndarray:
    """Pairs of fingerprints within ``max_bits``: the bound by segment counts, then the bits."""
    near = np.bitwise_count(_unary(x) ^ _unary(y)) <= max_bits
    return near & (np.bitwise_count(x ^ y) <= max_bits)


def _spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what all near pairs of a large cell connect.

    A group of near copies is soon gathered, as each member found takes its neighbours along.  Where most
    members are strangers to each other, the rest of the cell is split by a finer grid.
    """
    left, sweeps = prints, 0
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            if sweeps == _SWEEPS and len(left) > _SWEEPS:
                yield from _finer_links(np.concatenate([np.array(reached, np.uint64), left]), max_bits)
                return
            x, sweeps = reached.pop(), sweeps + 1
            near = _near(left, x, max_bits)
            if near.any():
                found, left = left[near], left[~near]
                reached.extend(found)
                yield np.full(len(found), x), found


def _finer_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within a crowded cell, by a grid over half blocks.  Those in which its members are all alike tell nothing."""
    counts = _unary(prints)
    differ = int(np.bitwise_or.reduce(counts ^ counts[0]))
    halves = [0xF << 4 * b for b in range(2 * _BLOCKS) if differ >> 4 * b & 0xF]
    if len(halves) <= max_bits:  # any two may be near
        for i in range(1, len(prints)):
            near = _near(prints[i:], prints[i - 1], max_bits)
            yield np.full(near.sum(), prints[i - 1]), prints[i:][near]
        return
    for kept in combinations(halves, len(halves) - max_bits):
        cells = counts & np.uint64(sum(kept))
        order = np.argsort(cells, kind="stable")
        cells, own = cells[order], prints[order]
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        sizes = np.diff(starts, append=len(cells))
        alone = np.repeat(sizes == 1, sizes)
        cells, own = cells[~alone], own[~alone]
        for apart in range(1, int(sizes.max())):
            at = np.flatnonzero(cells[apart:] == cells[:-apart])
            near = _near(own[at], own[at + apart], max_bits)
            yield own[at][near], own[at + apart][near]


def _cell_links(cells: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal cells."""
    starts = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1))
    sizes = np.diff(starts, append=len(cells))
    for i in np.flatnonzero(sizes > _SMALL_CELL):
        yield from _spanning_links(prints[starts[i] : starts[i] + sizes[i]], max_bits)
    small = np.repeat(sizes <= _SMALL_CELL, sizes)
    cells, prints = cells[small], prints[small]
    for apart in range(1, _SMALL_CELL):
        at = np.flatnonzero(cells[apart:] == cells[:-apart])
        if not len(at):
            return
        x, y = prints[at], prints[at + apart]
        near = _near(x, y, max_bits)
        yield x[near], y[near]


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b``, some repeated, that connect all distinct fingerprints (column ``fingerprint``) within ``max_bits``.

    Small cells give all their near pairs, large ones a spanning forest, so the result
    grows with the number of fingerprints, not with the square of a group of near copies.
    A task holds one cell's fingerprints, eight bytes each; copies count once.
    """
    if not 0 <= max_bits < _BLOCKS:
        raise ValueError(f"max_bits must be from 0 to {_BLOCKS - 1}")
    masks = [sum(0xFF << 8 * b for b in kept) for kept in combinations(range(_BLOCKS), _BLOCKS - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    unary = F.col("unary")
    cells = F.array(*(F.xxhash64(F.lit(i), unary.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    gridded = (
        prints.withColumn("unary", _unary_counts(F.col("fingerprint")))
        .select(F.explode(cells).alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the last cell so far, which may go on in the next batch
        for batch in batches:
            rows = np.stack([batch.column(i).to_numpy() for i in (0, 1)])
            if not rows.shape[1]:
                continue
            if held and held[0][0, 0] == rows[0, 0] == rows[0, -1]:
                held.append(rows)
                continue
            rows = np.concatenate([*held, rows], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1])
            held = [rows[:, last:]]
            yield from found(rows[:, :last])
        if held:
            yield from found(np.concatenate(held, axis=1))

    def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if rows.shape[1]:
            pairs = list(_cell_links(rows[0], rows[1].view(np.uint64), max_bits))
            if pairs:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return gridded.mapInArrow(links, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every document.

    ``component_id`` is the smallest key that is reached over links between fingerprints
    that differ in at most ``max_bits`` bits.  Null and empty texts have fingerprint zero and
    are linked like any other.  A null key never names a group; a group of only null keys
    has a null ``component_id``.  Other columns are left out.
    """
    shared_root(docs.sparkSession)
    prints = with_fingerprints(docs, shingle_words, key, text).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    roots = connected_components(near_fingerprints(first.select("fingerprint"), max_bits))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Checkpointed, so that Spark can split the join rows of a fingerprint with very many copies.
    named = rooted.join(groups, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents with only the one of smallest key left of each group of near duplicates.

    Rows that share a key count as one document and stay or go together.  Documents with a null key stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits, key, text)
    gone = groups.filter(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(gone, key, "left_anti").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint and group of near duplicates of every document."""
    groups = near_duplicate_groups(read_table(spark, tables, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
