"""Documents that contain test items, found by containment search over MinHash sketches.

Test items are short and documents long, so their Jaccard similarity says little; what
counts is the share of an item's word shingles that a document contains.  Items are
partitioned by size.  An item's sketch is its smallest shingle hashes, as many as its
partition's largest item could miss and still be contained, plus one.  So a document that
contains an item shares at least one value with the item's sketch, however long
it is.  Such candidates are verified on the shingles themselves.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from showreel.plans.tables import read_table

_WORD = re.compile(r"\w+")
#: Bits of the table that rules out most document shingles at once.
_FILTER_BITS = 22


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


class ItemSearch:
    """Search of documents for a block of items (id, text) that have at least one shingle each."""

    def __init__(self, items: list[tuple], threshold: float, shingle_words: int):
        self.threshold, self.n = threshold, shingle_words
        self.values: dict[str, int] = {}
        self.items, by_value = [], defaultdict(list)
        for item, text in items:
            words = words_of(text)
            for w in words:
                self.values.setdefault(w, xxh64_intdigest(w) | 1)
            shingles = self.shingles(words)
            if not shingles:
                continue
            largest = (1 << len(shingles).bit_length()) - 1  # of the item's size partition
            for value in np.unique(self.hashes(words))[: int((1 - threshold) * largest + 1e-9) + 1]:
                by_value[int(value)].append(len(self.items))
            self.items.append((item, shingles))
        self.sketch = np.array(sorted(by_value), np.uint64)
        self.owners = [by_value[int(v)] for v in self.sketch]
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.sketch >> np.uint64(64 - _FILTER_BITS)] = True

    def shingles(self, words: list[str]) -> set[tuple[str, ...]]:
        return set(zip(*(words[i:] for i in range(self.n))))

    def hashes(self, words: list[str]) -> np.ndarray:
        """A hash of each shingle; zero for those with a word that no item has."""
        get = self.values.get
        values = np.fromiter((get(w, 0) for w in words), np.uint64, len(words))
        size = len(words) - self.n + 1
        if size < 1:
            return np.zeros(0, np.uint64)
        total, known = np.zeros(size, np.uint64), np.ones(size, bool)
        for i in range(self.n):
            total = (total ^ values[i : i + size]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
            known &= values[i : i + size] != 0
        return np.where(known, total, 0)

    def contained(self, text: str | None) -> list[tuple]:
        """(item, share of its shingles in the text) of every item that the text contains."""
        words = words_of(text)
        hashes = self.hashes(words)
        hashes = hashes[self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)]]
        if not len(hashes) or not len(self.sketch):
            return []
        at = np.minimum(np.searchsorted(self.sketch, hashes), len(self.sketch) - 1)
        near = {i for k in np.unique(at[self.sketch[at] == hashes]) for i in self.owners[k]}
        if not near:
            return []
        own = self.shingles(words)
        shares = ((self.items[i][0], len(self.items[i][1] & own) / len(self.items[i][1])) for i in sorted(near))
        return [(item, share) for item, share in shares if share >= self.threshold]


class MixedSearch:
    """Search for items of any length: those of fewer words than a shingle are one shingle of their own length."""

    def __init__(self, items: list[tuple], threshold: float, shingle_words: int):
        by_length: dict[int, list[tuple]] = defaultdict(list)
        for item, text in items:
            by_length[min(len(words_of(text)), shingle_words)].append((item, text))
        self.searches = [ItemSearch(some, threshold, n) for n, some in sorted(by_length.items(), reverse=True) if n]

    def contained(self, text: str | None) -> list[tuple]:
        """(item, share of its shingles in the text) of every item that the text contains."""
        return [hit for search in self.searches for hit in search.contained(text)]


def _searches(items: DataFrame, item_key: str, text: str, threshold: float, shingle_words: int, block_chars: int) -> Iterator:
    """The items in blocks of bounded size, each small enough to be sent to every task."""
    block, size = [], 0
    for row in items.select(F.col(item_key).alias("item"), F.col(text).alias("text")).toLocalIterator():
        block.append((row["item"], row["text"]))
        size += len(row["text"] or "")
        if size >= block_chars:
            yield MixedSearch(block, threshold, shingle_words)
            block, size = [], 0
    yield MixedSearch(block, threshold, shingle_words)


def contained_items(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5,
    key: str = "doc_id", item_key: str = "item_id", text: str = "text", block_chars: int = 4_000_000,
) -> DataFrame:
    """Pairs of a document and a test item with at least ``threshold`` of the item's shingles in the document.

    Columns: the document's key, the item's key, ``containment``.  Texts are compared by
    their lower-cased words.  Items of fewer than ``shingle_words`` words are
    contained where all their words follow each other; empty or null ones match nothing; a null or empty document contains nothing.  Rows that repeat a key are searched each.
    The items are the query set: the documents are read once for each block of ``block_chars`` characters of items.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kinds = rows.schema["key"].dataType.simpleString(), items.schema[item_key].dataType.simpleString()
    found = None
    for search in _searches(items, item_key, text, threshold, shingle_words, block_chars):
        sent = docs.sparkSession.sparkContext.broadcast(search)

        def pairs(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(i, *hit) for i, t in enumerate(batch.column(1)) for hit in sent.value.contained(t.as_py())]
                if hits:
                    at, item, share = zip(*hits)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array(item), pa.array(share)], ["key", "item", "containment"])

        part = rows.mapInArrow(pairs, f"key {kinds[0]}, item {kinds[1]}, containment double")
        found = part if found is None else found.union(part)
    return found.select(F.col("key").alias(key), F.col("item").alias(item_key), "containment")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, threshold: float = 0.8, shingle_words: int = 5, text: str = "text", block_chars: int = 4_000_000
) -> DataFrame:
    """The rows of ``docs``, all columns, that contain none of the test items (see ``contained_items``)."""
    for search in _searches(items, "item_id", "text", threshold, shingle_words, block_chars):
        sent = docs.sparkSession.sparkContext.broadcast(search)

        def clean(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not sent.value.contained(t.as_py()) for t in batch.column(text)], pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share of it that is there."""
    return contained_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
