"""Removal of word sequences that occur earlier in the corpus, found by relative Lempel-Ziv parsing.

Such a parse describes a text as factors, each one copied from a place in a reference.  Here
the reference is the corpus itself, as far as it comes before the text, and what matters is
factors of at least a window of words.  Parsing every document against every part of the corpus would cost the
square of its size, so the reference is dealt into blocks by content: each window belongs to the
block of its anchor, the phrase of lowest hash inside it.  Equal windows have equal anchors, so
whatever a window could be copied from stands in its own block.  Neighbouring windows mostly share an
anchor and travel as one stretch, and each block's index parses its stretches greedily into factors.  Stretches are
cut between windows, not between words, so no factor is lost at a boundary, and factors that go on across it are joined.

Phrases that are very frequent in the whole corpus are anchors only where a window has no other phrase, and
windows that repeat within a few megabytes of text are parsed right there.  So neither a phrase that stands in
every document nor a text with thousands of copies fills one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from showreel.llm.token_ids import binary_column, slices
from showreel.plans.tables import read_table
from showreel.session import shared_root

#: Bytes that travel of each window's hash; the block's 32 bits are compared as well.
_PRINT_BYTES = 5
#: Windows that one stretch holds at most.
_LONGEST_STRETCH = 4096


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of pairs of neighbours, in which order counts."""
    x = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` neighbouring words, from hashes of the words."""
    power, width, out, done = words, 1, None, 0
    while len(words) >= n:
        if n & width:
            left = len(words) - done - width + 1
            out = power if out is None else _joined(out[:left], power[done : done + left])
            done += width
        if done == n:
            return out
        power = _joined(power[:-width], power[width:])
        width *= 2
    return words[:0]


def _lowest(x: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` neighbours."""
    width = 1
    while 2 * width <= span:
        x, width = np.minimum(x[:-width], x[width:]), 2 * width
    return np.minimum(x[: len(x) - span + width], x[span - width :])


def _starts(first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs start and how long they are, from a mark on the first item of each."""
    at = np.flatnonzero(first)
    return at, np.diff(at, append=n)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, and where each text's words end; words are parted by ASCII white space."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = parts.flatten()
    real = pc.not_equal(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(real)])[parts.offsets.to_numpy()[1:] - parts.offsets[0].as_py()]
    coded = words.dictionary_encode()
    known = np.fromiter(map(xxh64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return known[coded.indices.to_numpy()[real]], ends


def _phrase_words(window_words: int) -> int:
    return max(1, 2 * window_words // 5)


def frequent_phrases(texts: DataFrame, window_words: int, share: float) -> np.ndarray:
    """Hashes of all phrases that make up at least ``share`` of the corpus's, at most ``2 / share`` of them.

    A phrase of that share makes up half of it in enough slices of the texts (one column), so only phrases
    frequent in a slice are counted.  Those that occur once in a slice never are.
    """
    n = _phrase_words(window_words)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, some in slices(batch.column(0)):
                phrases, times = np.unique(run_hashes(word_hashes(some)[0], n), return_counts=True)
                often = times >= max(2, share / 2 * times.sum())
                found = [np.append(phrases[often].view(np.int64), 0), np.append(times[often], 0), np.append(0 * times[often], times.sum())]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["phrase", "times", "total"])

    counts = texts.mapInArrow(counted, "phrase long, times long, total long").groupBy("phrase").agg(F.sum("times").alias("times"), F.sum("total").alias("total")).checkpoint()
    total = counts.agg(F.sum("total")).first()[0] or 0
    found = counts.filter((F.col("times") > 0) & (F.col("times") >= share / 2 * total)).select("phrase").toArrow()
    return np.sort(found.column(0).to_numpy().view(np.uint64))


def _anchors(words: np.ndarray, window_words: int, frequent: np.ndarray) -> np.ndarray:
    """The anchor of every window: its phrase of lowest hash, frequent ones last."""
    phrases = run_hashes(words, _phrase_words(window_words))
    rank = phrases >> np.uint64(1)
    if len(frequent) and len(phrases):
        at = np.minimum(np.searchsorted(frequent, phrases), len(frequent) - 1)
        rank |= (frequent[at] == phrases).astype(np.uint64) << np.uint64(63)
    return _lowest(rank, window_words - _phrase_words(window_words) + 1)


_PLACE = ["block", "key", "copy", "start", "prints", "n", "source", "source_start"]


def _stretches(keys: pa.Array, copies: np.ndarray, texts: pa.Array, window_words: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The windows of some documents, in order: stretches for the blocks, and factors copied from the same documents."""
    words, ends = word_hashes(texts)
    hashes = run_hashes(words, window_words)
    if not len(hashes):
        return
    at = np.arange(len(hashes))
    doc = np.searchsorted(ends, at, side="right")
    inside = at + window_words <= ends[doc]
    anchors, hashes, at, doc = _anchors(words, window_words, frequent)[inside], hashes[inside], at[inside], doc[inside]
    if not len(at):
        return
    start = (at - np.concatenate([[0], ends])[doc]).astype(np.int32)
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    source = first[same]
    again = source != np.arange(len(source))
    follows = np.concatenate([[False], (np.diff(doc) == 0) & (np.diff(at) == 1) & (again[1:] == again[:-1])])

    copied = follows & np.concatenate([[False], (np.diff(source) == 1) & (np.diff(doc[source]) == 0)])
    begin, n = _starts(~copied, len(at))
    begin, n = begin[again[begin]], n[again[begin]]
    yield _places(np.zeros(len(begin), np.int32), keys, copies, doc[begin], start[begin], None, n, doc[source[begin]], start[source[begin]])

    begin, n = _starts(~(follows & np.concatenate([[False], np.diff(anchors) == 0])) | (at % _LONGEST_STRETCH == 0), len(at))
    begin, n = begin[~again[begin]], n[~again[begin]]
    prints = (hashes >> np.uint64(64 - 8 * _PRINT_BYTES))[~again].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_PRINT_BYTES]
    yield _places(anchors[begin].astype(np.uint32).view(np.int32), keys, copies, doc[begin], start[begin], binary_column(prints.ravel(), _PRINT_BYTES * np.cumsum(n)), n, None, None)


def _places(block, keys, copies, doc, start, prints, n, source, source_start) -> pa.RecordBatch:
    none = len(doc)
    columns = [
        pa.array(block), keys.take(pa.array(doc)), pa.array(copies[doc]), pa.array(start),
        pa.nulls(none, pa.binary()) if prints is None else prints, pa.array(n.astype(np.int32)),
        pa.nulls(none, keys.type) if source is None else keys.take(pa.array(source)),
        pa.nulls(none, pa.int32()) if source is None else pa.array(source_start),
    ]
    return pa.RecordBatch.from_arrays(columns, _PLACE)


class _Block:
    """The index of the block being read: every window's earliest place, kept from one batch of stretches to the next."""

    def __init__(self, keys: pa.DataType):
        self.block, self.prints, self.start, self.keys = None, np.zeros(0, np.uint64), np.zeros(0, np.int32), pa.nulls(0, keys)

    def factors(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Parse stretches, sorted by block and place, into factors copied from earlier places of their block."""
        block, row_start = (batch.column(c).to_numpy() for c in ("block", "start"))
        if block[0] != self.block:
            self.__init__(self.keys.type)
        known, sizes = len(self.prints), batch.column("n").to_numpy()
        bytes_of = np.frombuffer(b"".join(batch.column("prints").to_pylist()), np.uint8).reshape(-1, _PRINT_BYTES)
        prints = np.zeros((len(bytes_of), 8), np.uint8)
        prints[:, :_PRINT_BYTES] = bytes_of
        row = np.repeat(np.arange(len(batch)), sizes)
        within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Windows of the index come first; each of them is a row of its own.
        prints = np.concatenate([self.prints, prints.view("<u8").ravel()])
        start = np.concatenate([self.start, (row_start[row] + within).astype(np.int32)])
        row = np.concatenate([np.arange(known), row + known])
        keys = pa.concat_arrays([self.keys, batch.column("key")])
        number = np.concatenate([np.zeros(known, np.int64), np.cumsum(np.diff(block, prepend=block[0]) != 0)[row[known:] - known]])
        _, first, same = np.unique(number.astype(np.uint64) << np.uint64(8 * _PRINT_BYTES) | prints, return_index=True, return_inverse=True)

        source = first[same]
        again = source != np.arange(len(source))
        goes_on = (np.diff(row) == 0) & again[1:] & again[:-1] & (np.diff(start[source]) == 1) & (np.diff(row[source]) == 0)
        begin, n = _starts(~np.concatenate([[False], goes_on]), len(row))
        begin, n = begin[again[begin]], n[again[begin]]
        own = pa.array(row[begin] - known)
        found = [
            batch.column("key").take(own), batch.column("copy").take(own), pa.array(start[begin]), pa.array(n.astype(np.int32)),
            keys.take(pa.array(row[source[begin]])), pa.array(start[source[begin]]),
        ]
        last = first[number[first] == number[-1]]
        self.block, self.prints, self.start, self.keys = block[-1], prints[last], start[last], keys.take(pa.array(row[last]))
        return pa.RecordBatch.from_arrays(found, _FACTOR)


_FACTOR = ["key", "copy", "start", "n", "source", "source_start"]


def copied_factors(numbered: DataFrame, window_words: int, frequent: np.ndarray) -> DataFrame:
    """Factors of all documents: ``key``, ``copy``, ``start`` (word), ``n`` (windows), ``source``, ``source_start``.

    Takes columns ``key``, ``copy`` and ``whole_text``, sorted by the first two within each task.
    """
    kind = numbered.schema["key"].dataType.simpleString()
    sent = numbered.sparkSession.sparkContext.broadcast(frequent)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = batch.column("copy").to_numpy()
            for i, texts in slices(batch.column("whole_text")):
                own = slice(i, i + len(texts))
                yield from _stretches(batch.column("key")[own], copies[own], texts, window_words, sent.value)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            done = pc.is_null(batch.column("prints"))
            yield batch.filter(done).select(_FACTOR)
            open_ = batch.filter(pc.invert(done))
            if len(open_):
                index = index or _Block(open_.column("key").type)
                yield index.factors(open_)

    cuts = numbered.select("key", "copy", "whole_text").mapInArrow(
        cut, f"block int, key {kind}, copy int, start int, prints binary, n int, source {kind}, source_start int"
    )
    # Factors that are found already need no block; they are spread by their place.
    spread = F.when(F.col("prints").isNull(), F.hash("key", "start")).otherwise(F.col("block"))
    blocks = cuts.withColumn("block", spread).repartition("block").sortWithinPartitions("block", "key", "copy", "start")
    return blocks.mapInArrow(parse, f"key {kind}, copy int, start int, n int, source {kind}, source_start int")


def _spans(factors: list[dict], copy: int, window_words: int) -> list[dict]:
    """The factors of one document as spans of words; those that go on from each other are joined."""
    spans: list[dict] = []
    for f in sorted((f for f in factors if f["copy"] == copy), key=lambda f: (f["start"], -f["n"])):
        stop, last = f["start"] + f["n"] + window_words - 1, spans[-1] if spans else None
        if last and last["source"] == f["source"] and last["start"] - last["source_start"] == f["start"] - f["source_start"] and f["start"] <= last["stop"]:
            last["stop"] = max(last["stop"], stop)
        else:
            spans.append({"start": f["start"], "stop": stop, "source": f["source"], "source_start": f["source_start"]})
    return spans


def _without(text: str, spans: list[dict]) -> tuple[int, int, str]:
    """Number of words, number of removed ones, and the others joined by spaces."""
    words = text.encode().split()
    kept, at = [], 0
    for s in spans:
        kept += words[at : s["start"]]
        at = max(at, s["stop"])
    kept += words[at:]
    return len(words), len(words) - len(kept), b" ".join(kept).decode()


def drop_copied_spans(
    docs: DataFrame, window_words: int = 20, frequent_share: float = 1 / 20_000, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: ``key``, ``text`` (the words left, joined by one space), ``n_words``, ``n_removed``, ``spans``.

    A word goes where a window of ``window_words`` words around it also starts earlier: in a document of smaller key, or in
    the same one.  Windows are judged on the given texts, not on what is left.  ``spans`` tells from which word to
    which (exclusive) a text is copied, and from where.  Words are parted by ASCII white space.

    Null texts count as empty.  Documents with a null key are left whole, and others lose nothing because of them.  Rows that repeat a
    key are ordered by their texts and judged like any others.  Other columns are left out.

    Windows are compared by 72 bits of hashes.  A task holds the distinct windows around one anchor; one of
    a higher share of all phrases than ``frequent_share`` is no anchor where it can be avoided.
    """
    shared_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("whole_text"))
    kind = rows.schema["key"].dataType.simpleString()
    named = rows.filter(F.col("key").isNotNull())
    frequent = frequent_phrases(named.select("whole_text"), window_words, frequent_share)
    # The texts move once, by key; the parse and the removal both read them from there.  An alias that renames nothing would keep Spark from seeing that.
    numbered = named.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("whole_text")))
    factors = copied_factors(numbered, window_words, frequent)
    of_key = factors.groupBy("key").agg(F.collect_list(F.struct(*_FACTOR[1:])).alias("factors"))
    joined = numbered.join(of_key, "key", "left").select("key", "whole_text", "copy", "factors")
    unnamed = rows.filter(F.col("key").isNull()).select("key", "whole_text", F.lit(1).alias("copy"), F.lit(None).cast(joined.schema["factors"].dataType).alias("factors"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("source", batch.schema.types[0]), ("source_start", pa.int32())])
            for i, texts in slices(batch.column("whole_text")):
                own = batch.slice(i, len(texts))
                spans = [_spans(f or [], c, window_words) for f, c in zip(own.column("factors").to_pylist(), own.column("copy").to_pylist())]
                n_words, n_removed, left = zip(*(_without(t or "", s) for t, s in zip(texts.to_pylist(), spans)))
                columns = [own.column("key"), pa.array(left), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(spans, pa.list_(span))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "text", "n_words", "n_removed", "spans"])

    left = joined.union(unnamed).mapInArrow(
        remove, f"key {kind}, text string, n_words long, n_removed long, spans array<struct<start int, stop int, source {kind}, source_start int>>"
    )
    return left.withColumnRenamed("key", key)


def documents_without_copied_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's words, how many of them are copied from earlier, and a digest of the rest."""
    left = drop_copied_spans(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
