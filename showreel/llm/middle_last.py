"""Fill-in-the-middle: texts cut in three and put in an order that ends with the middle.

A model that reads such texts learns to write what stands between two given parts.  Where a
text is cut, and in which order its parts come, follows from a hash of its key.  Texts may be
very long, so they never move as a whole: pieces of whole lines travel, keyed by their
document and their place in the output.  Spark deals them by document and sorts each partition, and
a task reads one document after the other as a stream of pieces.  Sorting the same partitions
again, by the places that the output's own marks tell, gives the first text back.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from showreel.llm.token_ids import slices
from showreel.plans.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Where each marked part stands in the first text.
_PLACE = {PREFIX.encode(): 0, MIDDLE.encode(): 1, SUFFIX.encode(): 2}
#: Characters up to which lines travel together; longer lines are cut.
_PIECE_CHARS = 1 << 13
_ROWS_AT_ONCE = 2000


class Parts(NamedTuple):
    form: str  # plain, psm (prefix, suffix, middle) or spm (suffix, prefix, middle)
    n_lines: int
    prefix: str
    middle: str
    suffix: str

    def output(self) -> list[str]:
        """What the output consists of, in its order."""
        if self.form == "plain":
            return [self.prefix]
        first, second = PREFIX + self.prefix, SUFFIX + self.suffix
        return [*([second, first] if self.form == "spm" else [first, second]), MIDDLE + self.middle]


def _after_lines(text: str, n: int) -> int:
    """Where the first ``n`` lines of a text end."""
    rest = text.split("\n", n)
    return len(text) - len(rest[n]) if len(rest) > n else len(text)


def cut(text: str, key: object, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> Parts:
    """Cut a text after two numbers of lines drawn by its key.

    ``percent`` of the texts are cut, and ``spm_percent`` of those begin with the suffix.  Empty texts
    and those that hold a mark stay plain: all of the text is the prefix then.
    """
    n = text.count("\n") + (text[-1:] not in ("", "\n"))
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    one, other, whether, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or whether % 100 >= percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Parts("plain", n, text, "", "")
    start, stop = (_after_lines(text, k) for k in sorted((one % (n + 1), other % (n + 1))))
    return Parts("spm" if order % 100 < spm_percent else "psm", n, text[:start], text[start:stop], text[stop:])


def restore(output: str, form: str) -> str:
    """The first text, from the output and its form."""
    if form == "plain":
        return output
    head, middle = output.split(MIDDLE)
    one, other = head[len(PREFIX) :].split(SUFFIX if form == "psm" else PREFIX)
    return one + middle + other if form == "psm" else other + middle + one


def _line_pieces(part: str) -> Iterator[str]:
    start = 0
    while len(part) - start > _PIECE_CHARS:
        stop = part.rfind("\n", start, start + _PIECE_CHARS) + 1 or start + _PIECE_CHARS
        yield part[start:stop]
        start = stop
    yield part[start:]


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while some := list(islice(rows, _ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, _ROWS_AT_ONCE).columns))


_FACTS = [("form", pa.string()), ("n_lines", pa.int64()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())]
_FACTS_SQL = "form string, n_lines long, prefix_chars long, middle_chars long"


def output_pieces(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The outputs of all documents as pieces, each document's in one partition and in order.

    Columns: ``key``, ``source`` (a hash of the text), ``at`` (place in the output), ``piece`` (UTF-8), and with
    the first piece ``copies`` and the facts of the cut.  Null texts count as empty, and a null key is drawn
    like an empty one.  Rows that repeat a key are cut each.  Rows that also repeat the text travel as one
    row per task with their number, so that a row repeated without end fills no task.  Other columns are left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([("key", batch.schema.types[0]), ("source", pa.int64()), ("at", pa.int32()), ("piece", pa.binary()), ("copies", pa.int64()), *_FACTS])
            for start, texts in slices(batch.column(1)):
                yield from _batches(_cut_rows(batch.column(0).slice(start, len(texts)), texts, seed, percent, spm_percent), schema)

    made = rows.mapInArrow(pieces, f"key {kind}, source long, at int, piece binary, copies long, {_FACTS_SQL}")
    return made.repartition("key", "source").sortWithinPartitions("key", "source", "at")


def _cut_rows(keys: pa.Array, texts: pa.Array, *settings: int) -> Iterator[tuple]:
    named = [(k, t or "") for k, t in zip(keys.to_pylist(), texts.to_pylist())]
    for (key, text), copies in Counter(named).items():
        parts, at, source = cut(text, key, *settings), 0, xxh64_intdigest(text) - (1 << 63)
        sizes = (None, None) if parts.form == "plain" else (len(parts.prefix), len(parts.middle))
        for part in parts.output():
            for piece in _line_pieces(part):
                facts = (copies, parts.form, parts.n_lines, *sizes) if at == 0 else (None,) * 5
                yield key, source, at, piece.encode(), *facts
                at += 1


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, tuple, list[int], Iterator[bytes]]]:
    """For each document: key and source, the cut's facts, its copies, and its pieces as a stream.

    The number of copies is complete once the pieces are read; the same piece from several tasks counts once.
    """
    for document, rows in groupby(_rows(batches), key=itemgetter(0, 1)):
        first = next(rows)
        copies = [first[4]]

        def pieces(rows=rows, first=first, copies=copies) -> Iterator[bytes]:
            yield first[3]
            last = first[2]
            for row in rows:
                if row[2] == last:
                    copies[0] += row[4] or 0
                else:
                    last = row[2]
                    yield row[3]

        yield document, first[5:], copies, pieces()


def fill_in_middle(docs: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """One row per document: ``key``, ``output`` (the text to train on), ``form``, ``n_lines``, ``prefix_chars``, ``middle_chars``.

    Takes what ``output_pieces`` takes.  The two sizes, in characters, are null where the text is plain.
    """
    pieces = output_pieces(docs, key=key, **settings)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, batches = _key_type(batches)
        for (name, _), facts, copies, found in _documents(batches):
            output = b"".join(found).decode()
            for _ in range(copies[0]):
                yield from _batches([(name, output, *facts)], pa.schema([("key", kind), ("output", pa.string()), *_FACTS]))

    made = pieces.mapInArrow(joined, f"key {pieces.schema['key'].dataType.simpleString()}, output string, {_FACTS_SQL}")
    return made.withColumnRenamed("key", key)


def middle_digests(pieces: DataFrame) -> DataFrame:
    """Per document of ``output_pieces``: the cut's facts and the SHA-256 of the output and of the text restored from it.

    Both are computed piece by piece, so no text is ever held whole.  The pieces are sorted again within
    their partitions to restore the text, and don't move between tasks a second time.
    """
    kind = pieces.schema["key"].dataType.simpleString()

    def read_outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, batches = _key_type(batches)
        places = [("source", pa.int64()), ("place", pa.int32()), ("at", pa.int32()), ("piece", pa.binary()), ("copies", pa.int64())]

        def rows() -> Iterator[tuple]:
            for document, facts, copies, found in _documents(batches):
                digest, place = hashlib.sha256(), 0
                for at, piece in enumerate(found):
                    digest.update(piece)
                    if facts[0] != "plain" and piece[:3] in _PLACE:
                        place, piece = _PLACE[piece[:3]], piece[3:]
                    yield *document, place, at, piece, *(None,) * 6
                yield *document, len(_PLACE), 0, None, copies[0], *facts, digest.hexdigest()

        yield from _batches(rows(), pa.schema([("key", kind), *places, *_FACTS, ("output_sha256", pa.string())]))

    def read_restored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, batches = _key_type(batches)

        def rows() -> Iterator[tuple]:
            digest = hashlib.sha256()
            for key, _, place, _, piece, copies, *facts in _rows(batches):
                if place < len(_PLACE):
                    digest.update(piece)
                    continue
                for _ in range(copies):
                    yield key, *facts, digest.hexdigest()
                digest = hashlib.sha256()

        yield from _batches(rows(), pa.schema([("key", kind), *_FACTS, ("output_sha256", pa.string()), ("restored_sha256", pa.string())]))

    outputs = pieces.mapInArrow(
        read_outputs, f"key {kind}, source long, place int, at int, piece binary, copies long, {_FACTS_SQL}, output_sha256 string"
    )
    again = outputs.sortWithinPartitions("key", "source", "place", "at")
    return again.mapInArrow(read_restored, f"key {kind}, {_FACTS_SQL}, output_sha256 string, restored_sha256 string")


def _key_type(batches: Iterator[pa.RecordBatch]) -> tuple[pa.DataType, Iterator[pa.RecordBatch]]:
    """The type of the first column, and the batches, none of them lost."""
    first = next(batches, None)
    return (pa.null(), iter(())) if first is None else (first.schema.types[0], chain([first], batches))


def documents_with_middle_last(spark: SparkSession, tables: str) -> DataFrame:
    """How every document was cut, with digests of its output and of the text restored from it."""
    digests = middle_digests(output_pieces(read_table(spark, tables, "documents")))
    return digests.select(F.col("key").alias("doc_id"), F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")
