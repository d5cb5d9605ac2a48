"""Removal of passages, runs of lines, that other documents (or the same one) already hold.

The lines of a text are cut into pieces where a rolling hash over line hashes falls
below a bound that rises with the line's words: a line of some words nearly always
ends a piece, short lines join others.  Cuts depend on the lines at the cut alone, so a
passage is cut alike wherever it stands.  A line that repeats the one before also ends a
piece, and so does one that fills it, lest a few short lines said over and over are never cut.  A chunk runs from the last line of one piece to
the end of the next, so it never begins with short lines that stand before a passage; a
long line or piece is a chunk of its own too.  Chunks whose hash occurs again anywhere are
joined to runs.  A passage may begin and end between cuts, so runs of far fewer words than asked are
followed up: each is compared with its first occurrence line by line, and beyond its ends as long
as the lines agree.  What then has enough words goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from showreel.plans.tables import read_table
from showreel.session import shared_root

#: Words with which a line always ends its piece.
_SURE_CUT_WORDS = 8
#: Runs of repeated chunks are followed up from this part of the words asked for.
_LEAST_RUN = 5


def chunks(lines: list[str], min_words: int) -> Iterator[tuple[int, int, int, int]]:
    """First line and line after the last of each chunk of a text, and the text's words before each of the two."""
    before, start, last = 0, 0, None
    upto = [0]  # words before each line
    for i, line in enumerate(lines):
        own, n = xxh64_intdigest(line), len(line.split())
        upto.append(upto[-1] + n)
        rolling = (before * 0x9E3779B97F4A7C15 + own) % 2**64
        endless = n > 0 and (own == before or upto[-1] - upto[start] >= min_words)
        before = own
        if rolling * _SURE_CUT_WORDS < n << 64 or endless or i == len(lines) - 1:
            alone = i if n >= min_words else start
            if last is not None:
                yield last, i + 1, upto[last], upto[i + 1]
            if upto[i + 1] - upto[alone] >= min_words and alone != last:
                yield alone, i + 1, upto[alone], upto[i + 1]
            last, start = i, i + 1


def repeated_runs(found: list[dict], least_words: int) -> list[tuple]:
    """(start, stop, document, start there) of the runs that repeated chunks form, in stretches of ``least_words`` or more.

    Neighbouring chunks form one run where their first occurrences are neighbours as well.
    """
    stretches: list[list[dict]] = []
    stop = -1
    for chunk in sorted(found, key=lambda c: (c["start"], c["stop"])):
        if chunk["start"] > stop:
            stretches.append([])
        stretches[-1].append(chunk)
        stop = max(stop, chunk["stop"])
    runs = []
    for stretch in stretches:
        if max(c["words_upto"] for c in stretch) - stretch[0]["words_before"] < least_words:
            continue
        open_runs: dict[tuple, list[int]] = {}
        for c in stretch:
            source = c["first"]["key"], c["first"]["start"] - c["start"]
            run = open_runs.get(source)
            if run and c["start"] <= run[1]:
                run[1] = max(run[1], c["stop"])
                continue
            if run:
                runs.append((*run, source[0], run[0] + source[1]))
            open_runs[source] = [c["start"], c["stop"]]
        runs += [(*run, document, run[0] + apart) for (document, apart), run in open_runs.items()]
    return runs


def with_surroundings(lines: list[str], start: int, stop: int, min_words: int) -> tuple[int, str]:
    """Lines ``start`` to ``stop`` with as many before and after them as hold ``min_words`` words, and the number of those before."""
    first, last = start, stop
    words = 0
    while first > 0 and words < min_words:
        first -= 1
        words += len(lines[first].split())
    words = 0
    while last < len(lines) and words < min_words:
        words += len(lines[last].split())
        last += 1
    return start - first, "\n".join(lines[first:last])


def without_repeats(text: str, repeats: list[dict], min_words: int) -> tuple[str, int]:
    """The text without runs of repeated lines of ``min_words`` or more, and the number of lines removed."""
    lines = text.split("\n")
    repeated = [False] * len(lines)
    for r in repeats:
        original, start, stop = r["original"].split("\n"), r["start"], r["stop"]
        shift = start - r["lead"]  # from a line of the original to one of this text
        for i in range(start, min(stop, len(lines))):
            repeated[i] |= i - shift < len(original) and lines[i] == original[i - shift]
        for way in (range(start - 1, max(shift, 0) - 1, -1), range(stop, min(shift + len(original), len(lines)))):
            for i in way:
                if lines[i] != original[i - shift]:
                    break
                repeated[i] = True
    kept, run = [], []
    for line, again in [*zip(lines, repeated), (None, False)]:
        if again:
            run.append(line)
            continue
        if sum(len(x.split()) for x in run) < min_words:
            kept += run
        run = []
        if line is not None:
            kept.append(line)
    return "\n".join(kept), len(lines) - len(kept)


def drop_repeated_passages(
    docs: DataFrame, min_words: int = 50, key: str = "doc_id", text: str = "text", removed: str | None = None
) -> DataFrame:
    """All rows of ``docs``, with passages of ``min_words`` or more words left only where they occur first.

    First means in the document of smallest key, then at the smallest line.  Rows, columns and
    their order stay; ``removed`` names a further column for the number of lines removed.  A
    document that consists of repeated passages keeps an empty text.  Null texts stay null.
    Documents with a null key stay as they are.  Rows that repeat a key lose a passage
    only where their own lines hold it.
    """
    shared_root(docs.sparkSession)
    keyed = docs.filter(F.col(key).isNotNull())
    rows = keyed.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [], [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                lines = (value.as_py() or "").split("\n")
                for chunk in chunks(lines, min_words):
                    for column, x in zip(found, (i, *chunk, xxh3_128_digest("\n".join(lines[chunk[0] : chunk[1]])))):
                        column.append(x)
            at, *places, hashes = found
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(x, pa.int32()) for x in places), pa.array(hashes, pa.binary())],
                ["key", "start", "stop", "words_before", "words_upto", "chunk"],
            )

    cuts = rows.mapInArrow(cut, f"key {kind}, start int, stop int, words_before int, words_upto int, chunk binary")
    place = F.struct("key", "start")
    # Checkpointed, so that Spark can split the join rows of a very frequent chunk.
    again = cuts.groupBy("chunk").agg(F.count("*").alias("n"), F.min(place).alias("first")).filter("n > 1").drop("n").checkpoint()
    joined = F.udf(lambda found: repeated_runs(found, min_words // _LEAST_RUN), f"array<struct<start int, stop int, first {kind}, first_start int>>")
    runs = (
        cuts.join(again, "chunk").filter(place != F.col("first"))
        .groupBy("key").agg(F.collect_list(F.struct("start", "stop", "words_before", "words_upto", "first")).alias("found"))
        .select("key", F.explode(joined("found")).alias("run"))
        .select("key", "run.start", "run.stop", "run.first", "run.first_start", (F.col("run.first_start") + F.col("run.stop") - F.col("run.start")).alias("first_stop"))
        .checkpoint()
    )
    marks = _unused(docs, "marks")
    # Each first occurrence is taken from its document once, however many runs repeat it.
    wanted = runs.groupBy(F.col("first").alias(f"{marks}_key")).agg(F.collect_set(F.struct("first_start", "first_stop")).alias(marks))

    @F.udf("array<struct<first_start int, first_stop int, lead int, original string>>")
    def taken(value: str | None, at: list[dict]):
        lines = (value or "").split("\n")
        return [(*a, *with_surroundings(lines, *a, min_words)) for a in at]

    # Both joins take the documents by key, so that Spark moves them once where all their columns are needed.
    originals = (
        keyed.join(wanted, F.col(key) == F.col(f"{marks}_key"))
        .select(F.col(f"{marks}_key").alias("first"), F.explode(taken(F.col(text), F.col(marks))).alias("original"))
        .select("first", "original.*")
    )
    repeats = (
        runs.join(originals, ["first", "first_start", "first_stop"])
        .groupBy("key").agg(F.collect_list(F.struct("start", "stop", "lead", "original")).alias(marks))
        .withColumnRenamed("key", f"{marks}_key")
    )
    cleaned = F.udf(lambda t, r: without_repeats(t, r, min_words) if t and r else (t, 0), "text string, removed long")
    marked = keyed.join(repeats, F.col(key) == F.col(f"{marks}_key"), "left").withColumn(marks, cleaned(F.col(text), F.col(marks)))
    columns = [F.col(f"{marks}.text").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns]
    counted = [F.col(f"{marks}.removed").alias(removed)] if removed else []
    unnamed = docs.filter(F.col(key).isNull())
    return marked.select(*columns, *counted).union(unnamed.select("*", *([F.lit(0).cast("long")] if removed else [])))


def _unused(docs: DataFrame, name: str) -> str:
    """The name, with as many underscores after it as it takes to differ from all columns."""
    while any(c.lower().startswith(name) for c in docs.columns):
        name += "_"
    return name


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs, removed="removed_lines")
