"""Hard negatives for contrastive training: rows of another label nearly as close to an anchor as its positives.

Scores are inner products of integer vectors and must be exact, since ties and bounds decide
what is chosen.  Fast matrix products work on 32-bit floats, which hold integers below 2**24 only.
So vectors are taken modulo a few small primes, one product is computed for each prime without any
rounding, and the Chinese remainder theorem puts the exact signed scores together.  Each task
keeps the best few rows of every anchor, and windows over these choose the best of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showreel.session import fresh_dir

#: Rows and anchors whose scores are held at once.
_ROWS, _ANCHORS = 2048, 512
_NONE = np.iinfo(np.int64).min
#: Scores beyond this could overflow while they are compared.
_MOST_SCORE = 2**54


def primes_for(dimensions: int, most: int) -> list[int]:
    """The largest primes whose products stay exact in 32-bit floats, enough to tell all scores up to ``most`` apart."""
    found, product = [], 1
    candidate = 2 * int((2**24 / max(1, dimensions)) ** 0.5) - 1
    while product <= 2 * most + 1:
        while candidate > 2 and any(candidate % q == 0 for q in range(2, int(candidate**0.5) + 1)):
            candidate -= 1
        if candidate < 3:
            raise ValueError("vectors have too many dimensions")
        found.append(candidate)
        product *= candidate
        candidate -= 1
    return found


def residues(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The vectors modulo each prime, from minus half of it to half of it."""
    return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of ``a`` with all of ``b``, given as residues.

    One digit is added for each prime, in a number system whose digits are centred on zero, so signs come out right.
    """
    scores, step = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for x, y, p in zip(a, b, primes):
        digit = ((x @ y.T).astype(np.int64) - scores) % p * pow(step, -1, p) % p
        scores += np.where(digit > p // 2, digit - p, digit) * step
        step *= p
    return scores


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Columns and values of the ``k`` largest scores of each row, the first among equals; changes ``scores``."""
    row, at, value = np.arange(len(scores)), [], []
    for _ in range(min(k, scores.shape[1])):
        at.append(scores.argmax(axis=1))
        value.append(scores[row, at[-1]])
        scores[row, at[-1]] = _NONE
    return np.stack(at, axis=1), np.stack(value, axis=1)


class _Kept:
    """The best ``k`` ids and scores so far for each of ``n`` lists, by score, then smaller id."""

    def __init__(self, n: int, k: int):
        self.k, self.ids, self.scores = k, np.zeros((n, k), np.int64), np.full((n, k), _NONE)

    def add(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer rows (in order of id) to the lists from ``first`` on; ``scores`` is changed."""
        at, value = _best(scores, self.k)
        own = slice(first, first + len(scores))
        all_ids, all_scores = np.hstack([self.ids[own], ids[at]]), np.hstack([self.scores[own], value])
        order = np.lexsort((all_ids, -np.maximum(all_scores, _NONE + 1)), axis=1)[:, : self.k]
        self.ids[own], self.scores[own] = (np.take_along_axis(x, order, axis=1) for x in (all_ids, all_scores))

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List number, id and score of everything kept."""
        lists, k = np.nonzero(self.scores > _NONE)
        return lists, self.ids[lists, k], self.scores[lists, k]


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Lists of integers as rows; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), dimensions), np.int64)
    out[np.arange(dimensions) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


class _Anchors:
    """A block of anchors, as sent to every task."""

    def __init__(self, rows: pa.Table, dimensions: int, primes: list[int]):
        rows = rows.combine_chunks()
        self.ids, self.labels = (rows.column(n).to_numpy() for n in ("id", "label_no"))
        self.primes, self.dimensions = primes, dimensions
        vectors = rows.column("vector").combine_chunks()
        self.residues = residues(_matrix(vectors, dimensions), primes)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """By tile: which anchors, the rows' ids in order, the rows' labels, and the scores."""
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                some = batch.slice(start, _ROWS)
                ids = some.column("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                labels = some.column("label_no").to_numpy()[order]
                own = [x[order] for x in residues(_matrix(some.column("vector"), self.dimensions), self.primes)]
                for a in range(0, len(self.ids), _ANCHORS):
                    at = slice(a, a + _ANCHORS)
                    yield at, ids[order], labels, exact_scores([x[at] for x in self.residues], own, self.primes)


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names.split())


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3, percent: tuple[int, int] = (50, 95),
    scale: float = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label", block_anchors: int = 20_000,
) -> DataFrame:
    """Columns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Components become ``floor(scale * x)``, and a score is the inner product of two such vectors.  An
    anchor's positives are the ``n_positives`` best other rows of its label.  For each of them the
    ``n_negatives`` best rows of other labels are given whose score lies within ``percent`` of the
    positive's.  Higher scores come first, then smaller keys.

    Rows with a null key, label or vector, or with a null or non-finite component, take no part; shorter vectors
    count as if zeros followed.  Rows that repeat a key take part each, but are no partners of an anchor of
    that key; of anchors that repeat a key the smallest by label and vector counts.  Keys are integers, and other columns are left out.

    Anchors are the query set: they are sent to the tasks in blocks of about ``block_anchors``, and all rows
    are read twice for each block.  A task holds the best few rows of one block's anchors, whatever it reads.
    """
    spark = rows.sparkSession
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (
        rows.withColumn("is_anchor", F.coalesce(anchors, F.lit(False)))
        .select(F.col(key).cast("long").alias("id"), F.xxhash64(label).alias("label_no"), F.col(label).alias("named"), F.col(vector).cast("array<double>").alias("v"), "is_anchor")
        .filter(F.col("id").isNotNull() & F.col("named").isNotNull() & F.col("v").isNotNull()).filter(finite)
    )
    scaled = F.transform("v", lambda x: F.floor(x * F.lit(float(scale))))
    largest = F.array_max(F.transform("v", lambda x: F.abs(F.floor(x * F.lit(float(scale))).cast("double"))))
    seen = usable.agg(F.max(F.size("v")), F.max(largest), F.count_if("is_anchor")).first()
    dimensions, most, n_anchors = seen[0] or 0, int(seen[1] or 0), seen[2]
    if dimensions * most**2 > _MOST_SCORE:
        raise ValueError("scores are too large; use a smaller scale")
    primes = primes_for(dimensions, dimensions * most**2)
    vectors = usable.select("id", "label_no", scaled.alias("vector"), "is_anchor")
    n_blocks = -(-n_anchors // block_anchors)
    path = fresh_dir(spark, "hard-negatives")
    for b in range(n_blocks):
        own = vectors.filter(F.col("is_anchor") & (F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == b))
        distinct = own.groupBy("id").agg(F.min(F.struct("label_no", "vector")).alias("r")).select("id", "r.*").orderBy("id")
        block = _Anchors(distinct.toArrow(), dimensions, primes)
        found = _negatives_of(vectors.drop("is_anchor"), block, n_positives, n_negatives, percent)
        found.write.mode("append").parquet(path)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return spark.read.schema(schema).parquet(path) if n_blocks else spark.createDataFrame([], schema)


def _negatives_of(rows: DataFrame, block: _Anchors, n_positives: int, n_negatives: int, percent: tuple[int, int]) -> DataFrame:
    context = rows.sparkSession.sparkContext
    sent = context.broadcast(block)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent.value
        kept = _Kept(len(anchors.ids), n_positives)
        for at, ids, labels, scores in anchors.scores(batches):
            other = (anchors.labels[at, None] != labels) | (anchors.ids[at, None] == ids)
            scores[other] = _NONE
            kept.add(at.start, ids, scores)
        lists, ids, scores = kept.found()
        yield _batch("anchor_id positive_id positive_score", anchors.ids[lists], ids, scores)

    near = rows.mapInArrow(nearest, "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = near.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= n_positives).drop("n").distinct().orderBy("anchor_id", "positive_score", "positive_id").toArrow()
    # A few rows for each anchor of the block.
    chosen = context.broadcast([positives.column(i).to_numpy() for i in range(3)])

    def hardest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, (anchor_ids, positive_ids, limits) = sent.value, chosen.value
        anchor = np.searchsorted(anchors.ids, anchor_ids)
        low, high = -(-limits * percent[0] // 100), limits * percent[1] // 100
        kept = _Kept(len(anchor), n_negatives)
        for at, ids, labels, scores in anchors.scores(batches):
            first, last = np.searchsorted(anchor, [at.start, at.stop])
            scores[(anchors.labels[at, None] == labels) | (anchors.ids[at, None] == ids)] = _NONE
            for part in range(first, last, _ANCHORS):
                pairs = slice(part, min(last, part + _ANCHORS))
                own = scores[anchor[pairs] - at.start]
                own[(own < low[pairs, None]) | (own > high[pairs, None])] = _NONE
                kept.add(part, ids, own)
        lists, ids, scores = kept.found()
        yield _batch("anchor_id positive_id positive_score negative_id negative_score", anchor_ids[lists], positive_ids[lists], limits[lists], ids, scores)

    hard = rows.mapInArrow(hardest, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n_negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
