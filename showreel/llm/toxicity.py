"""Toxicity scores by a support vector machine over a subsequence string kernel.

The kernel compares words by the letter sequences they share, gaps allowed at a discount,
so an insult with letters inserted or parted still resembles itself.  A power of that
likeness keeps words apart that share a few sequences by chance.  A sentence is the sum of its words.
Nyström landmarks, words that tell the classes apart and common ones, turn the kernel into
a few features, on which a linear machine is trained.  Letters of all scripts count: those of
other scripts than Latin are mapped to as many codes, each to the same one always.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from showreel.llm.token_ids import slices
from showreel.plans.tables import read_table

#: Letters in a subsequence, the widest span of one, and the discount of each letter skipped.
_LETTERS, _WIDEST, _GAP = 4, 9, 0.5
#: Power of the likeness of two words.
_POWER = 3
#: Signs that may stand around a word.
_MARKS = ".,!?;:$%&*#|\"'()"
#: Longer words are seen through windows that overlap by more than the widest span.
_WINDOW, _STEP = 20, 10
#: Words of a sentence that are seen at once.
_SENTENCE_WORDS = 4
#: Log-odds between the classes from which a word is telling.
_TELLING_ODDS = 3.0
#: Different toxic texts that must hold it, however many there are, so that insults of rare languages count too.
_TELLING_TEXTS = 5
#: Letters of a word's beginning, which inflected and compound forms share.
_BEGINNING = 5
#: Sentences of a text, the worst ones, by which it is judged: toxic texts insult more than once.
_WORST = 3
#: Fits after the first one, in which the worst sentence of each clean text counts as much as all others.
_HARDER_FITS = 3


def _code(letter: str) -> int:
    """1 to 26 for a letter of any script, whatever its case, 27 for "{" and 0 for other signs."""
    small = letter.lower()[0]
    if "a" <= small <= "{":
        return ord(small) - 96
    return ord(small) * 7 % 26 + 1 if letter.isalpha() else 0


_CODES = np.array([_code(chr(i)) for i in range(0x10000)])


@lru_cache(maxsize=None)
def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the subsequences of a word and their weights, scaled to one in sum of squares."""
    at = [c for c in combinations(range(length), _LETTERS) if c[-1] - c[0] < _WIDEST]
    at = np.array(at, np.int64).reshape(-1, _LETTERS)
    weight = _GAP ** (at[:, -1] - at[:, 0] + 1 - _LETTERS).astype(np.float32)
    return at, (weight / max(1e-9, np.sqrt((weight**2).sum()))).astype(np.float32)


def _coded(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of words (or windows) of one length: word numbers, codes of their subsequences, weights.

    Letters are 1 to 26 and the ends of a word 27; whatever else stands in it is a gap.
    """
    by_length: dict[int, tuple[list[int], list[str]]] = {}
    for i, w in enumerate(words):
        w = f"{{{w}{{"  # "{" follows "z"
        for start in range(0, max(1, len(w) - _WINDOW + _STEP), _STEP) if len(w) > _WINDOW else (0,):
            part = w[start : start + _WINDOW]
            at, parts = by_length.setdefault(len(part), ([], []))
            at.append(i)
            parts.append(part)
    for length, (at, parts) in by_length.items():
        if length < _LETTERS:
            continue
        letters = np.frombuffer("".join(parts).encode("utf-32-le"), "<u4").reshape(-1, length)
        letters = np.where(letters < len(_CODES), _CODES[np.minimum(letters, len(_CODES) - 1)], letters % 26 + 1)
        where, weight = _subsequences(length)
        for i in range(0, len(parts), 4096):
            chosen = letters[i : i + 4096][:, where]
            codes = ((chosen[..., 0] * 28 + chosen[..., 1]) * 28 + chosen[..., 2]) * 28 + chosen[..., 3]
            codes[(chosen == 0).any(axis=2)] = 0
            yield np.array(at[i : i + 4096]), codes, weight


class Words:
    """Texts of an Arrow array as distinct words, their order, and where sentences and texts begin."""

    def __init__(self, texts: pa.Array):
        spaced = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " \n ")
        parts = pc.split_pattern(spaced, " ")
        coded = parts.flatten().dictionary_encode()
        self.words, self.order = coded.dictionary.to_pylist(), coded.indices.to_numpy().astype(np.int64)
        offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        self.texts = offsets[:-1]
        single = np.fromiter((len(w) == 1 and w.isalpha() for w in self.words), bool, len(self.words))[self.order]
        self._join_letters(single, offsets)
        ends = np.fromiter((w[-1:] in ".!?\n" and w != "" for w in self.words), bool, len(self.words))[self.order]
        bare: dict[str, int] = {}
        self.order = np.fromiter((bare.setdefault(w.strip(_MARKS), len(bare)) for w in self.words), np.int64, len(self.words))[self.order]
        self.words = list(bare)
        begins = np.concatenate([[True], ends[:-1]]) if len(ends) else ends
        begins[self.texts] = True
        since = np.arange(len(begins)) - np.maximum.accumulate(np.where(begins, np.arange(len(begins)), 0))
        self.sentences = np.flatnonzero(since % _SENTENCE_WORDS == 0)

    def _join_letters(self, single: np.ndarray, offsets: np.ndarray) -> None:
        """Letters that stand alone, four or more in a row, count as one word in the place of the first."""
        edges = np.diff(np.concatenate([[0], single, [0]]).astype(np.int8))
        for start, stop in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)):
            if stop - start < _LETTERS:
                continue
            cuts = [start, *offsets[(offsets > start) & (offsets < stop)], stop]
            for a, b in zip(cuts, cuts[1:]):
                self.words.append("".join(self.words[k] for k in self.order[a:b]))
                self.order[a] = len(self.words) - 1


class ToxicityModel:
    """Landmarks by letter sequence, their weights, and the scale that turns a decision into a probability."""

    def __init__(self, columns: np.ndarray, landmarks: np.ndarray, weights: np.ndarray, slope: np.ndarray, shift: float):
        self.columns, self.landmarks, self.weights, self.slope, self.shift = columns, landmarks, weights, slope, shift

    def word_scores(self, words: list[str]) -> np.ndarray:
        return _kernel(words, self.landmarks, self.columns) @ self.weights

    def decisions(self, texts: pa.Array) -> np.ndarray:
        """The largest sentence scores of each text, in falling order and zeros where it has no more, and the mean of all its scores."""
        seen = Words(texts)
        sums = np.add.reduceat(self.word_scores(seen.words)[seen.order], seen.sentences)
        text = np.searchsorted(seen.texts, seen.sentences, side="right") - 1
        order = np.lexsort((-sums, text))
        place = np.arange(len(order)) - np.searchsorted(text, text)  # text numbers are sorted
        worst, top = np.zeros((len(seen.texts), _WORST + 1)), place < _WORST
        worst[text[top], place[top]] = sums[order][top]
        worst[:, -1] = np.bincount(text, sums, len(worst)) / np.bincount(text, minlength=len(worst))
        return worst

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(self.decisions(texts) @ self.slope + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _kernel(words: list[str], landmarks: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The kernel of each word with each landmark; ``columns`` maps sequences to rows of ``landmarks``.

    Landmarks are summed up one after the other, so that each sum runs over neighbouring numbers in little memory.
    """
    out = np.zeros((len(words), landmarks.shape[1]), np.float32)
    by_landmark = np.ascontiguousarray(landmarks.T)
    for at, codes, weight in _coded(words):
        known = columns[codes]
        row, k = np.nonzero(known)
        if not len(row):
            continue
        first = np.flatnonzero(np.diff(row, prepend=-1))
        found, weights = known[row, k], weight[k]
        sums = np.stack([np.add.reduceat(values[found] * weights, first) for values in by_landmark], axis=1)
        np.maximum.at(out, at[row[first]], sums)  # a long word is as like a landmark as its likest part
    return out**_POWER


def _linear_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights (the bias last) of a machine with squared hinge loss, by accelerated gradient descent."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    step = 1 / (2 * np.linalg.norm(x.T * weight @ x, 2) / weight.sum() + 1e-4)
    w = before = np.zeros(x.shape[1])
    for i in range(rounds):
        ahead = w + i / (i + 3) * (w - before)
        slack = np.maximum(0, 1 - y * (x @ ahead)) * weight
        before, w = w, ahead - step * (1e-4 * ahead - 2 * (x.T @ (slack * y)) / weight.sum())
    return w


def _telling(units: np.ndarray, text_of: np.ndarray, toxic: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which units occur nearly only in toxic texts, how well they tell, and in how many clean texts they are."""
    unit, text = np.unique(np.stack([units, text_of]), axis=1)  # each unit once a text
    bad, good = np.bincount(unit, toxic[text], n), np.bincount(unit, ~toxic[text], n)
    all_bad, all_good = np.bincount(~toxic[np.unique(text_of)], minlength=2)
    odds = np.log((bad + 0.5) / (all_bad + 1)) - np.log((good + 0.5) / (all_good + 1))
    return (odds >= _TELLING_ODDS) & (bad >= _TELLING_TEXTS), odds * np.sqrt(bad), good


def train(texts: list[str], toxic: np.ndarray, n_landmarks: int = 64, most_clean: int = 40_000) -> ToxicityModel:
    """A model from texts and their labels (0 or 1).

    Every sentence of a clean text is an example of the clean class, or ``most_clean`` of them, evenly
    spread over all texts, where there are more; of a toxic text, those
    sentences are examples that hold a word found nearly only in toxic texts.  Further fits
    weigh the worst sentence of each clean text.  Without both classes the score is the share of toxic texts.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 0.001, 0.999)
        return ToxicityModel(np.zeros(28**_LETTERS, np.int32), np.zeros((1, 1), np.float32), np.zeros(1), np.zeros(_WORST + 1), float(np.log(share / (1 - share))))
    seen = Words(pa.array(texts))
    text_of = np.searchsorted(seen.texts, np.arange(len(seen.order)), side="right") - 1
    usable = np.array([sum(c.isalpha() for c in w) >= _LETTERS - 2 for w in seen.words])  # both ends of a word count too
    starts: dict[str, int] = {}
    start_of = np.array([starts.setdefault(w[:_BEGINNING], len(starts)) for w in seen.words])
    firsts: dict[tuple[str, bool], int] = {}
    copy_of = np.array([firsts.setdefault(x, i) for i, x in enumerate(zip(texts, toxic.tolist()))])[text_of]  # copies count once
    telling_words, word_worth, in_clean = _telling(seen.order, copy_of, toxic, len(seen.words))
    telling_starts, start_worth, _ = _telling(start_of[seen.order], copy_of, toxic, len(starts))
    marks = usable & (telling_words | telling_starts[start_of])
    # Landmarks: the most telling words, one for each beginning, and the words most frequent in clean texts.
    worth = np.where(usable, np.maximum(word_worth, start_worth[start_of]), -np.inf)
    order = np.argsort(-worth, kind="stable")
    telling = order[np.sort(np.unique(start_of[order], return_index=True)[1])][: n_landmarks // 2]
    common = np.argsort(-np.where(usable, in_clean, -1), kind="stable")[: n_landmarks - len(telling)]
    chosen = list(dict.fromkeys(seen.words[i] for i in [*telling, *common]))

    sequences: Counter = Counter()
    for at, codes, weight in _coded(chosen):
        for i, row in zip(at, codes):
            for c, v in zip(row, weight):
                if c:
                    sequences[(int(c), int(i))] += float(v)
    columns = np.zeros(28**_LETTERS, np.int32)
    known = sorted({c for c, _ in sequences})
    columns[known] = np.arange(1, len(known) + 1)
    landmarks = np.zeros((len(known) + 1, len(chosen)), np.float32)
    for (c, i), v in sequences.items():
        landmarks[columns[c], i] = v

    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64) ** _POWER)
    kept = values > 1e-4 * values.max()
    whitened = vectors[:, kept] / np.sqrt(values[kept])
    of_text = text_of[seen.sentences]
    # A label says nothing of where a toxic text is toxic: its examples are the sentences with telling words.
    worth = np.logical_or.reduceat(marks[seen.order], seen.sentences)
    positive = toxic[of_text] & (worth | ~worth[toxic[of_text]].any())
    clean = np.flatnonzero(~toxic[of_text])
    rows = np.concatenate([np.flatnonzero(positive), clean[np.linspace(0, len(clean) - 1, min(len(clean), most_clean)).astype(int)]])
    sizes = np.diff(seen.sentences, append=len(seen.order))[rows]
    words = seen.order[np.repeat(seen.sentences[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
    used, words = np.unique(words, return_inverse=True)
    features = _kernel([seen.words[i] for i in used], landmarks, columns) @ whitened
    sentences = np.add.reduceat(features[words], np.cumsum(sizes) - sizes)
    y = np.where(positive[rows], 1.0, -1.0)
    machine = _linear_machine(sentences, y, np.where(y > 0, 1 / (y > 0).sum(), 1 / (y < 0).sum()))
    for _ in range(_HARDER_FITS):  # a text scores as its worst sentence, so those of clean texts must be told apart
        by_score = np.lexsort((-(sentences @ machine[:-1]), of_text[rows]))
        worst = by_score[np.unique(of_text[rows][by_score], return_index=True)[1]]
        hard = (y > 0) | np.isin(np.arange(len(y)), worst)
        weight = np.where(y > 0, 1 / (y > 0).sum(), np.where(hard, 0.5 / max(1, (hard & (y < 0)).sum()), 0) + 0.5 / (y < 0).sum())
        machine = _linear_machine(sentences, y, weight)
    model = ToxicityModel(columns, landmarks, whitened @ machine[:-1], np.zeros(_WORST + 1), 0.0)
    model.slope, model.shift = _calibrated(model.decisions(pa.array(texts)), toxic)
    return model


def _calibrated(scores: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and shift of a logistic curve through the decisions, by Newton's method."""
    mean, scale = scores.mean(axis=0), scores.std(axis=0) + 1e-9
    x = np.hstack([(scores - mean) / scale, np.ones((len(scores), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ w)
        w += np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + 1e-3 * np.eye(len(w)), x.T @ (toxic - p) - 1e-3 * w)
    return w[:-1] / scale, float(w[-1] - (w[:-1] * mean / scale).sum())


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: every fifth by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = 3000, most_chars: int = 30_000) -> ToxicityModel:
    """Train on at most ``most_documents`` labelled documents that aren't held out, chosen by a hash of their key.

    Those of more than ``most_chars`` characters are left out of the training, not of the scoring.
    """
    chosen = (
        labels.select("doc_id", "toxic").filter("doc_id is not null and toxic is not null").filter(~held_out())
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_documents)
    )
    short = docs.select("doc_id", "text").filter(F.coalesce(F.length("text"), F.lit(0)) <= most_chars)
    rows = short.join(F.broadcast(chosen), "doc_id").select("doc_id", F.coalesce("text", F.lit("")), "toxic").collect()
    rows.sort()
    return train([r[1] for r in rows], np.array([r[2] for r in rows], bool))


def with_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "toxicity", text: str = "text") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1, higher where a text is likelier toxic.

    Null texts score like empty ones.  A column of the same name is replaced; all others stay.
    """
    rest = docs.drop(score)
    kept = rest.columns
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a table of fixed size

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.probabilities(part) for _, part in slices(batch.column(kept.index(text)))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *found]))], [*kept, score])

    return rest.mapInArrow(scored, StructType([*rest.schema.fields, StructField(score, DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose toxicity is below ``limit``."""
    sent, column = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(column)):
                yield batch.slice(start, len(texts)).filter(pa.array(sent.value.probabilities(texts) < limit))

    return docs.mapInArrow(clean, docs.schema)


def toxicity_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity score of every document, with whether it was held out from training."""
    docs = read_table(spark, tables, "documents")
    scored = with_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, read_table(spark, tables, "labels")), "score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
