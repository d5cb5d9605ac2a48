"""Token ids of whole columns of text, from the vocabulary files of the tokenizers library.

Byte-pair encoding treats every word on its own, and words repeat.  So each
batch of texts is cut into words by Arrow, every distinct word is encoded once,
and the ids of the texts are gathered from those of their words.  The ids are
the same as those of encoding each text whole; texts whose white space or
control strings would make a difference are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are cut into words at once; bounds a task's memory.
SLICE_BYTES = 8 << 20
#: Distinct words whose ids a Python worker keeps between batches.
CACHED_WORDS = 500_000

#: Ends of words that byte-pair encoding keeps apart from the letters or digits before them.
_MARKS = ".,!?;:$%&*#|"
#: Texts encoded whole: those with control strings, rare spaces, or runs of spaces that join across words.
_WHOLE_IF = {
    "byte": r"[\x{0b}\x{0c}\x{1c}-\x{1f}\x{85}\t\r]|[^\P{Z} ]|[ \n][ \n](?:[ \n]|\z)|<\|",
    "word": r"[\x{1c}-\x{1f}\x{85}]|<\|",
}


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut an array of texts into (first row, rows) of at most ``most`` bytes, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


class WordwiseTokenizer:
    """Ids of texts by a vocabulary whose words are encoded independently of each other.

    ``joined="byte"``: byte-level vocabularies, where a word holds the space before it;
    ``joined="word"``: vocabularies that drop white space and mark the ends of words.
    """

    def __init__(self, path: str, joined: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.plain = Tokenizer.from_file(path)
        self.plain.encode_special_tokens = True
        self.joined = joined
        vocabulary = self.plain.get_vocab()
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that start (byte) or end (word) a word
        for token, i in vocabulary.items():
            self.edge[i] = token.startswith("\u0120") if joined == "byte" else token.endswith("</w>")
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.pool, self.begin, self.size = (np.zeros(0, t) for t in (np.uint32, np.int64, np.int64))

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words: most of them joined to long texts, the others one by one."""
        if self.joined == "byte":
            easy = [w for w in words if w[:1] == " " and len(w) > 1]
        else:
            easy = [w for w in words if w.isalpha() and "\u0130" not in w]  # its lower case is two characters
        ids, sizes = [], []
        for i in range(0, len(easy), 200):
            some = easy[i : i + 200]
            ids.append(self._ids(("" if self.joined == "byte" else " ").join(some)))
            at = np.flatnonzero(self.edge[ids[-1]])
            at = np.append(at, len(ids[-1])) if self.joined == "byte" else np.append(-1, at)
            sizes.append(np.diff(at))
        quick = set(easy)
        rest = [w for w in words if w not in quick]
        for e in self.plain.encode_batch_fast(rest, add_special_tokens=False):
            ids.append(np.array(e.ids, np.uint32))
            sizes.append([len(ids[-1])])
        new = np.concatenate(sizes).astype(np.int64)
        self.begin = np.concatenate([self.begin, len(self.pool) + np.cumsum(new) - new])
        self.size = np.concatenate([self.size, new])
        self.pool = np.concatenate([self.pool, *ids])
        self.rows.update(zip(easy + rest, range(len(self.rows), len(self.begin))))

    def _word_rows(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct word the rows of its two parts: the word and the marks after it."""
        cores, marks = [], []
        for w in words:
            core = w.rstrip(_MARKS)
            if core is not w and core and core[-1].isalnum():
                cores.append(core)
                marks.append(w[len(core) :])
            else:
                cores.append(w)
                marks.append("")
        if len(self.rows) > CACHED_WORDS:
            self._forget()
        if missing := list({*cores, *marks}.difference(self.rows)):
            self._learn(missing)
        return tuple(np.fromiter(map(self.rows.__getitem__, x), np.int64, len(x)) for x in (cores, marks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and where each text's ids end; null counts as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _WHOLE_IF[self.joined])
        cut = pc.if_else(whole, "", texts)
        if self.joined == "byte":
            cut = pc.replace_substring(pc.replace_substring(cut, " ", "\x1f "), "\n", "\x1f\n\x1f")
            parts = pc.split_pattern(cut, "\x1f")
        else:
            parts = pc.utf8_split_whitespace(pc.ascii_lower(cut))
        ends = parts.offsets.to_numpy()[1:] - parts.offsets[0].as_py()
        coded = parts.flatten().dictionary_encode()
        rows = np.stack(self._word_rows(coded.dictionary.to_pylist()), axis=1)[coded.indices.to_numpy()].ravel()
        n = self.size[rows]
        done = np.cumsum(n)
        out = self.pool[np.repeat(self.begin[rows] - done + n, n) + np.arange(done[-1] if len(done) else 0)]
        upto = np.concatenate([[0], done])[2 * ends]
        if pc.any(whole).as_py():
            return self._with_whole(texts, whole.to_numpy(zero_copy_only=False), out, upto)
        return out, upto

    def _with_whole(self, texts: pa.Array, whole: np.ndarray, out: np.ndarray, upto: np.ndarray):
        pieces = np.split(out, upto[:-1])
        for i in np.flatnonzero(whole):
            pieces[i] = self._ids(texts[i].as_py())
        return np.concatenate(pieces), np.cumsum([len(p) for p in pieces])


def encode_documents(
    batch: pa.RecordBatch, path: str, joined: str, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """For slices of a batch of (key, text): keys, the ids of all texts with ``end_id`` after each, and their ends."""
    for start, texts in slices(batch.column(1)):
        ids, ends = tokenizer(path, joined).encode(texts)
        yield batch.column(0).slice(start, len(texts)), np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)


def binary_column(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per end: the little-endian bytes of ``data`` since the end before."""
    offsets = np.concatenate([[0], ends]) * data.itemsize
    if offsets[-1] >= 2**31:
        raise ValueError("a text of over two gigabytes of ids can't be one value")
    return pa.Array.from_buffers(
        pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    )


@lru_cache(maxsize=2)
def tokenizer(path: str, joined: str) -> WordwiseTokenizer:
    """One tokenizer per Python worker and vocabulary, kept between tasks."""
    return WordwiseTokenizer(path, joined)
