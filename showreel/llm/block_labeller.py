"""A recurrent labeller of page blocks: which ones are the main text, judged in the context of the whole page.

Each block is a vector of its hashed tag path and words and a few numbers.  An LSTM reads the
blocks of a page forwards, another one backwards, and both states together label every block.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np

from showreel.llm.html_blocks import Block

_PATH, _WORDS, _NUMBERS, _HIDDEN = 128, 32, 4, 16
_SIZE = _PATH + _WORDS + _NUMBERS
#: Blocks, with padding, that are labelled at once.
_AT_ONCE = 20_000


@lru_cache(maxsize=100_000)
def _bucket(word: str, size: int) -> int:
    return crc32(word.encode()) % size


def block_vectors(blocks: Sequence[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), _SIZE), np.float32)
    path, buckets = (), []
    for i, block in enumerate(blocks):
        words = block.text.split()
        if block.path is not path:  # neighbours mostly share it
            path, buckets = block.path, [_bucket(name, _PATH) for name in set(block.path)]
        out[i, buckets] = 1
        counts = np.bincount([_bucket(w, _WORDS) for w in words], minlength=_WORDS)
        out[i, _PATH : _PATH + _WORDS] = counts / max(1, np.sqrt((counts**2).sum()))
        ends = sum(block.text.count(c) for c in ".!?")
        out[i, -_NUMBERS:] = np.log1p(len(words)) / 5, block.linked, min(1, 5 * ends / len(words)), 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list]:
    """States of an LSTM over x (steps, pages, inputs), and what the gradient needs."""
    steps, pages, _ = x.shape
    h, c, states, seen = np.zeros((pages, _HIDDEN), np.float32), np.zeros((pages, _HIDDEN), np.float32), [], []
    inputs = x @ w[:_SIZE]
    for t in range(steps):
        gates = inputs[t] + h @ w[_SIZE:]
        i, f, o = (_sigmoid(gates[:, k * _HIDDEN : (k + 1) * _HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(gates[:, 3 * _HIDDEN :])
        before, c = c, f * c + i * g
        seen.append((h, before, c, i, f, o, g))
        h = o * np.tanh(c)
        states.append(h)
    return np.stack(states), seen


def _backward(w: np.ndarray, x: np.ndarray, seen: list, grad: np.ndarray) -> np.ndarray:
    """Gradient of the LSTM's weights, given that of its states."""
    of_gates = np.zeros((len(x), x.shape[1], 4 * _HIDDEN), np.float32)
    dh = dc = np.zeros_like(grad[0])
    recurrent = np.zeros_like(w[_SIZE:])
    for t in range(len(x) - 1, -1, -1):
        h, before, c, i, f, o, g = seen[t]
        dh, tanh = dh + grad[t], np.tanh(c)
        dc = dc + dh * o * (1 - tanh**2)
        of_gates[t] = np.hstack([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * tanh * o * (1 - o), dc * i * (1 - g**2)])
        recurrent += h.T @ of_gates[t]
        dh, dc = of_gates[t] @ w[_SIZE:].T, dc * f
    return np.vstack([np.tensordot(x, of_gates, axes=([0, 1], [0, 1])), recurrent])


def _padded(pages: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages as (steps, pages, inputs), the same with each page's blocks reversed, and each block's place there."""
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), _SIZE), np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i] = p
    place = np.arange(sizes.max())[:, None]
    back = np.where(place < sizes, sizes - 1 - place, place)
    return x, np.take_along_axis(x, back[:, :, None], axis=0), back


class BlockLabeller:
    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = [rng.normal(0, 0.1, (_SIZE + _HIDDEN, 4 * _HIDDEN)).astype(np.float32) for _ in range(2)]
        self.weights.append(np.zeros(2 * _HIDDEN + 1, np.float32))

    def _states(self, pages: Sequence[np.ndarray]):
        x, reverse, back = _padded(pages)
        ahead, seen = _forward(self.weights[0], x)
        behind, seen_back = _forward(self.weights[1], reverse)
        both = np.concatenate([ahead, np.take_along_axis(behind, back[:, :, None], axis=0)], axis=2)
        return both, (x, seen, reverse, seen_back, back)

    def fit(self, pages: Sequence[np.ndarray], labels: Sequence[np.ndarray], rounds: int = 8, rate: float = 0.01, seed: int = 7) -> None:
        """Train on pages (vectors by block) and labels (0 or 1 by block) with Adam, a few pages of like length at a time."""
        rng, step = np.random.default_rng(seed), 0
        order = np.argsort([len(p) for p in pages], kind="stable")
        groups = [order[i : i + 24] for i in range(0, len(order), 24)]
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for _ in range(rounds):
            for k in rng.permutation(len(groups)):
                own = groups[k]
                both, (x, seen, reverse, seen_back, back) = self._states([pages[i] for i in own])
                error = _sigmoid(both @ self.weights[2][:-1] + self.weights[2][-1])
                real = np.zeros(error.shape, bool)
                for i, j in enumerate(own):
                    real[: len(labels[j]), i] = True
                    error[: len(labels[j]), i] -= labels[j]
                error = (error * real / real.sum()).astype(np.float32)
                grad = error[:, :, None] * self.weights[2][:-1]
                behind = np.take_along_axis(grad[:, :, _HIDDEN:], back[:, :, None], axis=0)
                found = [
                    _backward(self.weights[0], x, seen, grad[:, :, :_HIDDEN]),
                    _backward(self.weights[1], reverse, seen_back, behind),
                    np.append((both * error[:, :, None]).sum(axis=(0, 1)), error.sum()),
                ]
                step += 1
                for w, g, m, v in zip(self.weights, found, mean, spread):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g**2 - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def label(self, pages: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Whether each block of each page is main text."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order, start = [i for i in np.argsort([len(p) for p in pages], kind="stable") if len(pages[i])], 0
        while start < len(order):
            stop = start + 1
            while stop < len(order) and (stop + 1 - start) * len(pages[order[stop]]) <= _AT_ONCE:
                stop += 1
            both, _ = self._states([pages[i] for i in order[start:stop]])
            main = both @ self.weights[2][:-1] + self.weights[2][-1] > 0
            for k, i in enumerate(order[start:stop]):
                out[i] = main[: len(pages[i]), k]
            start = stop
        return out
