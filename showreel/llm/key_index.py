"""A minimal perfect hash over integer keys: each key has a slot of its own, and no slot is left over.

Keys fall into small buckets; for each bucket, largest first, a seed is sought
that sends its keys to free slots.  Buckets of one key name their slot outright.
Slots hold a fingerprint, so that nearly all keys outside the set are told apart.
"""

from __future__ import annotations

import numpy as np

_SEEDS_AT_ONCE = 32


def _mix(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit keys (xor-shift and multiply)."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + (np.asarray(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(seeds of the buckets, fingerprint of each slot, position in ``keys`` of each slot) for distinct keys."""
    n = len(keys)
    if not n:
        return np.zeros(1, np.int64), np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    seeds, taken, position = np.zeros(n // 4 + 1, np.int64), np.zeros(n, bool), np.zeros(n, np.uint32)
    bucket = (_mix(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=len(seeds))
    starts = np.cumsum(sizes) - sizes
    for b in np.argsort(-sizes, kind="stable"):
        if sizes[b] < 2:
            break
        own, first = order[starts[b] : starts[b] + sizes[b]], 1
        while True:
            tries = np.arange(first, first + _SEEDS_AT_ONCE)
            slots = (_mix(keys[own][None, :], tries[:, None]) % np.uint64(n)).astype(np.int64)
            apart = np.sort(slots, axis=1)
            good = np.flatnonzero(~taken[slots].any(axis=1) & (np.diff(apart, axis=1) > 0).all(axis=1))
            if len(good):
                seeds[b] = tries[good[0]]
                taken[slots[good[0]]], position[slots[good[0]]] = True, own
                break
            first += _SEEDS_AT_ONCE
    single, free = np.flatnonzero(sizes == 1), np.flatnonzero(~taken)
    seeds[single], position[free] = -1 - free, order[starts[single]]
    return seeds, fingerprints(keys[position]), position


def fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 2**40) >> np.uint64(32)).astype(np.uint32)


def find_slots(keys: np.ndarray, seeds: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The slot of each key, in constant time a key; -1 where the fingerprint says that it isn't in the set."""
    if not len(prints):
        return np.full(len(keys), -1)
    seed = seeds[(_mix(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    slots = np.where(seed < 0, -1 - seed, (_mix(keys, np.maximum(seed, 0)) % np.uint64(len(prints))).astype(np.int64))
    return np.where(prints[slots] == fingerprints(keys), slots, -1)
