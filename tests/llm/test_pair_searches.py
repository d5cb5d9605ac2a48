"""Near fingerprints of crowded cells and contained items against brute force.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from showreel.llm import decontamination, simhash


def _groups(prints, links):
    root = {int(p): int(p) for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        root[top(int(a))] = top(int(b))
    members = {}
    for p in root:
        members.setdefault(top(p), set()).add(p)
    return {frozenset(m) for m in members.values()}


@pytest.mark.parametrize("strangers, max_bits, free_bits", [(900, 4, 32), (900, 2, 24), (300, 4, 14), (0, 4, 32)])
def test_crowded_cells_are_linked_like_all_pairs(strangers, max_bits, free_bits):
    rng = random.Random(strangers + max_bits)
    fixed = rng.getrandbits(64) & ~((1 << free_bits) - 1)
    prints = {fixed | rng.getrandbits(free_bits) for _ in range(strangers)}
    for center in [fixed | rng.getrandbits(free_bits) for _ in range(30)]:
        for _ in range(12):
            center ^= sum(1 << b for b in rng.sample(range(free_bits), rng.randrange(max_bits + 1)))
            prints.add(center)
    prints = np.array(sorted(prints), np.uint64)
    pairs = [(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :][np.bitwise_count(prints[i + 1 :] ^ a) <= max_bits]]
    found = [(a, b) for x, y in simhash._spanning_links(prints, max_bits) for a, b in zip(x, y)]
    assert all(0 < (int(a) ^ int(b)).bit_count() <= max_bits for a, b in found)
    assert _groups(prints, found) == _groups(prints, pairs)


def _shingles(text, n):
    words = decontamination.words_of(text)
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if n else set()


def test_items_equal_a_comparison_with_every_document(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 20, 60])))) for i in range(80)] + [(90, None), (91, " "), (3, "w1 w2")]
    docs = []
    for i in range(150):
        text = [rng.choice(words) for _ in range(rng.randrange(120))]
        part = rng.choice(items[:80])[1].split()
        for _ in range(rng.randrange(3)):
            part[rng.randrange(len(part))] = rng.choice(words)
        at = rng.randrange(len(text) + 1)
        docs.append((i, " ".join(text[:at] + part + text[at:]), "clash"))
    docs += [(5, docs[6][1], "x"), (200, None, "x")]
    expected, held = [], set()
    for key, text, _ in docs:
        for item, wanted in items:
            own = _shingles(wanted, 5)
            words_in = decontamination.words_of(text)
            n = len(next(iter(own), ()))
            there = set(zip(*(words_in[k:] for k in range(n)))) if n else set()
            if own and len(own & there) / len(own) >= 0.8:
                expected.append((key, item, len(own & there) / len(own)))
                held.add(text)
    frames = spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")
    for chars in (4_000_000, 900):
        found = decontamination.contained_items(*frames, block_chars=chars)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    kept = decontamination.drop_contaminated(*frames)
    assert kept.columns == frames[0].columns and sorted(map(tuple, kept.collect()), key=str) == sorted((d for d in docs if d[1] not in held), key=str)
