"""Known kinds of credentials against a scan by their definition, and short random keys.  All credentials are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import string

from showreel.llm import secrets
from showreel.llm.token_ids import vocabulary_path

VALUE = set(string.ascii_letters + string.digits + "+/_.=-")


def _run(text, start, allowed):
    while start < len(text) and text[start] in allowed:
        start += 1
    return start


def _assigned(text, i):
    """End of an assignment that starts at ``i`` and its value's length, read letter by letter."""
    names = ["password", "passwd", "secret", "token", "api_key", "apikey"]
    for name in names:
        if text[i : i + len(name)].lower() != name or not text[i : i + len(name)].isascii():
            continue
        at = i + len(name)
        at += text[at : at + 1] in ("'", '"') and text[at : at + 1] != ""
        at = _run(text, at, " ")
        if text[at : at + 1] not in (":", "="):
            continue
        at = _run(text, at + 1, " ")
        at += text[at : at + 1] in ("'", '"') and text[at : at + 1] != ""
        end = _run(text, at, VALUE)
        if end > at:
            return end, end - at
    return None


def _expected(text):
    found = []
    i = 0
    while i < len(text):
        hit = _assigned(text, i)
        if hit and hit[1] >= 8:
            found.append((i, 0, hit[0]))
        i = hit[0] if hit else i + 1
    for kind, begins, allowed, least in ((1, "AKIA", set(string.ascii_uppercase + string.digits), 16), (2, "", set("0123456789abcdef"), 32)):
        i = 0
        while i < len(text):
            end = _run(text, i + len(begins), allowed) if text.startswith(begins, i) else i
            if end > i + len(begins):
                if end - i >= least:
                    found.append((i, kind, end))
                i = end
            else:
                i += 1
    return [(secrets.KINDS[k], a, b) for a, k, b in sorted(found)]


def test_known_kinds_equal_a_scan_by_definition(spark):
    rng = random.Random(5)
    parts = ["password", "PassWd", "secret", "token", "api_key", "ApiKey", "apiKEY", '"', "'", " ", "  ", ":", "=", "=:", "AKIA", "AKIAAKIA", "é", "\n", "x", "ABCDEFGH12", "0123abcd", "deadbeef" * 3, "a" * 33, "-._", "ſecret"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(600)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(1, texts[1], "y"), (None, texts[2], "x"), (700, None, None), (701, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    vocabulary = vocabulary_path("byte_bpe_50k.tiktoken")
    found = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.secrets if s.kind != "random"]) for r in secrets.find_secrets(docs, vocabulary).collect()]
    assert sorted(found, key=str) == sorted(((i, _expected(t or "")) for i, t, _ in rows), key=str)
    assert secrets.find_secrets(docs.limit(0), vocabulary).count() == 0


def test_random_keys_of_sixteen_characters_are_found():
    vocabulary, alphabet = vocabulary_path("byte_bpe_50k.tiktoken"), string.ascii_letters + string.digits
    rng = random.Random(6)
    keys = ["".join(rng.choice(alphabet) for _ in range(16)) for _ in range(300)]
    found = secrets.secret_spans(" ".join(keys), vocabulary, 2.0)
    assert len(found) >= 297 and secrets.secret_spans(" ".join(keys), vocabulary, 2.0, min_chars=17) == []
    known = [hashlib.sha1(b"x").hexdigest().upper(), "internationalization", "12345678901234567890", "well-known-words-of-text"]
    assert secrets.secret_spans(" ".join(known), vocabulary, 2.0) == []
