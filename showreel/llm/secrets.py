"""Credentials in text: known patterns, and strings so random that a tokenizer gains little on them.

A byte-pair vocabulary packs several characters of ordinary text into one token, but
few of a random string.  Long runs of letters and digits with few characters per token are
reported, unless they are digests, identifiers or numbers of a known form.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showreel.llm.token_ids import vocabulary_path
from showreel.plans.tables import read_table

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds of span in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "random")

#: Characters from which a run of them is looked at.
SHORTEST = 16
_DIGEST_LENGTHS = (32, 40, 48, 56, 64, 96, 128)
_HEX_ONLY = re.compile(r"[0-9a-fA-F]+")
#: UUIDs and numbers with separators.  Words and names need no exemption: they have many characters per token.
_IDENTIFIER = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[\d_/+=-]+")
_ALPHABET = ascii_lowercase * 2
#: How the vocabulary's makers split text before encoding.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache
def _runs(min_chars: int) -> re.Pattern:
    return re.compile(rf"[A-Za-z0-9+/_=-]{{{min_chars},}}")


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_random(run: str, vocabulary: str, chars_per_token: float) -> bool:
    """Whether a run of characters is no known kind of digest or identifier and has few characters per token."""
    if _HEX_ONLY.fullmatch(run) and len(run) in _DIGEST_LENGTHS or _IDENTIFIER.fullmatch(run) or run.lower() in _ALPHABET:
        return False
    return len(run) < chars_per_token * len(_encoding(vocabulary).encode_ordinary(run))


def secret_spans(text: str, vocabulary: str, chars_per_token: float, min_chars: int = SHORTEST) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start, then kind."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = list(spans)
    for m in _runs(min_chars).finditer(text):
        start, end = m.span()
        if not any(s < end and start < e for _, s, e in known) and is_random(m[0], vocabulary, chars_per_token):
            spans.append(("random", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(
    docs: DataFrame, vocabulary: str, chars_per_token: float = 2.0, min_chars: int = SHORTEST, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``secrets`` (an array of kind, start, end and value) of every row.

    Runs of at least ``min_chars`` characters count as random if they have fewer than ``chars_per_token``.  Shorter
    ones are hard to tell from long words: from 16 on, 5 runs in 10,000 documents were false alarms, from 14 on 40.

    Null and empty texts have no secrets.  Rows that repeat a key are searched each; other columns are left out.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(1):
                t = value.as_py() or ""
                found.append([{"kind": k, "start": a, "end": b, "value": t[a:b]} for k, a, b in secret_spans(t, vocabulary, chars_per_token, min_chars)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["key", "secrets"])

    found = rows.mapInArrow(search, f"key {kind}, secrets array<struct<kind: string, start: long, end: long, value: string>>")
    return found.select(F.col("key").alias(key), "secrets")


def secrets_in_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The number of secrets of each kind in every document, and where they are."""
    found = find_secrets(read_table(spark, tables, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), count("random"),
    )
