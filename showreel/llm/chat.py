"""Chat formatting with any template, and the spans of text that a model is to learn.

A template is a function from a list of turns to one string, and nothing is assumed
about how it works.  It renders the first turn, the first two, and so on; what each
output adds to the one before is that turn's span.  A template that changes earlier
output (rewrites history) is found out by the same comparison.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]

_START, _END = "<|im_start|>", "<|im_end|>\n"
#: First characters of control strings of common chat formats, and the escape character.
_CONTROL = re.compile(r"\\|<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])")
_PARSED = re.compile(r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n", re.S)
#: A text that no template has reason to change, to find where a turn's text begins and ends.
_PROBE = "\ue000text\ue001"


def escape(text: str) -> str:
    """Break up control strings by a backslash after their first character; double backslashes."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def marked_turns(turns: Turns) -> str:
    """The default template: every turn between marks, its role on the first line."""
    return "".join(f"{_START}{escape(role).replace(chr(10), chr(92) + chr(10))}\n{escape(text)}{_END}" for role, text in turns)


def parse_marked_turns(formatted: str) -> Turns:
    """The turns that ``marked_turns`` has formatted."""
    return [(unescape(role), unescape(text)) for role, text in _PARSED.findall(formatted)]


def turn_spans(turns: Turns, template: Callable[[Turns], str], learned: str) -> tuple[str, list[tuple[int, int]], int | None]:
    """The formatted text, the spans of the texts of role ``learned``, and the first turn that rewrites history."""
    before, spans = template([]), []
    for i, (role, text) in enumerate(turns):
        now = template(turns[: i + 1])
        if not now.startswith(before):
            return template(turns), [], i
        if role == learned:
            probed = template([*turns[:i], (role, _PROBE)])
            start = probed.find(_PROBE, len(before))
            after = len(probed) - start - len(_PROBE)
            if start >= 0:
                spans.append((start, len(now) - after))
        before = now
    return before, spans, None


def format_conversations(
    turns: DataFrame, template: Callable[[Turns], str] = marked_turns, learned: str = "assistant",
    key: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text",
) -> DataFrame:
    """One row per conversation: ``key``, ``n_turns``, ``formatted``, ``loss`` (spans to learn), ``rewrites_at``.

    Spans are in code points of ``formatted``, end exclusive.  A conversation whose
    template output rewrites history at some turn (counted from 0) has no spans.  Null roles and
    texts count as empty.  Turns without a number come first, and turns that share one are
    ordered by role, then text; repeated rows stay.  Rows without a key form one conversation.
    A conversation becomes one text, so its turns meet in one task; no larger group does.
    """
    parts = F.struct(F.col(order).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(parts)).alias("turns"))

    @F.udf("formatted string, loss array<struct<start: long, stop: long>>, rewrites_at int")
    def formatted(rows: list[Row]):
        return turn_spans([(r["role"], r["text"]) for r in rows], template, learned)

    return grouped.withColumn("out", formatted("turns")).select(F.col("key").alias(key), F.size("turns").cast("long").alias("n_turns"), "out.*")


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Formats all conversations and reads them back: digests of the turns and of the learned text, by conversation."""

    @F.udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digest(formatted: str, loss: list[Row]):
        turns = parse_marked_turns(formatted)
        learned = "".join(unescape(formatted[s["start"] : s["stop"]]) for s in loss)
        joined = "".join(f"{role}\n{text}\n" for role, text in turns)
        sha = [hashlib.sha256(x.encode()).hexdigest() for x in (joined, learned)]
        return len(turns), sha[0], len(learned), sha[1], len(formatted)

    return format_conversations(conversations).select("conv_id", digest("formatted", "loss").alias("d")).select("conv_id", "d.*")
