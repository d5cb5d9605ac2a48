"""Fill-in-the-middle outputs against a plain rendering of whole texts.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from showreel.llm import middle_last


def _expected(key, text):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _texts():
    yield from (None, "", "\n", "one line", "a\n\nb\n", "é\r\n日本\n" * 9, "holds <M> itself\nx", "ends in <\nS> here\n<P", "x" * 30_000)
    for i in range(40):
        yield "\n".join(f"{i} {'word ' * (k % 900)}" for k in range(3 * i))


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_outputs_and_restored_texts(spark):
    rows = [(i, t, "x") for i, t in enumerate(_texts())] + [(None, "no\nkey", "x"), (4, "same key\n, other text", "x")]
    docs = spark.createDataFrame(rows + [(5, rows[5][1], "y")] * 3, "doc_id long, text string, piece string")  # one row four times
    expected = sorted(((k, *_expected(k, t)) for k, t, _ in [*rows, *[rows[5]] * 3]), key=str)
    got = middle_last.fill_in_middle(docs).select("doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output")
    assert sorted(map(tuple, got.collect()), key=str) == expected
    texts = sorted((str(k), _sha(t or "")) for k, t, _ in [*rows, *[rows[5]] * 3])
    pieces = middle_last.output_pieces(docs.repartition(7))
    digests = middle_last.middle_digests(pieces).collect()
    assert sorted((str(r.key), r.output_sha256) for r in digests) == sorted((str(e[0]), _sha(e[-1])) for e in expected)
    assert sorted((str(r.key), r.restored_sha256) for r in digests) == texts
    assert pieces.agg(F.max(F.length("piece"))).first()[0] <= 4 * 8192


def test_texts_are_restored_from_output_and_form():
    for i, text in enumerate(_texts()):
        parts = middle_last.cut(text or "", i)
        assert middle_last.restore("".join(parts.output()), parts.form) == (text or "")
    assert middle_last.cut("a\nb\n", 1, percent=0).form == "plain"


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert middle_last.middle_digests(middle_last.output_pieces(none)).count() == 0
    assert middle_last.fill_in_middle(none).count() == 0
