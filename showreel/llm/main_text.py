"""Main text of web pages: the article without menus, notices, adverts, comments and the like."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showreel.llm.block_labeller import BlockLabeller, block_vectors
from showreel.llm.html_blocks import Block, text_blocks
from showreel.plans.tables import read_table

#: Elements and names that hold an article, and those that hold what isn't part of one.
_ARTICLE = ["<article>", "<main>", "content", "post", "entry", "story", "articlebody"]
_AROUND = {
    "menu": ["<nav>", "menu", "navigation", "breadcrumb", "pagination", "toc", "nav"],
    "header": ["<header>", "header", "masthead", "topbar", "logo", "title bar"],
    "footer": ["<footer>", "footer", "copyright", "colophon", "legal", "bottom"],
    "sidebar": ["<aside>", "sidebar", "widget", "related", "recommended", "popular", "trending"],
    "notice": ["cookie", "notice", "consent", "banner", "alert", "popup", "modal", "gdpr", "disclaimer"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor"],
    "form": ["<form>", "newsletter", "subscribe", "signup", "search", "login", "form"],
    "comments": ["comments", "comment", "discussion", "replies", "reply", "disqus", "respond"],
    "sharing": ["share", "social", "tags", "byline", "author bio"],
}
_NOT_MAIN = {w for names in _AROUND.values() for name in names for w in name.split()} | {"<head>", "<title>"}


def main_by_name(block: Block) -> bool | None:
    """Whether a block is main text by the plain names around it; None where they don't tell."""
    if _NOT_MAIN.intersection(block.path):
        return False
    return True if {"<article>", "<main>"}.intersection(block.path) else None


def training_page(main: Sequence[str], others: Sequence[str], rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """A page around the given main texts: labelled blocks in one of many usual layouts, with other texts around them."""
    root = ("<html>", "<body>", *(["<div>", "page"] if rng.random() < 0.4 else []))
    holder = str(rng.choice(_ARTICLE[:1] * 4 + _ARTICLE + [""] * 4))  # some pages have no name for it
    inner = (*root, *([holder] if holder[:1] == "<" else ["<div>", holder] if holder else ["<div>"]))

    def around(kind: str, outside: tuple[str, ...]) -> list[Block]:
        name = str(rng.choice(_AROUND[kind]))
        path = (*outside, *([name] if name[0] == "<" else [str(rng.choice(["<div>", "<section>", "<aside>", "<ul>"])), *name.split()]))
        listed = kind in ("menu", "sidebar", "sharing") and rng.random() < 0.8
        found = []
        for _ in range(rng.integers(1, 7 if listed else 4)):
            text = str(others[rng.integers(len(others))])
            text = " ".join(text.split()[: rng.integers(1, 4)]) if listed else text
            leaf = ("<ul>", "<li>") if listed else () if rng.random() < 0.5 else ("<p>",)
            found.append(Block((*path, *leaf), text or "x", float(listed)))
        return found

    blocks: list[tuple[Block, int]] = [(Block(("<html>", "<head>", "<title>"), " ".join(main[0].split()[:8]) or "x", 0.0), 0)]
    for kind in ("header", "menu", "notice", "advert", "form"):
        if rng.random() < 0.45:
            blocks += [(b, 0) for b in around(kind, root)]
    for i, text in enumerate(main):
        blocks.append((Block((*inner, "<h1>" if i == 0 else str(rng.choice(["<p>"] * 8 + ["<h2>", "<li>", "<blockquote>", "<div>", "<td>", "<pre>"]))), text, 0.0), 1))
        if rng.random() < 0.08:
            blocks += [(b, 0) for b in around(str(rng.choice(["advert", "notice", "sidebar", "sharing", "form"])), inner)]
    if rng.random() < 0.3:
        blocks += [(b, 0) for b in around("comments", inner if rng.random() < 0.5 else root)]
    for kind in ("sidebar", "comments", "form", "notice", "footer"):
        if rng.random() < 0.45:
            blocks += [(b, 0) for b in around(kind, root)]
    return [b for b, _ in blocks], np.array([y for _, y in blocks], np.float32)


def fit_labeller(
    pages: DataFrame, html: str = "html", most_pages: int = 400, most_chars: int = 200_000, most_blocks: int = 60, layouts: int = 2
) -> BlockLabeller:
    """Train on at most ``most_pages`` pages of up to ``most_chars`` characters, chosen by a hash of their content.

    Blocks are labelled where plain element names tell what they are.  The first ``most_blocks`` main texts of
    each page are also set in ``layouts`` further layouts, so that the labeller learns more than the sample's own.
    """
    hashed = pages.select(F.xxhash64(html).alias("hash"), F.col(html).alias("html")).filter(F.length("html") <= most_chars)
    # Only hashes are ordered, and copies count once, so that no more than the sample reaches the driver.
    last = hashed.select("hash").distinct().orderBy("hash").limit(most_pages).agg(F.max("hash")).first()[0]
    rows = hashed.filter(F.col("hash") <= F.lit(last)).groupBy("hash").agg(F.min("html")).orderBy("hash").select("min(html)").collect()
    sample = [text_blocks(r[0]) for r in rows]
    named = [[(b, main_by_name(b)) for b in blocks] for blocks in sample]
    others = [b.text for blocks in sample for b in blocks] or ["text"]
    rng, x, y = np.random.default_rng(7), [], []
    for blocks in named:
        if blocks and all(main is not None for _, main in blocks):
            x.append(block_vectors([b for b, _ in blocks]))
            y.append(np.array([main for _, main in blocks], np.float32))
        main = [b.text for b, is_main in blocks if is_main] or [others[rng.integers(len(others))]]
        for _ in range(layouts):
            made, labels = training_page(main[:most_blocks], others, rng)
            x.append(block_vectors(made))
            y.append(labels)
    labeller = BlockLabeller()
    if x:
        labeller.fit(x, y)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the main text in a column ``text`` instead of the column ``html``.

    Blocks are joined in page order by one space.  Null, empty and textless pages give an empty text.
    All other columns stay, but for one named ``text``, which is replaced.
    """
    kept = [c for c in pages.columns if c not in (html, text)]
    rows = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(html).alias(text))
    sent = pages.sparkSession.sparkContext.broadcast(labeller)  # weights of fixed size

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                blocks = [text_blocks(value.as_py()) for value in batch.columns[-1]]
                labels = sent.value.label([block_vectors(b) for b in blocks])
                texts = [" ".join(b.text for b, main in zip(*page) if main) for page in zip(blocks, labels)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, text])

    return rows.mapInArrow(extract, rows.schema)


def main_text_of_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, tables, "pages")
    found = extract_main_text(pages.select("page_id", "url", "html"), fit_labeller(pages))
    return found.withColumn("n_chars", F.length("text").cast("long"))
