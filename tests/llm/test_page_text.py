"""Parsing of broken pages, and main text of pages whose element names don't tell it.  All pages are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from showreel.llm import html_blocks, main_text

WORDS = "river stone lamp quiet garden paper window silver morning letter bridge cloud market winter table music".split()


def _prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a x='", '<b x=">" ', "<!", "<!--", "<script ", "<div>x", "</p>", "<button>", "<p>x</div>", "&amp"])
def test_time_grows_with_the_length_of_broken_pages(part):
    page = part * (1_000_000 // len(part))
    begin = time.process_time()
    html_blocks.text_blocks(page[:100_000])
    short = time.process_time() - begin
    html_blocks.text_blocks(page)
    assert time.process_time() - begin - short < max(2.0, 30 * short)  # a hundredfold where time grows with the square


@pytest.mark.parametrize("html, texts", [
    ("<p title='a > b'>x</p>y", ["x", "y"]),
    ("<p don't>It's here</p>", ["It's here"]),
    ("<p class=\"open>x</p><p id='b>c'>y</p>", ["x", "y"]),
    ("a <b", ["a <b"]),
    ("x<!-- <p>gone</p>", ["x"]),
    ("<script>if (a < b) '</p>'</script >z", ["z"]),
    ("<div>" * 600 + "deep" + "</div>" * 600 + "after", ["deep", "after"]),
])
def test_odd_markup(html, texts):
    assert [b.text for b in html_blocks.text_blocks(html)] == texts


def _named_page(rng):
    menu = "".join(f"<li><a href=/{w}>{w}</a></li>" for w in rng.sample(WORDS, 4))
    body = "".join(f"<p>{_prose(rng, 40)}</p>" for _ in range(5))
    return f"<html><body><nav><ul>{menu}</ul></nav><article><h1>{_prose(rng, 5)}</h1>{body}</article><footer>{_prose(rng, 4)}</footer></body></html>"


def _plain_page(rng, holder):
    """A page without elements for an article; its main text is known."""
    menu = "".join(f"<li><a href=/{w}>{w}</a></li>" for w in rng.sample(WORDS, 5))
    main = [_prose(rng, 5), *(_prose(rng, rng.randrange(25, 60)) for _ in range(6))]
    body = f"<h1>{main[0]}</h1>" + "".join(f"<p>{t}</p>" for t in main[1:])
    around = f'<div class="menu"><ul>{menu}</ul></div>', f'<div class="sidebar"><ul>{menu}</ul></div><div id="footer">{_prose(rng, 5)}</div>'
    return f"<html><body>{around[0]}<div{holder}>{body}</div>{around[1]}</body></html>", " ".join(main)


def test_main_text_without_article_elements(spark):
    rng = random.Random(6)
    training = spark.createDataFrame([(_named_page(rng),) for _ in range(120)], "html string")
    labeller = main_text.fit_labeller(training, layouts=6)
    pages = [_plain_page(rng, holder) for holder in (' class="content"', ' id="post"', ' class="entry"', "") for _ in range(10)]
    assert all(main_text.main_by_name(b) is not True for html, _ in pages for b in html_blocks.text_blocks(html))
    rows = spark.createDataFrame([(i, html) for i, (html, _) in enumerate(pages)], "page_id int, html string")
    found = {r.page_id: r.text for r in main_text.extract_main_text(rows, labeller).collect()}
    right = [found[i] == text for i, (_, text) in enumerate(pages)]
    assert sum(right[:30]) >= 28 and sum(right[30:]) >= 8, right


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id int, html string")
    assert main_text.extract_main_text(none, main_text.fit_labeller(none)).count() == 0
