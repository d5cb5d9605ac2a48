"""The visible text blocks of a web page, each with the elements that it stands in."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import islice
from typing import NamedTuple

#: Where markup may begin: comments, declarations and tags.
_MARKUP = re.compile(r"<(?:!--|[!?]|(/?)([a-z][\w:-]*))", re.I)
_TAG_STOP = re.compile(r">|=\s*([\"'])")
#: Elements whose content is no markup.  Scripts and styles run to the end of the page where nothing ends them.
_RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "textarea")}
#: Elements whose content is no text of the page.
_HIDDEN = set("noscript template svg iframe select textarea button".split())
#: Elements that don't part the text around them.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open paragraph.
_ENDS_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
#: Elements that an element of the same kind ends.
_ENDS_ITSELF = set("li dt dd tr td th option".split())
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_NAME_PART = re.compile(r"[a-z]+")
#: Names of one element that count, and how deep elements nest; browsers stop there as well.
_MOST_NAMES, _DEEPEST = 40, 512


class Block(NamedTuple):
    path: tuple[str, ...]  # tags, and the words of their class, id and role, from the root down
    text: str
    linked: float  # share of the characters inside links


class _Tag(NamedTuple):
    start: int
    end: int
    closes: bool
    name: str  # empty for what holds no text: comments, declarations, scripts and styles
    attributes: str


def _tags(html: str) -> Iterator[_Tag]:
    """All markup in page order, in time proportional to the page's length however broken it is."""
    last, last_quote = html.rfind(">"), {q: html.rfind(q) for q in "\"'"}
    at = no_quotes_until = 0
    no_text_area = False
    while m := _MARKUP.search(html, at):
        start, at = m.span()
        if html.startswith("<!--", start):
            at = html.find("-->", at) + 3
            at = len(html) if at < 3 else at
        elif start > last:
            continue
        elif not m[2]:
            at = html.find(">", at) + 1
        else:
            name, begin = m[2].lower(), at
            at, bad = _tag_end(html, at, last_quote) if start >= no_quotes_until else (0, no_quotes_until)
            if not at:  # a quote without an end; up to there no tag has any
                at, no_quotes_until = html.find(">", begin) + 1, bad
            if name not in _RAW or m[1]:
                yield _Tag(start, at, bool(m[1]), name, html[begin : at - 1])
                continue
            if name == "textarea":
                end = None if no_text_area else _RAW[name].search(html, at)
                no_text_area = end is None
                at = end.end() if end else at
            else:
                end = _RAW[name].search(html, at)
                at = end.end() if end else len(html)
        yield _Tag(start, at, False, "", "")


def _tag_end(html: str, at: int, last_quote: dict[str, int]) -> tuple[int, int]:
    """Where a tag ends; or zero, and the place from which it has no end."""
    while m := _TAG_STOP.search(html, at):
        if not m[1]:
            return m.end(), 0
        if m.end() > last_quote[m[1]]:
            return 0, m.end()
        at = html.index(m[1], m.end()) + 1
    return 0, len(html)


def _names(tag: str, attributes: str) -> tuple[str, ...]:
    words = (w for m in _NAMES.finditer(attributes) for w in _NAME_PART.findall((m[1] or m[2] or m[3] or "").lower()))
    return (f"<{tag}>", *islice(words, _MOST_NAMES))


def _hidden_ends(tags: list[_Tag]) -> dict[int, int]:
    """Where hidden elements end, by where they start; those without an end tag of their own are left out."""
    ends: dict[int, int] = {}
    started: dict[str, list[int]] = {}
    for tag in tags:
        if tag.name not in _HIDDEN:
            continue
        if not tag.closes:
            if tag.name != "svg" or not tag.attributes.endswith("/"):
                started.setdefault(tag.name, []).append(tag.start)
        elif started.get(tag.name):
            ends[started[tag.name].pop()] = tag.end
    return ends


def text_blocks(html: str | None) -> list[Block]:
    """Text between block elements in page order: references decoded, white space made one space, empty ones left out.

    Scripts, styles, form controls and comments are no text.  Tags that are never closed or opened are tolerated:
    of a form control or image without an end, only the tag is left out.
    """
    html = html or ""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []  # open elements, each with the names on its whole path
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    links, at = 0, 0

    def close_block() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(stack[-1][1] if stack else (), text, min(1.0, links / len(text))))
        parts.clear()
        links = 0

    def leave(name: str) -> None:
        while is_open[name]:
            is_open[stack[-1][0]] -= 1
            if stack.pop()[0] == name:
                return

    tags = list(_tags(html))
    hidden_ends = _hidden_ends(tags)
    for tag in tags:
        if tag.start < at:
            continue
        if tag.start > at:
            parts.append(html[at : tag.start])
            if any(name == "a" for name, _ in stack[-3:]):
                links += tag.start - at
        at = hidden_ends.get(tag.start, tag.end)
        name = tag.name
        if not name or name in _HIDDEN:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name not in _INLINE:
            close_block()
        if tag.closes:
            leave(name)
            continue
        if name in _ENDS_PARAGRAPH:
            leave("p")
        elif name in _ENDS_ITSELF and stack and stack[-1][0] == name:
            leave(name)
        if name not in _VOID and not tag.attributes.endswith("/") and len(stack) < _DEEPEST:
            path = stack[-1][1] if stack else ()
            stack.append((name, path if name in _INLINE else path + _names(name, tag.attributes)))
            is_open[name] += 1
    parts.append(html[at:])
    close_block()
    return blocks
