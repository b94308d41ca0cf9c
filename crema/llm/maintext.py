"""Main text of web pages by tag-path ratios.

A page is a sequence of text blocks, each with the path of tags that leads to it.
Article text sits in few paths with long texts and much punctuation; menus and notices
sit in paths with short, bare texts. For each path the average text length and the
average punctuation of its blocks are taken, both are smoothed along the page, so that a
heading profits from the text around it, and multiplied. Blocks over a threshold from
the page's own values select the content, and every selected block belongs to the text. So
do all short blocks of the article, which is found from the smallest element that holds
nearly all of the content: it is the ``article`` or ``main`` element around it, or else the
one with its title.

Elements that never hold main text by their meaning (navigation, forms, adverts, comments)
are left out from the start. A page is handled on its own, whole.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: An attribute's value ends at its closing quote or, without quotes, at white space. A tag that nothing closes ends with the page,
#: so every character is read once.
_ATTRIBUTES = r"""(?:[^\s>=/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+|[\s/=]++)*+"""
_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S)
_RAW = {name: re.compile(rf"</{name}[\s/>]", re.I) for name in ("script", "style", "textarea", "title", "xmp", "iframe", "noembed")}
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
                     "span strike strong sub sup time tt u var wbr br img").split())
_LEFT_OUT = frozenset(("head script style title template noscript iframe object svg math canvas audio video nav aside footer form button "
                       "select textarea input dialog menu").split())
#: Words in an element's class, id or role that mark what is not main text.
_BOILERPLATE = frozenset(("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
                          "gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login comment comments "
                          "disqus respond replies discussion sidebar sidebars menu navbar nav navigation breadcrumb breadcrumbs pagination "
                          "pager footer masthead share sharing social related recommended recommendations widget widgets toolbar "
                          "complementary contentinfo skip").split())
#: Start tags that end an open element of these names, when no element of the third kind lies between.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
           "option": ({"option"}, {"select"})}
#: Elements by which a page marks its article.
_MARKED = frozenset(("article", "main"))
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that are a part of an article, however long; what stands beside them belongs to it too.
_PARTS = _HEADINGS | frozenset("p li td th tr dt dd ul ol dl table thead tbody tfoot caption pre blockquote figure figcaption details".split())
_PUNCTUATION = re.compile(r"[.,;:!?…、。，！？।،؟]")


@dataclass
class Element:
    """An open or closed element; ``out`` if it or one around it holds no main text."""

    name: str
    parent: Element | None
    path: str
    out: bool
    depth: int


@dataclass
class Block:
    """Text between two block boundaries, and the element it lies in."""

    element: Element
    pieces: list[str] = field(default_factory=list)
    text: str = ""


def _left_out(name: str, attributes: str, parent: Element) -> bool:
    if parent.out or name in _LEFT_OUT:
        return True
    if name == "header" and not re.search(r"/(article|main)\b", parent.path):
        return True
    if not attributes:
        return False
    if _HIDDEN.search(attributes):
        return True
    if name in ("html", "body", "article", "main"):
        return False
    named = " ".join(_NAMES.findall(attributes))
    words = re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()
    return not _BOILERPLATE.isdisjoint(re.split(r"[^a-z]+", words))


def text_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, without those left out by meaning."""
    root = at = Element("", None, "", False, 0)
    blocks, block, position = [], Block(root), 0

    def close() -> None:
        nonlocal block
        if block.pieces:
            block.text = " ".join(html.unescape("".join(block.pieces)).split())
            if block.text:
                blocks.append(block)
        block = Block(at)

    def leave(names: set[str], within: set[str]) -> None:
        nonlocal at
        element = at
        while element.parent is not None and element.name not in within:
            if element.name in names:
                at = element.parent
            element = element.parent

    while True:
        tag = _TAG.search(page, position)
        piece = page[position: tag.start() if tag else len(page)]
        if piece and not at.out:
            block.pieces.append(piece)
        if tag is None:
            break
        position = tag.end()
        if tag[2] is None:
            continue
        name, attributes = tag[2].lower(), tag[3]
        if name == "br":
            block.pieces.append(" ")
        if name in _VOID:
            if name == "hr":
                close()
            continue
        if name in _INLINE and (tag[1] or not attributes or not _left_out(name, attributes, at)):
            # Formatting is part of the text around it; an end tag only matters for an inline element left out.
            if tag[1] and at.name == name:
                at = at.parent
                block.element = at
            continue
        if tag[1]:
            element = at
            while element.parent is not None and element.name != name:
                element = element.parent
            if element.parent is not None:
                at = element.parent
            if name not in _INLINE:
                close()
            continue
        if name not in _INLINE:
            leave({"p"}, {"td", "th", "li", "div", "article", "section", "body", "blockquote"})
            if name in _CLOSES:
                leave(*_CLOSES[name])
        at = Element(name, at, f"{at.path}/{name}", _left_out(name, attributes, at), at.depth + 1)
        if name not in _INLINE:
            close()
        if name in _RAW and not attributes.endswith("/"):
            end = _RAW[name].search(page, position)
            position = end.start() if end else len(page)
    close()
    return blocks


def _smooth(values: np.ndarray, reach: int = 2) -> np.ndarray:
    """Weighted average over neighbours, by a Gaussian of standard deviation 1."""
    weights = np.exp(-np.arange(-reach, reach + 1) ** 2 / 2)
    return np.convolve(values, weights, "same" if len(values) > 2 * reach else "full")[
        (0 if len(values) > 2 * reach else reach):][: len(values)] / weights.sum()


def content_flags(paths: list[str], texts: list[str]) -> np.ndarray:
    """Which blocks the tag-path ratios select."""
    _, path = np.unique(paths, return_inverse=True)
    length = np.array([len(t) for t in texts], dtype=float)
    marks = np.array([len(_PUNCTUATION.findall(t)) for t in texts], dtype=float)
    blocks = np.bincount(path)
    by_length = _smooth((np.bincount(path, weights=length) / blocks)[path])
    by_marks = _smooth((np.bincount(path, weights=marks) / blocks)[path])
    fused = by_length * (1 + by_marks)
    return fused >= min(fused.std(), fused.max())


def _article(element: Element, blocks: list[Block]) -> Element:
    """The article that an element belongs to.

    This is the marked one around it. On a page without marks it is the element that the
    highest heading stands in, of those around the given one and below ``body``.
    """
    while element.name in _PARTS and element.parent is not None:
        element = element.parent
    titles: dict[int, str] = {}
    for block in blocks:
        if block.element.name in _HEADINGS:
            parent = id(block.element.parent)
            titles[parent] = min(block.element.name, titles.get(parent, "h9"))
    titled, around = element, element
    while around is not None and around.name not in _MARKED:
        if around.name not in ("", "html", "body") and titles.get(id(around), "h9") < titles.get(id(titled), "h9"):
            titled = around
        around = around.parent
    return around or titled


def _within(element: Element | None, outer: Element) -> bool:
    while element is not None and element is not outer:
        element = element.parent
    return element is outer


def main_text(page: str | None, share: float = 0.9) -> str:
    """The article of a page: its blocks in order, one a line; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    chosen = content_flags([b.element.path for b in blocks], [b.text for b in blocks])
    held: dict[int, tuple[Element, int]] = {}
    total = 0
    for block, ok in zip(blocks, chosen):
        if ok:
            total += len(block.text)
            element = block.element
            while element is not None:
                held[id(element)] = (element, held.get(id(element), (element, 0))[1] + len(block.text))
                element = element.parent
    article = _article(max((e for e, n in held.values() if n >= share * total), key=lambda e: e.depth), blocks)
    kept: list[str] = []
    below = False  # whether the next block is kept
    for block, ok in zip(reversed(blocks), reversed(chosen)):
        heads = below and article.name not in _MARKED and block.element.name in _HEADINGS
        below = ok or heads or _within(block.element, article)
        if below:
            kept.append(block.text)
    return "\n".join(reversed(kept))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page; a null page has an empty text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
