"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one per block of the page, and the lengths of lines are summed over a sliding window. Where
the sum surges past a threshold the main text begins, and where it dives to nothing the text ends; everything between the
two stays, short lines too. Menus, forms, adverts and the like count as empty lines, so the sum dives at them. An article
mark is a hint: the sum dives at its edges and not inside, but text in and outside it has to surge alike, as pages also mark
comments and teasers as articles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WINDOW = 3
SURGE = 80

INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
DROPPED = set("head script style noscript template svg math canvas object iframe audio video nav footer aside form button select textarea dialog menu".split())
# Wrappers such as ``no-sidebar`` and ``has-sidebar`` only speak of a sidebar.
NAMED = r"(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)(?:^|[\s_-])"
BOILERPLATE = re.compile(
    NAMED + r"(?:ads?|adverts?|advertis\w*|banner|breadcrumbs?|comments?|cookies?|disclaimer|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notices?|pagination|popup|promo|recommended|related|replies|share|sharing|sidebar|"
    r"social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I,
)
# Blocks that may hold articles of their own, which are no more the page's main text than the rest of the block.
ASIDE = re.compile(NAMED + r"(?:comments?|promo|recommended|related|replies|sidebar|sponsor(?:ed)?|widget)(?:$|[\s_-])", re.I)
# Page headers; inside an article, and on headings, the name means the article's own.
PAGE_HEADER = re.compile(NAMED + r"header(?:$|[\s_-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# A block that holds one of these and most of the page's text is a wrapper of the page, whatever it is called.
PAGE_PARTS, FORM_PARTS = {"h1", "main"}, {"h1", "h2", "p", "main", "article"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}


class PageLines(HTMLParser):
    """Collects ``lines``: text, length outside links, and the number of the article it is in or 0; None where something was left out."""

    def __init__(self, unclosed: bool = False, wrappers: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int] | None] = []
        self.parts: list[str] = []
        self.linked = self.links = self.articles = self.marked = 0
        self.skipped, self.depth = "", 0
        self.unclosed, self.aside, self.passed = unclosed, False, False
        # Blocks are numbered by start tag; ``sizes`` has the text in those left out, ``maybe`` those that may be wrappers.
        self.wrappers, self.tags, self.block, self.maybe = wrappers, 0, 0, set()
        self.sizes: dict[int, int] = {}

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, max(0, len(text) - self.linked), self.marked if self.articles else 0))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if self.skipped:
            self.depth += tag == self.skipped
            if tag in (FORM_PARTS if self.skipped == "form" else PAGE_PARTS):
                self.maybe.add(self.block)
            # An unclosed menu or advert ends where the article begins.
            if not (tag in ARTICLE or tag == "body") or self.skipped in ARTICLE:
                return
            if tag == "article" and self.aside and not self.unclosed:
                self.passed = True
                return
            self.skipped = ""
        if tag not in INLINE:
            self.end_line()
        named = dict(attrs)
        role = (named.get("role") or "").lower()
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        left_out = tag in DROPPED or (tag == "header" and not self.articles) or role in ROLES
        if tag not in ARTICLE and tag not in ("body", "html"):
            left_out |= bool(BOILERPLATE.search(names)) or bool(PAGE_HEADER.search(names) and not self.articles and tag not in HEADINGS)
            left_out |= "hidden" in named or named.get("aria-hidden") == "true"
        elif tag == "article":
            left_out |= any(ASIDE.fullmatch(name) for name in names.split())
        left_out &= self.tags not in self.wrappers
        if left_out and tag not in VOID:
            self.skipped, self.depth, self.block, self.sizes[self.tags] = tag, 1, self.tags, 0
            self.aside = tag == "aside" or role == "complementary" or bool(ASIDE.search(names))
            if not self.articles:
                self.lines.append(None)
        self.marked += tag in ARTICLE and not left_out and not self.articles
        self.articles += tag in ARTICLE and not left_out
        self.links += tag == "a" and not left_out

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE and not self.skipped:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = ""
            return
        if tag not in INLINE:
            self.end_line()
        if tag in ARTICLE:
            self.articles = max(0, self.articles - 1)
        if tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.links else 0
        elif self.cdata_elem is None:
            self.sizes[self.block] += len(data.strip())

    def page_wrapper(self) -> int | None:
        """The block left out that holds more text than the rest of the page, if it has parts that only pages have."""
        total = sum(len(line[0]) for line in self.lines if line) + sum(self.sizes.values())
        return next((b for b in sorted(self.maybe) if 2 * self.sizes[b] > total), None)


def between_surge_and_dive(lengths: list[int], window: int = WINDOW, surge: int = SURGE) -> list[tuple[int, int]]:
    """Stretches of lines, as (first, after last), whose windowed length passes ``surge`` before it dives to zero.

    If none does, the stretch with most text is returned, as the page may just be short.
    """
    if not any(lengths):
        return []
    sums = np.convolve(lengths, np.ones(window, np.int64))
    alive = np.concatenate([[0], sums > 0, [0]])
    edges = np.flatnonzero(np.diff(alive)).reshape(-1, 2)
    # A window's sum is noted at its last line, so the dive comes ``window - 1`` lines after the last text.
    stretches = [(int(a), int(b) - window + 1, int(sums[a:b].max())) for a, b in edges]
    kept = [(a, b) for a, b, top in stretches if top >= surge]
    return kept or [max(((a, b) for a, b, _ in stretches), key=lambda s: sum(lengths[s[0] : s[1]]))]


def read_lines(html: str) -> list[tuple[str, int, int] | None]:
    """The page's lines. The page is read again where a wrapper was left out, or a sidebar that is never closed held an article."""
    unclosed, wrappers = False, frozenset()
    while True:
        page = PageLines(unclosed, wrappers)
        page.feed(html)
        page.close()
        page.end_line()
        wrapper = page.page_wrapper()
        if page.skipped and page.passed and not unclosed:
            unclosed = True
        elif wrapper is not None:
            wrappers |= {wrapper}
        else:
            return page.lines


def main_text(html: str | None) -> str:
    """The page's main text: blocks in order, joined by a space. Empty if there is none."""
    lines, lengths, inside = [], [], 0
    for line in read_lines(html or ""):
        if line is None or line[2] != inside:
            lines += [""] * WINDOW
            lengths += [0] * WINDOW
        if line is not None:
            text, own, inside = line
            lines.append(text)
            # Lines that are mostly links, as in menus, count as empty, but don't end an article.
            lengths.append(max(own if 2 * own > len(text) else 0, inside > 0))
    return " ".join(x for a, b in between_surge_and_dive(lengths) for x in lines[a:b] if x)


def page_texts(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with ``text_col``, the main text of the whole page, in place of ``html_col``.

    A null or empty page has empty text. Repeated rows are read each, an empty table gives an empty result, and
    other columns stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(html_col)], pa.string())
            kept = [n for n in batch.schema.names if n not in (html_col, text_col)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), texts], names=[*kept, text_col])

    fields = [f for f in pages.schema.fields if f.name not in (html_col, text_col)]
    return pages.mapInArrow(run, T.StructType([*fields, T.StructField(text_col, T.StringType())]))
