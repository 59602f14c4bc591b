"""The main text of web pages, by the distribution of text over their lines.

A page is cut into lines at block elements; menus, banners, forms and the like
are left out. Text lengths, without those of links, are summed over a sliding
window of lines: the article lies between the first surge and the last dive of
the sum. Its heading and its short first and last lines are won back by going
on from there to the next line of a link list. Where a page marks its article,
that element is taken instead, so short articles stay whole too.

Elements end as HTML ends them: a paragraph before the next block, a list item
before the next one. Time grows linearly with the page, however broken it is.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from railhouse.sources.tables import read_table

#: Lines in the sliding window, and the characters in it that make a surge.
WINDOW_LINES = 3
SURGE_CHARS = 80

#: Elements whose content is never text to read. Without a closing tag the first ones silence the rest of the page,
#: the others nothing.
_RAW = frozenset("script style template iframe textarea".split())
_SILENT = _RAW | frozenset("title noscript svg math object canvas select button".split())
#: Elements around an article that are not part of it.
_AROUND = frozenset("nav header footer aside form menu dialog".split())
#: Words of a class, id or role that mark such parts,
_AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "consent disclaimer disqus footer form header masthead menu modal nav navbar navigation newsletter notice notices "
    "pagination popup promo related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: words that may stand beside them (any other word gives the name another meaning, as in "related-work"),
_BESIDE_WORDS = frozenset(
    "area bar block body bottom box btn button buttons center column container content footer fb global group holder icons inner "
    "item items js left links list main media outer page panel primary right row secondary section site slot "
    "text top unit wp wrap wrapper".split()
)
#: and words for the article, which has a header of its own, but whose comments or adverts are no part of it.
_ARTICLE_WORDS = frozenset("article articles entry entries post posts story stories".split())

_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCKS = _HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open blocks that a new one ends, besides paragraphs, which every block ends.
_CELLS = frozenset(("td", "th", "caption"))
_PARTS = _CELLS | {"tr", "tbody", "thead", "tfoot"}
_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": _CELLS,
    "th": _CELLS,
    "tr": _CELLS | {"tr"},
    "tbody": _PARTS,
    "thead": _PARTS,
    "tfoot": _PARTS,
} | dict.fromkeys(_HEADINGS, _HEADINGS)

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+\"[^\"]*\"|=\s*+'[^']*'|=)*+)(?:>|\Z)",
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/]++)\s*+(?:=\s*+(?:\"([^\"]*)\"|'([^']*)'|(\S*)))?")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_CLOSING = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in _SILENT}


def _named_around(name: str, attributes: str, inside: bool) -> bool:
    """Whether an element's class, id or role says that it isn't part of an article."""
    for key, *values in _ATTRIBUTE.findall(attributes):
        key = key.lower()
        # The id of a heading or link is a place to jump to, made from its text.
        if key not in ("class", "role") and (key != "id" or name in _HEADINGS or name == "a"):
            continue
        for one in html.unescape("".join(values)).split():
            words = {w.lower() for w in _WORD.findall(one)}
            marks = words & _AROUND_WORDS
            if marks == {"header"} and (inside or words & _ARTICLE_WORDS):
                continue
            if marks and words <= _AROUND_WORDS | _BESIDE_WORDS | _ARTICLE_WORDS:
                return True
    return False


class _Page:
    """Elements of a page in the order they open, and its pieces of text.

    Element 0 stands for the page. A piece is (element, its innermost block,
    whether it is in a link, text); None between pieces ends a line.
    """

    def __init__(self, page: str):
        self.names = ["html"]
        self.parents = [0]
        self.around = [False]
        self.pieces: list[tuple[int, int, bool, str] | None] = []
        self._path = [0]
        self._blocks = [0]
        self._open = Counter(["html"])
        self._inline: list[Counter[str]] = [Counter()]
        self._links = 0
        self._read(page)

    def _end(self, name: str) -> None:
        """End the innermost open element of this name, and all inside it."""
        ended = ""
        while ended != name and len(self._path) > 1:
            ended = self.names[self._path.pop()]
            if ended in _BLOCKS:
                self._blocks.pop()
                self._inline.pop()
                self._open[ended] -= 1
            else:
                self._inline[-1][ended] -= 1
                self._links -= ended == "a"

    def _begin(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            ends = _ENDS.get(name, ())
            while (last := self.names[self._blocks[-1]]) == "p" or last in ends:
                self._end(last)
        elif name == "a" and self._inline[-1]["a"]:
            self._end("a")
        inside = self._open["article"] + self._open["main"] > 0
        whole = name in ("article", "main", "body", "html")
        self.around.append(
            not whole
            and (name in _AROUND and not (name == "header" and inside) or bool(attributes) and _named_around(name, attributes, inside))
        )
        self.parents.append(self._path[-1])
        self._path.append(len(self.names))
        if name in _BLOCKS:
            self._blocks.append(len(self.names))
            self._inline.append(Counter())
            self._open[name] += 1
        else:
            self._inline[-1][name] += 1
            self._links += name == "a"
        self.names.append(name)

    def _read(self, page: str) -> None:
        position = 0
        unclosed: set[str] = set()
        while position < len(page):
            tag = _TAG.search(page, position)
            text = page[position : tag.start() if tag else len(page)]
            if text:
                self.pieces.append((self._path[-1], self._blocks[-1], self._links > 0, text))
            if not tag:
                break
            position = tag.end()
            name = (tag[2] or "").lower()
            if name in _SILENT and not tag[1] and not tag[3].endswith("/") and name not in unclosed:
                closing = _CLOSING[name].search(page, position)
                if closing:
                    position = closing.start()
                elif name in _RAW:
                    break
                else:
                    unclosed.add(name)
            if name == "br":
                self.pieces.append((self._path[-1], self._blocks[-1], True, " "))
            if name in _BLOCKS:
                self.pieces.append(None)
            if not name or name in _SILENT or name in _VOID:
                continue
            if not tag[1]:
                self._begin(name, tag[3])
            elif (self._open if name in _BLOCKS else self._inline[-1])[name]:
                self._end(name)


def _article(page: _Page, depths: list[int]) -> int:
    """The element that the page marks as its article, 0 if none.

    That is the longest article in the fewest parts around articles; or the
    main element, if no article makes up half of it.
    """
    sizes = [0] * len(page.names)
    for piece in page.pieces:
        if piece:
            sizes[piece[0]] += len(piece[3])
    for i in range(len(sizes) - 1, 0, -1):
        sizes[page.parents[i]] += sizes[i]
    best = {"article": (-len(sizes), 0, 0), "main": (-len(sizes), 0, 0)}
    for i, name in enumerate(page.names):
        if name in best:
            best[name] = max(best[name], (-depths[i], sizes[i], -i))
    article, main = best["article"], best["main"]
    return -(article if article[0] >= main[0] and 2 * article[1] >= main[1] else main)[2]


def _lines(page: _Page) -> tuple[list[str], list[int], list[bool], bool]:
    """The text lines that may be the article's, their lengths without links, which stand in link lists, and whether the article is marked."""
    names, parents = page.names, page.parents
    # A form around the page's own menu or footer is its layout.
    holds = [name in ("nav", "header", "footer") for name in names]
    for i in range(len(names) - 1, 0, -1):
        holds[parents[i]] |= holds[i]
    depths = [0] * len(names)
    for i in range(1, len(names)):
        depths[i] = depths[parents[i]] + (page.around[i] and not (names[i] == "form" and holds[i]))
    core = _article(page, depths)
    within = [core == 0] * len(names)
    for i in range(max(core, 1), len(names)):
        within[i] = i == core or within[parents[i]]

    lines: list[str] = []
    weights: list[int] = []
    listed: list[bool] = []
    parts: list[str] = []
    linked = 0
    block = 0
    for piece in [*page.pieces, None]:
        if piece:
            element, inner, link, text = piece
            if within[element] and depths[element] == depths[core]:
                parts.append(text)
                linked += len(text) if link else 0
                block = inner
            continue
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            lines.append(text)
            weights.append(max(0, len(text) - linked))
            listed.append(not weights[-1] and names[block] != "p" and names[block] not in _HEADINGS)
        parts.clear()
        linked = 0
    return lines, weights, listed, core > 0


def extract(page: str | None) -> str:
    """The main text of one page, a line for each block; empty if there is none."""
    lines, weights, listed, marked = _lines(_Page(page or ""))
    if marked or not any(weights):
        return "\n".join(lines) if marked else ""
    sums = np.convolve(weights, np.ones(WINDOW_LINES, int))
    full = np.flatnonzero(sums >= min(SURGE_CHARS, sums.max()))
    # The window that ends at line i holds lines i - WINDOW_LINES + 1 to i; its first and last lines may weigh nothing.
    surge, dive = max(0, int(full[0]) - WINDOW_LINES + 1), min(len(lines) - 1, int(full[-1]))
    while listed[surge]:
        surge += 1
    while listed[dive]:
        dive -= 1
    while surge and not listed[surge - 1]:
        surge -= 1
    while dive + 1 < len(lines) and not listed[dive + 1]:
        dive += 1
    return "\n".join(lines[surge : dive + 1])


@F.pandas_udf(StringType())
def _extract_all(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for pages in batches:
        yield pages.map(extract, na_action=None)


def main_text(page: Column) -> Column:
    """Main text of an HTML column. NULL, empty and textless pages give an empty text."""
    return _extract_all(F.coalesce(page, F.lit("")))


def main_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page of a source folder, with its length in code points.

    Each row is read by itself: repeated pages give equal rows, an empty table gives none.
    """
    pages = read_table(spark, source_dir, "pages")
    return pages.select("page_id", "url", main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
