"""The main text of web pages: markup first, then the difference to the pages at the nearest URLs.

Pages of a host share what surrounds their articles. Pages are sorted by host
and URL path, each is compared with its neighbours, and lines that the longest
common subsequence aligns are deleted, unless the article itself is a copy.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from html import unescape
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.rows import arrow_rows
from parcelflow.llm.urls import host_and_path
from parcelflow.session import ship_by_value

#: A tag, a comment or another declaration; script and style are taken with all they hold.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[\s/]++|=?+[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?+)*+)>""",
    re.I | re.S,
)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that the next one of their kind ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset(["article", "main"])
AROUND = frozenset("head nav header footer aside form menu dialog button select".split())
ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?+""")
#: Words in the names of classes, ids and roles that mark what is no part of an article ...
AROUND_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb
    breadcrumbs sidebar footer cookie cookies consent notice popup modal comment comments disqus share sharing social newsletter
    subscribe related complementary contentinfo""".split()
)
#: ... and words that may stand beside them in such a name.
BESIDE_WORDS = frozenset("area bar block bottom box buttons container inner item left links list main page panel right section site slot top widget wrapper".split())
#: Pages that share so much of their text with a neighbour may be copies.
COPY_SHARE = 0.8


def set_apart(attributes: str) -> bool:
    """Whether a class, id or role names a menu, an advert or the like; ``share-price`` or ``no-comments`` do not."""
    for name, value in ATTRIBUTE.findall(attributes):
        if name.lower() in ("class", "id", "role"):
            for one in value.strip("\"'").lower().split():
                words = re.split("[-_]+", one)
                if not AROUND_WORDS.isdisjoint(words) and AROUND_WORDS.union(BESIDE_WORDS).issuperset(words):
                    return True
    return False


def page_blocks(html: str) -> tuple[list[str], bool]:
    """The text blocks of a page outside menus, adverts and the like; whether an article element holds them.

    An article or main element, where there is one, leaves out what is outside
    of it. Inline elements do not end a block.
    """
    blocks: list[tuple[str, bool]] = []
    words: list[str] = []
    skipped, depth, article, at = "", 0, 0, 0

    def end_block() -> None:
        if text := " ".join(unescape("".join(words)).split()):
            blocks.append((text, article > 0))
        words.clear()

    for m in MARKUP.finditer(html):
        if not skipped and m.start() > at:
            words.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        closing = bool(m[2])
        if skipped and tag in ARTICLE and not closing and not re.compile(f"</{skipped}", re.I).search(html, at):
            skipped = ""  # the skipped element is never closed
        if skipped in SELF_ENDING and (tag == skipped or closing and tag not in INLINE):
            skipped = ""
        elif skipped:
            depth += (tag == skipped) * (-1 if closing else 1)
            if not depth:
                skipped = ""
            continue
        if tag in INLINE:
            if tag == "br":
                words.append(" ")
            if closing or tag in VOID or not set_apart(m[4]):
                continue
        else:
            end_block()
        whole = tag in ("html", "body") or tag in ARTICLE and not article
        around = tag in AROUND and not (article and tag == "header") or not whole and set_apart(m[4])
        if not closing and around and tag not in VOID:
            skipped, depth = tag, 1
        elif tag in ARTICLE:
            article = max(0, article - 1) if closing else article + 1
    if not skipped:
        words.append(html[at:])
        end_block()
    inside = any(own for _, own in blocks)
    return [text for text, own in blocks if own or not inside], inside


def shared_lines(lines: Sequence[str], other: Sequence[str]) -> set[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other`` (Hunt and Szymanski)."""
    places: dict[str, list[int]] = defaultdict(list)
    for k in range(len(other) - 1, -1, -1):
        places[other[k]].append(k)
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i, line in enumerate(lines):
        for k in places.get(line, ()):
            at = bisect_left(ends, k)
            chain = (i, chains[at - 1] if at else None)
            ends[at : at + 1], chains[at : at + 1] = [k], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


class Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    blocks: list[str]
    declared: bool


def own_blocks(page: Page, neighbours: Sequence[Page | None]) -> list[str]:
    """The blocks of ``page`` without the lines it shares with its neighbours on the host.

    Lines shared with the page at the nearest URL go. If these are most of the
    page, or an article element holds them, they may be a copied article: then
    only lines that the pages on both sides have go, as a menu or a notice is on
    every page; and none go from an article if that would take half of it or more.
    """
    near = [x for x in neighbours if x and x.host == page.host]
    if not near:
        return page.blocks
    near.sort(key=lambda x: len(commonprefix([x.path, page.path])), reverse=True)
    shared = shared_lines(page.blocks, near[0].blocks)
    size = lambda lines: sum(len(page.blocks[i]) for i in lines) / max(1, sum(map(len, page.blocks)))
    if page.declared or size(shared) >= COPY_SHARE:
        shared = shared & shared_lines(page.blocks, near[1].blocks) if len(near) > 1 else set()
        if size(shared) >= (0.5 if page.declared else 1):
            return page.blocks
    return [b for i, b in enumerate(page.blocks) if i not in shared]


TEXTS = "page_id long, url string, text string"
TEXTS_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])


def main_texts(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every page: the blocks of its article, joined by blank lines.

    White space in a block is one space and character references are decoded. A
    page without an article, or with null html, has an empty text. Repeated rows
    and copied pages keep their text.
    Pages are range-partitioned by URL, so a host with a third of all pages is
    many tasks; a task holds three pages at a time.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = page = None
        for batch in batches:
            rows = []
            for page_id, url, host, path, html in zip(*batch.columns, strict=True):
                after = Page(page_id.as_py(), url.as_py(), host.as_py(), path.as_py(), *page_blocks(html.as_py() or ""))
                if page:
                    rows.append((page.page_id, page.url, "\n\n".join(own_blocks(page, (before, after)))))
                before, page = page, after
            yield arrow_rows(rows, TEXTS_ARROW)
        if page:
            yield arrow_rows([(page.page_id, page.url, "\n\n".join(own_blocks(page, (before, None))))], TEXTS_ARROW)

    ship_by_value(__name__)
    host, path = host_and_path(F.col("url"))
    rows = pages.select(F.col("page_id").cast("long"), "url", host.alias("host"), path.alias("path"), "html")
    order = ["host", "path", "page_id"]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(texts, TEXTS)
