"""The main text of web pages, by two passes over their blocks.

A block is the text between two block-level tags.  The first pass weighs
evidence for each: its length, share of stop words and link density, and
whether it stands in the article that holds most of the page's prose or
outside it.  Clear cases are decided; each other block gets the label of the
nearest decided one.  Elements that hold no main text by their tag, or by a
class or id that names side matter, are left out before.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.storage import prepare_workers

#: Comments and tags.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
#: Elements without text to read, and their end tags.  A head needs no end tag, and what it holds is here or has no text.
SILENT = {name: re.compile(rf"</{name}\s*>", re.I) for name in
          "script style noscript template svg title textarea select button iframe object".split()}
#: A slash that belongs to the last attribute's value.
SLASH_IN_VALUE = re.compile(r"=\s*[^\s\"']+/$")
#: Tags that don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Paragraph-like elements end with the next block; only others can hold blocks.
FLAT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th thead tbody tfoot option".split())
SIDE = frozenset("nav footer aside menu dialog".split())
MAIN = frozenset("article main".split())
PAGE = frozenset("html head body".split())
#: Words for side matter in class, id and role names.  Readers' replies can be longer than the text that they
#: follow; ads and requests can be longer than the article beside them, wherever they stand.
REPLIES = frozenset("comment comments disqus reply replies".split())
NOTICES = frozenset("ad ads advert adverts advertisement advertisements advertising banner consent cookie cookies gdpr modal "
                    "newsletter notice notices popup promo promos promotion sponsor sponsors sponsored subscribe".split())
SIDE_WORDS = REPLIES | NOTICES | frozenset(
    "breadcrumb breadcrumbs complementary contentinfo footer masthead menu nav navbar navigation related share sharing "
    "sidebar social widget widgets".split())
#: Words that may stand beside them in a name; any other word means something else, as in "related-work".
BESIDE = frozenset("area articles bar block bottom box button buttons container content form global header icon icons inner item "
                   "items left link links list main page panel posts primary right secondary section site slot stories sub text "
                   "title top unit wrap wrapper".split())
HEADERS = frozenset(["site-header", "page-header"])
PARTS = re.compile(r"[-_]+|(?<=[a-z])(?=[A-Z])")
HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
HIDDEN = re.compile(r"\shidden(?=[\s=>/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)
STOP_WORDS = frozenset(
    "a and are as at be by for from in is it not of on or that the this to was were with "
    "auf aus das den der die ein eine für im ist mit nicht sich und von zu "
    "au ce dans des du en est et la le les pas pour que qui sur un une "
    "al como con de del el es la los las no para por que se su una y".split())
#: Characters of a long block; shares of link text and of stop words.
LONG, MANY_LINKS, PROSE = 70, 0.5, 0.25
#: What speaks for a block or against it, and the sum from which (either way) it is decided.
IN_ARTICLE, BESIDE_ARTICLE, IS_LONG, IS_PROSE, IS_LINKS, CLEAR = 4, -4, 1, 1, -2, 2


@lru_cache(maxsize=4096)
def side_words(attributes: str) -> frozenset[str]:
    """The words by which an element's class, id and role name side matter."""
    found = set()
    for value in HINTS.findall(attributes):
        for name in value.strip("\"'").split():
            words = {w.lower() for w in PARTS.split(name) if w and not w.isdigit()}
            if name.lower() in HEADERS:
                found.add("header")
            elif words <= SIDE_WORDS | BESIDE:
                found |= words & SIDE_WORDS
    return frozenset(found)


@dataclass
class Area:
    """An element that can decide what the text in it is."""

    up: int
    name: str
    side: bool = False
    main: bool = False
    #: Class words or a form: side matter, unless the element wraps the page's text.
    doubtful: bool = False
    replies: bool = False
    notice: bool = False
    holds_main: bool = False
    header: bool = False
    #: Blocks before it, and characters in it outside links and side matter.
    start: int = 0
    prose: int = 0


@dataclass
class Block:
    text: str
    link_share: float
    area: int
    title: bool = False
    side: bool = False
    main: bool = False


def blocks(html: str) -> list[Block]:
    """The blocks with text, in page order."""
    found, parts, linked = [], [], 0
    areas = [Area(-1, "")]
    stack: list[tuple[str, int]] = []
    in_link, at = False, 0
    area = flat = 0
    title, muted, depth_muted = False, "", 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, linked / len(text), flat or area, title))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if muted:
            return
        parts.append(text)
        linked += len(text.strip()) if in_link else 0

    while tag := MARKUP.search(html, at):
        if tag.start() > at:
            add(html[at:tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        closed = tag[3].endswith("/")
        if name in SILENT and not tag[1]:
            if not closed:
                end = SILENT[name].search(html, at)
                at = end.end() if end else len(html)
            continue
        if name == "a":
            in_link = not tag[1]
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == muted:
                depth_muted += -1 if tag[1] else 1
                muted = muted if depth_muted else ""
            elif not muted and not tag[1] and not closed and name not in VOID and tag[3] and (
                    side_words(tag[3]) or HIDDEN.search(tag[3])):
                muted, depth_muted = name, 1
            continue
        close()
        in_link, title, muted = False, name == "h1" and not tag[1], ""
        if name in VOID or closed and not SLASH_IN_VALUE.search(tag[3]):
            continue
        flat = 0
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                area = stack[depth][1]
                del stack[depth:]
            continue
        words = side_words(tag[3]) if tag[3] and name not in PAGE | MAIN else frozenset()
        side = name in SIDE or bool(tag[3] and HIDDEN.search(tag[3]))
        doubtful = name == "form" or bool(words)
        inner = area
        if side or doubtful or name in MAIN or name == "header":
            inner = len(areas)
            areas.append(Area(area, name, side, doubtful=doubtful, replies=bool(words & REPLIES),
                              notice=bool(words & NOTICES), start=len(found)))
        if name in FLAT:
            flat = inner if inner != area else 0
        else:
            stack.append((name, area))
            area = inner
    if at < len(html):
        add(html[at:])
    close()
    _judge(areas, found)
    return found


def _judge(areas: list[Area], found: list[Block]) -> None:
    """Tell side matter and articles, now that it's known where most of the page's prose is."""
    for b in found:
        areas[b.area].prose += round(len(b.text) * (1 - b.link_share))
    for a in reversed(areas[1:]):
        areas[a.up].prose += 0 if a.side else a.prose
        areas[a.up].holds_main |= a.holds_main or a.name in MAIN
    told, seen = False, 0
    for a in areas[1:]:
        up = areas[a.up]
        if a.doubtful and a.replies:
            for b in found[seen:a.start]:
                told = told or not areas[b.area].side and len(b.text) >= LONG and b.link_share <= MANY_LINKS
            seen = max(seen, a.start)
        wraps = 2 * a.prose > areas[0].prose and not (
            a.replies and told or a.notice and areas[0].holds_main and not a.holds_main)
        a.side = up.side or a.side or a.doubtful and not wraps
        a.header = up.header or a.name == "header" and not up.main
        a.main = up.main or a.name in MAIN and not a.side and not a.header
    for b in found:
        b.side, b.main = areas[b.area].side or areas[b.area].header, areas[b.area].main
    # A page's header is side matter, but for the title of a page that has it nowhere else.
    titles = [b for b in found if b.title and not areas[b.area].side]
    if titles and all(b.side for b in titles) and not any(b.main for b in found):
        titles[0].side = False


def _prose(page: list[Block]) -> float:
    return sum(len(b.text) * (1 - b.link_share) for b in page)


def main_text(html: str) -> str:
    """The page's main text, its blocks joined by line breaks."""
    page = [b for b in blocks(html) if not b.side]
    return "\n".join(b.text for b, label in zip(page, _labels(page)) if label)


def _labels(page: list[Block]) -> list[bool]:
    article = any(b.main for b in page) and 2 * _prose([b for b in page if b.main]) >= _prose(page)
    labels: list[bool | None] = []
    for b in page:
        words = b.text.lower().split()
        weight = (IN_ARTICLE if b.main else BESIDE_ARTICLE) if article else 0
        weight += IS_LONG * (len(b.text) >= LONG) + IS_LINKS * (b.link_share > MANY_LINKS)
        weight += IS_PROSE * (sum(w.strip(".,;:!?") in STOP_WORDS for w in words) >= PROSE * len(words))
        labels.append(weight > 0 if abs(weight) >= CLEAR else None)
    decided = [i for i, label in enumerate(labels) if label is not None]
    for i, label in enumerate(labels):
        if label is None:
            k = bisect_left(decided, i)
            near = decided[max(0, k - 1):k + 1]
            least = min((abs(j - i) for j in near), default=0)
            labels[i] = not near or any(labels[j] for j in near if abs(j - i) == least)
    return labels


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
            texts = [main_text(html.as_py() or "") for html in part.column("html")]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["id", "url", "text", "n_chars"])


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page: id, url, ``text`` and ``n_chars`` (code points).

    Character references are decoded and white space inside a block becomes one
    space.  Null or empty pages, and pages without main text, have an empty
    text.  Ids and urls are passed through, null and repeated ones too; other
    columns are ignored.
    """
    prepare_workers(pages.sparkSession)
    kind = pages.schema[id_col].dataType.simpleString()
    return (pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
            .mapInArrow(_texts, f"id {kind}, url string, text string, n_chars long").toDF(id_col, url_col, "text", "n_chars"))
