"""The main text of web pages by minimum cut.

A page becomes a row of text segments: neighbouring blocks of the same container. A classifier
gives each segment a cost for calling it boilerplate and one for calling it content, from its
markup and its text. These costs are the capacities to the two terminals of a graph. Edges
between neighbours, and between segments of one container, are the cost of telling them apart;
the closer they are in the document tree, the higher. The minimum cut is the cheapest labelling.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.tables import read_table

# Elements whose text is never shown as text of the page.
UNSEEN = {"script", "style", "title", "template", "noscript", "svg", "iframe", "object", "textarea", "select",
          "button", "canvas", "audio", "video", "datalist"}
RAW = {"script", "style", "title", "textarea", "iframe"}
# Elements that hold blocks and stay open until their own end tag.
CONTAINERS = {"html", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form", "ul",
              "ol", "dl", "menu", "table", "blockquote", "figure", "details", "dialog", "fieldset", "center"}
# Elements that end a block of text without holding others for long.
BREAKS = {"p", "br", "hr", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "caption", "pre",
          "figcaption", "summary", "address", "legend", "option", "thead", "tbody", "tfoot", "hgroup", "search"}
BOILERPLATE_TAGS = {"nav", "aside", "form", "menu", "dialog", "footer", "search"}
# Words in the class, id, role or label of an element that tell what it is for.
BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright dialog discussion disqus footer form gdpr hidden legal login masthead menu modal nav "
    "navbar navigation newsletter notice notification pager pagination popup promo promoted promotion recommended "
    "related replies reply search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar "
    "widget".split())
CONTENT_WORDS = set("article content entry main post story text".split())
# Words that only say where or what kind of box it is: "site-footer" is a footer, "has-sidebar" no sidebar.
PLACE_WORDS = set(
    "area articles bar block body bottom box container global group inner item items left link links list main page "
    "panel post posts primary right row secondary section site stories thread top wrap wrapper".split())
BOILERPLATE, FORM, DOUBT = -100.0, -50.0, -1.5

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|([^<]+|<)", re.S)
_PURPOSE = re.compile(r"""(?:^|\s)(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Segment:
    """Neighbouring blocks of one container, which has ``depth`` containers around and including it.

    ``shared`` of them also hold the segment before.
    """

    container: int
    depth: int
    shared: int
    hint: float
    blocks: list[str] = field(default_factory=list)
    letters: int = 0
    linked: int = 0


def names_of(attributes: str) -> list[set[str]]:
    """The words of each class name, id, role and label of an element."""
    names = []
    for kind, value in _PURPOSE.findall(attributes):
        names += [value] if kind.lower() == "aria-label" else value.strip("\"'").split()
    return [{word.lower() for word in _WORDS.findall(name)} for name in names]


def hint_of(tag: str, attributes: str, inside: float) -> float:
    """How much an element speaks for content (above 0) or boilerplate, given what it stands in.

    A name tells what an element is for only if it says nothing else. Other names with such a word
    just cast doubt. An article inside a form or a doubtful element counts as one, but not in
    comments, sidebars and the like.
    """
    if tag in ("html", "body"):
        return 0.0
    names = names_of(attributes) if attributes else []
    clear = [name for name in names if name & BOILERPLATE_WORDS and name <= BOILERPLATE_WORDS | PLACE_WORDS]
    purposes = set().union(*clear) & BOILERPLATE_WORDS
    if inside == BOILERPLATE or attributes and _HIDDEN.search(attributes) or purposes - {"form"}:
        return BOILERPLATE
    if tag in ("article", "main"):
        return max(inside, 8.0)
    if tag == "form" or purposes:
        return min(inside, FORM)
    if tag in BOILERPLATE_TAGS:
        return BOILERPLATE
    words = set().union(*(name for name in names if not name & BOILERPLATE_WORDS))
    if tag == "header" or any("header" in name and name <= PLACE_WORDS | CONTENT_WORDS | {"header"} for name in names):
        return inside if inside > 0 or words & CONTENT_WORDS else BOILERPLATE  # the head of an article holds its title
    if words & CONTENT_WORDS and inside > FORM:
        return max(inside, 4.0)
    return min(inside, DOUBT) if inside <= 0 and any(name & BOILERPLATE_WORDS for name in names) else inside


def segments_of(page: str) -> list[Segment]:
    """The visible text of a page, in page order. Unclosed and stray tags are tolerated."""
    segments: list[Segment] = []
    stack: list[tuple[str, int, float]] = []
    open_names: Counter[str] = Counter()
    container, hint, count, links, unseen = 0, 0.0, 0, 0, ""
    text: list[str] = []
    linked = shared = 0

    def end_block() -> None:
        nonlocal linked, shared
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            if not segments or segments[-1].container != container:
                segments.append(Segment(container, len(stack), shared, hint))
            shared = len(stack)
            segments[-1].blocks.append(block)
            segments[-1].letters += len(block)
            segments[-1].linked += min(linked, len(block))
        text.clear()
        linked = 0

    at = 0
    while match := _TOKEN.match(page, at):
        at = match.end()
        closing, name, attributes, run = match.groups()
        if run is not None:
            if not unseen:
                text.append(run)
                linked += len(run) if links else 0
            continue
        if name is None:
            continue
        name = name.lower()
        if unseen:
            unseen = "" if closing and name == unseen else unseen
        elif name in UNSEEN:
            if closing or attributes.endswith("/"):
                continue
            if name in RAW:  # what stands inside is no markup
                end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            else:
                unseen = name
        elif name == "a":
            links = 0 if closing else 1
        elif name in CONTAINERS:
            end_block()
            links = 0
            if not closing:
                hint = hint_of(name, attributes, hint)
                count += 1
                stack.append((name, count, hint))
                open_names[name] += 1
            elif open_names[name]:
                ended = ""
                while ended != name:
                    ended = stack.pop()[0]
                    open_names[ended] -= 1
                shared = min(shared, len(stack))
            _, container, hint = stack[-1] if stack else ("", 0, 0.0)
        elif name in BREAKS:
            end_block()
    end_block()
    return segments


def content_cost(segment: Segment) -> float:
    """Above 0: the cost of losing the segment; below 0: that of keeping it."""
    sentences = min(3.0, segment.letters / len(segment.blocks) / 60)
    return segment.hint + sentences - 1 - 6 * segment.linked / segment.letters


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes stay with the content terminal, by augmenting flow along shortest paths.

    Once a search ends without a way to the other terminal, no later path can lead through the
    nodes that it reached. They are content, and no search enters them again.
    """
    demand = [max(0.0, -c) for c in costs]
    room: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), capacity in edges.items():
        room[a][b] = room[a].get(b, 0) + capacity
        room[b][a] = room[b].get(a, 0) + capacity
    content = [False] * len(costs)
    for source, supply in enumerate(costs):
        while supply > 1e-9 and not content[source]:
            before, queue, end = {source: -1}, deque([source]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity > 1e-9 and other not in before and not content[other]:
                        before[other] = node
                        if demand[other] > 1e-9:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in before:
                    content[node] = True
                break
            path = [end]
            while before[path[-1]] >= 0:
                path.append(before[path[-1]])
            steps = list(zip(path[1:], path))
            flow = min(supply, demand[end], *(room[a][b] for a, b in steps))
            supply -= flow
            demand[end] -= flow
            for a, b in steps:
                room[a][b] -= flow
                room[b][a] += flow
    return content


def main_text(page: str | None) -> str:
    """The article of a page: its blocks joined by one space; empty if there is none."""
    segments = segments_of(page or "")
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, segment in enumerate(segments):
        if i:
            edges[i - 1, i] = 1 / (1 + segments[i - 1].depth + segment.depth - 2 * segment.shared)
        if (same := last.get(segment.container)) is not None:
            edges[same, i] = edges.get((same, i), 0) + 2.0
        last[segment.container] = i
    kept = minimum_cut([content_cost(s) for s in segments], edges)
    return " ".join(block for segment, keep in zip(segments, kept) if keep for block in segment.blocks)


def extract_main_text(pages: DataFrame, column: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in ``column``; null and empty pages give an empty text.

    Scripts, styles, comments and markup go, character references are decoded, and white space
    inside a block becomes one space. Nothing else of the article is dropped, however long it is.
    """
    @F.pandas_udf("string")
    def extracted(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(source) for source in sources], dtype=object)

    return pages.withColumn(column, extracted("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, folder, "pages", "page_id bigint, url string, html string")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
