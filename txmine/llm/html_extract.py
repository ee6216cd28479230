"""Main text of web pages by a minimum cut.

A page falls into blocks of text. A linear classifier on a block's place and
wording says how strongly it looks like content or like boilerplate; that is
the block's capacity to the source or the sink. Neighbouring blocks, and blocks
that follow each other in one element, are joined by smoothness edges, so that
a short or odd block takes the label of its surroundings unless the page says
otherwise. The minimum cut gives the labels of the whole page at once.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(r"""<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^'"<>]|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SKIPPED = {"script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "object", "canvas"}
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = {"br", "hr", "img", "input", "link", "meta", "wbr", "area", "base", "col", "embed", "source", "track"}
_AROUND = {"nav", "footer", "aside", "head", "menu", "button", "dialog"}
_MAIN = {"article", "main"}
#: Their names tell of the whole page or article, not of what it is.
_UNNAMED = {"html", "body", *_MAIN}
_AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|banner|cookies?|consent|notice|alert|popup|modal|menu|nav\w*|breadcrumbs?|sidebar|widget|"
    r"footer|masthead|related|share|social|newsletter|subscribe|promo|comments?|replies|disqus)(?:$|[\s_-])",
    re.I,
)
#: Names that tell what a page or article has, such as has-sidebar, comments-open or share-layout, not what the element is.
_STATES = re.compile(r"(?:^|\s)(?:(?:has|with|no)-\S+|\S+-(?:open|closed|enabled|layout))(?=$|\s)", re.I)
_MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:content|article|post|entry|story|main)(?:$|[\s_-])", re.I)

#: Weights of the classifier: place in the page, then wording.
PLACED_MAIN, NAMED_MAIN, NAMED_STATE, NAMED_AROUND, PLACED_AROUND = 5.0, 2.0, -3.0, -11.0, -12.0
BASE, LINKED, WORDS, SENTENCE = -0.07, -3.0, 0.08, 0.7
NEXT, SAME_ELEMENT = 0.5, 0.7


class _Block:
    def __init__(self, element: int, place: float):
        self.pieces: list[str] = []
        self.linked = 0
        self.element, self.place = element, place


def page_blocks(source: str) -> list[tuple[str, float, int]]:
    """Text, classifier score and element of each block in page order.

    What an element named after comments, adverts and the like holds is never
    content, unless it is wrapped around the page's first article. A tag that
    the page never closes reaches to its end.
    """
    source += ">"
    main_seen = False
    open_elements: list[tuple[str, float, int]] = [("", 0.0, 0)]
    blocks, block, made, links, at = [], _Block(0, 0.0), 0, 0, 0

    def close() -> None:
        nonlocal block
        if block.pieces:
            blocks.append(block)
        block = _Block(open_elements[-1][2], open_elements[-1][1])

    def add(text: str) -> None:
        if text:
            block.pieces.append(text)
            block.linked += len(text) * (links > 0)

    while found := _MARKUP.search(source, at):
        add(source[at : found.start()])
        at = found.end()
        ends, tag, rest = found[1], (found[2] or "").lower(), found[3] or ""
        if tag in _SKIPPED and not ends:
            closing = re.compile(f"</{tag}\\s*>", re.I).search(source, at)
            at = closing.end() if closing else len(source)
        elif tag == "a":
            links = int(not ends and "href" in rest.lower())
        elif tag == "br":
            add(" ")
        elif tag and tag not in _INLINE:
            if ends:
                links = 0
                depth = next((i for i in range(len(open_elements) - 1, 0, -1) if open_elements[i][0] == tag), None)
                if depth:
                    del open_elements[depth:]
            elif tag not in _VOID:
                if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option") and open_elements[-1][0] == tag:
                    open_elements.pop()
                names = " ".join("".join(x) for x in _NAMES.findall(rest)) if rest and tag not in _UNNAMED else ""
                place = open_elements[-1][1]
                if place > PLACED_AROUND:
                    if tag in _AROUND or (tag == "header" and place < PLACED_MAIN):
                        place = PLACED_AROUND
                    elif tag in _MAIN:
                        # Comments below an article are often articles themselves.
                        if place > NAMED_AROUND or not main_seen:
                            place, main_seen = PLACED_MAIN, True
                    elif tag == "form" or _AROUND_NAMES.search(_STATES.sub(" ", names)):
                        place = NAMED_AROUND
                    elif _AROUND_NAMES.search(names):
                        place = min(place, NAMED_STATE)
                    elif place >= 0 and _MAIN_NAMES.search(names):
                        place = max(place, NAMED_MAIN)
                made += 1
                open_elements.append((tag, place, made))
                if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6"):
                    open_elements[-1] = (tag, place, open_elements[-2][2])
            close()
    add(source[at:-1])
    close()
    scored = []
    for b in blocks:
        text = " ".join(html.unescape("".join(b.pieces)).split())
        if text:
            size = sum(map(len, b.pieces))
            words = text.count(" ") + 1
            score = b.place + BASE + LINKED * b.linked / size + WORDS * min(words, 60) + SENTENCE * (text[-1] in ".!?\"'")
            scored.append((text, score, b.element))
    return scored


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source, when node i has the capacity of its
    score to the source (or, below zero, to the sink) and ``edges`` join pairs
    in both directions. Flow is pushed along shortest paths until none is left."""
    source, sink = len(scores), len(scores) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(scores) + 2)]
    for i, score in enumerate(scores):
        a, b = (source, i) if score > 0 else (i, sink)
        room[a][b], room[b][a] = abs(score), 0.0
    for a, b, capacity in edges:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity

    def reached() -> dict[int, int]:
        level, line = {source: 0}, deque([source])
        while line:
            a = line.popleft()
            for b, left in room[a].items():
                if left > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    line.append(b)
        return level

    while sink in (level := reached()):
        untried = [list(x) for x in room]
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                flow = min(room[x][y] for x, y in zip(path, path[1:], strict=False))
                for x, y in zip(path, path[1:], strict=False):
                    room[x][y] -= flow
                    room[y][x] += flow
                full = next(i for i, (x, y) in enumerate(zip(path, path[1:], strict=False)) if room[x][y] <= 1e-9)
                del path[full + 1 :]
                continue
            while untried[a] and not (room[a][untried[a][-1]] > 1e-9 and level.get(untried[a][-1]) == level[a] + 1):
                untried[a].pop()
            if untried[a]:
                path.append(untried[a][-1])
            else:
                path.pop()
                if path:
                    untried[path[-1]].pop()
    return [i in level for i in range(len(scores))]


def main_text(source: str | None) -> str:
    """The article's blocks, one a line; empty if there is none."""
    blocks = page_blocks(source or "")
    edges, last = [], {}
    for i, (_, _, element) in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEXT))
        if element in last:
            edges.append((last[element], i, SAME_ELEMENT))
        last[element] = i
    kept = minimum_cut([score for _, score, _ in blocks], edges)
    return "\n".join(text for (text, _, _), keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length for each page. A
    null or empty page, or one of boilerplate only, has an empty text."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 512):
                part = batch.slice(low, 512)
                texts = [main_text(x.as_py()) for x in part["html"]]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"],
                )

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(task, "page_id long, url string, text string, n_chars long")
