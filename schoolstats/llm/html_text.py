"""Main text of web pages by minimum-cut labelling.

A page is cut into text blocks. A linear rule over a block's length, links and
containers gives the cost of calling it content or boilerplate: the capacities of its
edges to source and sink. Blocks that follow each other or share a container are tied by
smoothness edges. The minimum cut gives the cheapest labelling of the whole page.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What a head holds is left out element by element, as its closing tag is optional.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?"
    r"(?:</\1\s*>|$)|<title\b.*?(?:</title\s*>|(?=</head\s*>|<body\b)|$)|"
    r"<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^<>]*>",
    re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_QUOTED = re.compile(r"\"[^\"]*\"|'[^']*'")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.I)
_UNSEEN = re.compile(r"\bstyle\s*=\s*[\"'][^\"']*(?:display\s*:\s*none|visibility\s*:\s*hidden)|"
                     r"\baria-hidden\s*=\s*[\"']?true", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label "
                    "mark q rp rt ruby s samp small span strike strong sub sup time tt u var "
                    "wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Containers whose text is about the site, not the article.
_OUTER = frozenset("nav footer aside form menu button dialog".split())
_CLOSED_BY = {"body": "head", "p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th",
              "td": "td th", "th": "td th", "option": "option"}
_BOILERPLATE_NAME = re.compile(
    r"(ads?|advert\w*|adverti[sz]ement|adsense|banner|sponsor\w*|cookies?|consent|gdpr|newsletter|"
    r"subscribe|subscription|signup|login|popup|modal|overlay|nav|navbar|navigation|navigator|menus?|"
    r"breadcrumbs?|footer|footnav|masthead|topbar|toolbar|sidebar|rail|widgets?|related|recommend\w*|"
    r"trending|share|sharing|social|comments?|commentlist|disqus|replies|reply|respond|responses|"
    r"pagination|pager|search|copyright|complementary|contentinfo|tagcloud|outbrain|taboola)", re.I)
# Names that an article may have too.
_DOUBTFUL_NAME = re.compile(r"(notices?|alert|promo\w*|popular|skip|legal|disclaimer|tags?)", re.I)
# Parts of a name that only say what kind of box it is.
_BOX = re.compile(r"(area|bar|bottom|box|block|body|button|buttons|container|content|footer|form|global|group|"
                  r"header|holder|inner|item|items|left|link|links|list|main|outer|page|panel|primary|right|"
                  r"secondary|section|site|slot|text|thread|title|top|unit|web|wrap|wrapper|\d*)", re.I)
_CONTENT_NAME = re.compile(r"(article|articlebody|story|post|entry|content|main|body|text)", re.I)
_PART = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")

# What a container says about its text: how far it speaks against it.
_SURE, _DOUBTFUL = 12.0, 5.2
# A container with more of the page's text than this is no boilerplate, unless the page
# marks its content elsewhere.
_MOST_TEXT = 0.7


@dataclass
class Block:
    """``pieces`` of text as they stand in the page, the characters of it inside links,
    its container, whether that is part of the marked content, and how far it speaks
    against the text."""

    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    parent: int = 0
    heading: bool = False
    marked: bool = False
    against: float = 0.0
    text: str = ""


@dataclass
class Container:
    """``content``: 1 if it marks content, ``against``: how far it speaks against its
    text; ``size`` and ``marked`` count the text in it, and that of it in marked content."""

    tag: str
    parent: int
    content: bool = False
    against: float = 0.0
    size: int = 0
    marked: int = 0


def _container(tag: str, attributes: str, parent: int) -> Container:
    if tag in _OUTER or _UNSEEN.search(attributes) or _HIDDEN.search(_QUOTED.sub("", attributes)):
        return Container(tag, parent, against=_SURE)
    if tag in ("article", "main"):
        return Container(tag, parent, content=True)
    found = Container(tag, parent)
    if tag in ("body", "header"):
        return found
    for m in _NAMES.finditer(attributes):
        for name in next(filter(None, m.groups()), "").split():
            # Every part counts: "no-sidebar" is no sidebar and "tag-news" no list of tags.
            parts = [part for part in _PART.split(name) if part]
            for words, weight in ((_BOILERPLATE_NAME, _SURE), (_DOUBTFUL_NAME, _DOUBTFUL)):
                if any(map(words.fullmatch, parts)) and all(
                        words.fullmatch(p) or _BOILERPLATE_NAME.fullmatch(p) or _DOUBTFUL_NAME.fullmatch(p)
                        or _BOX.fullmatch(p) for p in parts):
                    found.against = max(found.against, weight)
            found.content |= any(map(_CONTENT_NAME.fullmatch, parts))
    found.content &= not found.against
    return found


def page_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, character references decoded."""
    containers, stack, opened = [Container("", 0)], [0], Counter()
    blocks, current, links = [], Block(), 0

    def add(raw: str) -> None:
        if raw:
            text = html.unescape(raw)
            current.pieces.append(text)
            if links:
                current.linked += len(text.strip())

    def close() -> Block:
        current.text = " ".join("".join(current.pieces).split())
        if current.text:
            blocks.append(current)
        return Block(parent=stack[-1], heading=bool(re.match("h[1-6]$", containers[stack[-1]].tag)))

    at = 0
    for m in _MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            current.pieces.append(" ")
            continue
        if m[2]:
            # A closing tag ends its element and all left open inside it.
            while opened[tag]:
                ended = containers[stack.pop()].tag
                opened[ended] -= 1
                if ended == tag:
                    break
        elif tag not in _VOID:
            if containers[stack[-1]].tag in _CLOSED_BY.get(tag, "").split():
                opened[containers[stack.pop()].tag] -= 1
            containers.append(_container(tag, m[4], stack[-1]))
            stack.append(len(containers) - 1)
            opened[tag] += 1
        current = close()
        links = 0 if tag != "a" else links
    add(page[at:])
    close()
    _judge(blocks, containers)
    return blocks


def _judge(blocks: list[Block], containers: list[Container]) -> None:
    """Tell every block what the containers around it say."""
    for block in blocks:
        containers[block.parent].size += len(block.text)
    # Containers stand in page order, so those inside come after their parents.
    for c in reversed(containers[1:]):
        if c.content and not c.against:
            c.marked = c.size
        containers[c.parent].size += c.size
        containers[c.parent].marked += c.marked
    total, marked = containers[0].size, containers[0].marked
    for c in containers[1:]:
        outer = containers[c.parent]
        if c.against and c.size > _MOST_TEXT * total and c.marked == marked:
            c.against = 0.0
        if c.tag == "header" and not outer.content:
            c.against = _SURE
        c.against = max(c.against, outer.against)
        # An article inside a comment list or a sidebar is no main text.
        c.content = outer.content or (c.content and not c.against)
    for block in blocks:
        block.marked, block.against = containers[block.parent].content, containers[block.parent].against


def block_costs(block: Block, framed: bool) -> tuple[float, float]:
    """Cost of calling the block boilerplate, and of calling it content.
    ``framed``: the page marks its content, so that text outside is suspect."""
    length, sure = len(block.text), block.against >= _SURE
    share = min(block.linked / max(length, 1), 1.0)
    content = 2.0 + 4.0 * (block.marked and not sure) + min(length / 200, 2.0) + 0.5 * block.heading
    boilerplate = 1.0 + block.against + 3.0 * share + (0.5 if length < 25 else 0.0)
    return content, boilerplate + (3.0 if framed and not block.marked and not block.against else 0.0)


def minimum_cut(costs: list[tuple[float, float]], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source side of the minimum cut.

    ``costs``: capacity from the source and to the sink per node. ``ties``:
    undirected edges. Flow that passes straight through a node is taken off first. A node
    that outweighs all its edges is settled, and its edges then pull at its neighbours;
    flow is pushed along shortest paths only through what is left, as a rule a few short
    stretches of a page.
    """
    source = [max(a - b, 0.0) for a, b in costs]
    sink = [max(b - a, 0.0) for a, b in costs]
    room: list[dict[int, float]] = [{} for _ in costs]
    for a, b, capacity in ties:
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    least = 1e-9
    settled: dict[int, bool] = {}
    waiting = list(range(len(costs)))
    while waiting:
        node = waiting.pop()
        if node in settled or max(source[node], sink[node]) <= sum(room[node].values()) + least:
            continue
        settled[node] = source[node] > sink[node]
        for other, capacity in room[node].items():
            del room[other][node]
            pull = source[other] - sink[other] + (capacity if settled[node] else -capacity)
            source[other], sink[other] = max(pull, 0.0), max(-pull, 0.0)
            waiting.append(other)
        room[node] = {}
    keep = [settled.get(node, False) for node in range(len(costs))]
    for stretch in _stretches(room, settled):
        for node in _source_side(stretch, source, sink, room):
            keep[node] = True
    return keep


def _stretches(room: list[dict[int, float]], settled: dict[int, bool]) -> list[list[int]]:
    """Nodes not settled, in groups that edges connect."""
    found, seen = [], set(settled)
    for start in range(len(room)):
        if start not in seen:
            group = [start]
            seen.add(start)
            for node in group:
                fresh = [other for other in room[node] if other not in seen]
                seen.update(fresh)
                group += fresh
            found.append(group)
    return found


def _source_side(nodes: list[int], source: list[float], sink: list[float],
                 room: list[dict[int, float]]) -> list[int]:
    """Nodes that the source still reaches when no more flow fits through."""
    least = 1e-9
    while True:
        came: dict[int, int] = {i: i for i in nodes if source[i] > least}
        queue, end = deque(came), -1
        while queue:
            node = queue.popleft()
            if sink[node] > least:
                end = node
                break
            for other, left in room[node].items():
                if left > least and other not in came:
                    came[other] = node
                    queue.append(other)
        if end < 0:
            return list(came)
        path, node = [end], end
        while came[node] != node:
            node = came[node]
            path.append(node)
        push = min(source[node], sink[end],
                   *(room[b][a] for a, b in zip(path, path[1:], strict=False)))
        source[node] -= push
        sink[end] -= push
        for a, b in zip(path, path[1:], strict=False):
            room[b][a] -= push
            room[a][b] += push


def main_text(page: str | None) -> str:
    """The page's main text; empty if it has none."""
    blocks = page_blocks(page or "")
    ties, last_of = [], {}
    for i, block in enumerate(blocks):
        if i:
            ties.append((i - 1, i, 0.5))
        if block.parent in last_of:
            ties.append((last_of[block.parent], i, 0.75))
        last_of[block.parent] = i
    framed = any(b.marked and not b.against for b in blocks)
    keep = minimum_cut([block_costs(b, framed) for b in blocks], ties)
    return " ".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Rows: page_id, url, text and n_chars for every row of ``pages`` (page_id,
    url, html). Null and empty pages have an empty text. Other columns are left
    out."""

    @F.pandas_udf("string")
    def extract(source: pd.Series) -> pd.Series:
        return source.map(main_text)

    return (pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))
