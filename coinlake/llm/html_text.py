"""Extract the main text of web pages by a minimum cut between content and boilerplate.

A page is cut into blocks of text. What a block looks like gives it a cost for either
label; neighbours and blocks close in the document tree pay for different labels. The
labelling of least total cost is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlake.llm.frames import packed, unpacked

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)|</?\Z",
    re.S,
)
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PARTS = re.compile(r"[a-z]+")
#: Elements whose text is never shown as part of the page.
UNSEEN = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "select", "button", "object"}
#: Elements inside a line of text; all others end a block.
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: How strongly an element or a word in its class, id or role speaks for content.
ELEMENTS = {"article": 4, "main": 3, "nav": -12, "footer": -12, "aside": -12, "form": -12, "header": -9, "menu": -12, "dialog": -12}
NAMES = {
    **dict.fromkeys("article content entry post story main".split(), 2),
    **dict.fromkeys(
        "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal newsletter subscribe "
        "nav navigation navbar menu breadcrumb breadcrumbs sidebar footer comment comments disqus reply replies share sharing social related login search".split(),
        -12,
    ),
}
#: First parts of names such as "has-sidebar", which tell what a page has and not what the element is.
STATES = {"has", "no", "with", "without", "hide", "show"}
#: How much a sign counts against the next one further in.
FARTHER = 0.75
SMOOTH = 1.5


@dataclass
class Element:
    """An open element's signs: of its kind, and of its class, id and role."""

    name: str
    kind: float
    names: float
    text: int = 0  # characters inside
    article_text: int = 0  # of these, characters in an article or main element further in

    @property
    def sign(self) -> float:
        return min(self.kind, self.names) if min(self.kind, self.names) < 0 else max(self.kind, self.names)


@dataclass
class Block:
    text: str
    tree: tuple[int, ...]  # numbers of the open elements
    evidence: float  # above zero for content


def weigh(blocks: list[Block], elements: list[Element]) -> None:
    """Add the signs of the elements around each block to its evidence; nearer ones count more.

    Layout wrappers often carry names like "sidebar" or sit in a form. Such a sign is void on an element
    that holds most of the text of all articles, or most of the page's text while little else looks like content.
    """
    total = articles = plain = 0
    for block in blocks:
        size, inside = len(block.text), False
        total += size
        for n in reversed(block.tree):
            element = elements[n]
            element.text += size
            element.article_text += size * inside
            inside = inside or element.name in ("article", "main") and element.sign > 0
        articles += size * inside
        plain += size * (block.evidence > 0 and all(elements[n].sign >= 0 for n in block.tree))
    for element in elements:
        if 2 * element.article_text > articles or 2 * element.text > total and 4 * plain < element.text:
            element.names = max(element.names, 0.0)
            element.kind = 0.0 if element.name == "form" else element.kind
    for block in blocks:
        weight = 1.0
        for sign in (elements[n].sign for n in reversed(block.tree)):
            if sign:
                block.evidence += weight * sign
                weight *= FARTHER


def name_sign(attributes: str) -> float:
    names = [n for m in NAMED.finditer(attributes) for n in (m[1] or m[2] or m[3] or "").lower().split()]
    parts = [NAME_PARTS.findall(n) for n in names]
    signs = [NAMES.get(w, 0) for own in parts if own and own[0] not in STATES for w in own] or [0]
    return float(min(signs) if min(signs) < 0 else max(signs))


def blocks_of(html: str) -> list[Block]:
    blocks: list[Block] = []
    elements: list[Element] = []
    opened: list[int] = []
    parts: list[str] = []
    linked = length = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked, length
        text = " ".join(unescape("".join(parts)).split())
        if text:
            # Where nothing speaks against it, even a short text counts as content.
            look = min(len(text), 200) / 100 + 1.2 - 5 * (linked > 0.5 * max(1, length))
            blocks.append(Block(text, tuple(opened), look))
        parts.clear()
        linked = length = 0

    def add(text: str) -> None:
        nonlocal linked, length
        parts.append(text)
        size = len(text.strip())
        length += size
        linked += size * in_link

    while True:
        found = MARKUP.search(html, at)
        add(html[at : found.start() if found else len(html)])
        if not found:
            break
        at = found.end()
        closing, name, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not name:
            continue
        name = name.lower()
        if name == "svg" and (attributes or "").endswith("/"):
            continue
        if name in UNSEEN and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if name in INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        end_block()
        if closing:
            for k in range(len(opened) - 1, -1, -1):
                if elements[opened[k]].name == name:
                    del opened[k:]
                    break
        elif name not in VOID:
            if name in ("p", "li", "td", "tr", "dt", "dd", "option") and opened and elements[opened[-1]].name == name:
                opened.pop()
            # The header of an article holds its headline; only a page's own header is boilerplate.
            headline = name == "header" and any(elements[n].name in ("article", "main") for n in opened)
            opened.append(len(elements))
            elements.append(Element(name, 0 if headline else ELEMENTS.get(name, 0), 0.0 if name in ("html", "body") else name_sign(attributes or "")))
    end_block()
    weigh(blocks, elements)
    return blocks


def content_side(evidence: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the content side of the minimum cut.

    Flow is sent along all shortest paths at once, then along all that are longest by then, and so
    on. Blocks are linked to near ones only, so paths stay short and long pages take few passes.
    """
    n = len(evidence)
    source, sink = n, n + 1
    ends: list[int] = []
    room: list[float] = []  # of each edge; the one that leads back has the next number
    out: list[list[int]] = [[] for _ in range(n + 2)]
    terminals = [(source, k, e, 0.0) if e > 0 else (k, sink, -e, 0.0) for k, e in enumerate(evidence)]
    for a, b, there, back in [*terminals, *((a, b, weight, weight) for a, b, weight in edges)]:
        out[a].append(len(ends))
        out[b].append(len(ends) + 1)
        ends += b, a
        room += there, back
    while True:
        steps, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for edge in out[a]:
                if room[edge] > 1e-9 and ends[edge] not in steps:
                    steps[ends[edge]] = steps[a] + 1
                    queue.append(ends[edge])
        if sink not in steps:
            return [k in steps for k in range(n)]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            own = out[at]
            while tried[at] < len(own) and not (room[own[tried[at]]] > 1e-9 and steps.get(ends[own[tried[at]]]) == steps[at] + 1):
                tried[at] += 1
            if tried[at] < len(own):
                path.append(own[tried[at]])
                at = ends[path[-1]]
                if at == sink:
                    flow = min(room[e] for e in path)
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    path, at = [], source
            elif path:
                at = ends[path.pop() ^ 1]
                tried[at] += 1
            else:
                break


def main_text(html: str | None) -> str:
    blocks = blocks_of(html or "")
    edges, last_inside = [], {}
    for k, block in enumerate(blocks):
        if k:
            before = blocks[k - 1].tree
            shared = sum(a == b for a, b in zip(before, block.tree))
            edges.append((k - 1, k, SMOOTH / (1 + len(before) + len(block.tree) - 2 * shared)))
        parent = block.tree[:-1]
        if parent in last_inside and last_inside[parent] < k - 1:
            edges.append((last_inside[parent], k, SMOOTH / 3))
        last_inside[parent] = k
    chosen = content_side([b.evidence for b in blocks], edges)
    return "\n".join(b.text for b, c in zip(blocks, chosen) if c)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Each row with ``text``: its content blocks in page order, one a line.

    Character references are decoded and white space in a block becomes one space. Null, empty and
    contentless pages give an empty text; markup that is cut off or never closed is read as browsers do.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return unpacked(pages.select(packed(pages), extract(pages[f"`{html}`"]).alias("found")), text=F.col("found"))
