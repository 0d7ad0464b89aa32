"""Extract the main text of web pages by a minimum cut.

A page becomes a row of text blocks.  A classifier turns a block's markup,
links and wording into two costs, those of calling it content or boilerplate.
Blocks next to each other, or in the same part of the document, pay for
different labels.  The cheapest labelling is a minimum cut between a content and
a boilerplate terminal.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from tierline.llm.common import map_batches

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = frozenset("head script style noscript template svg math iframe object title select".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())  # any other tag ends an open head
BOILERPLATE_TAGS = frozenset("nav footer aside form dialog menu button textarea fieldset".split())
NEVER_AROUND = BOILERPLATE_TAGS - {"form", "fieldset"}  # the others may enclose a whole page
ARTICLE_TAGS = frozenset(("article", "main"))
# Opening one of these ends an open one of the same group.
CLOSES = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
CLOSES |= {t: ("p",) for t in "article aside div footer form h1 h2 h3 h4 h5 h6 header main nav ol section table ul".split()}

BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notification pagination "
    "popup promo promotion related reply replies share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget complementary contentinfo search".split()
)
CONTENT_NAMES = frozenset("article body content entry main page post story text wrapper layout container with has".split())
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
NAME_PART = re.compile(r"[a-z]+")

SMOOTH_NEXT, SMOOTH_SAME_PARENT = 0.4, 0.8


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    element: int  # number of the element that holds it
    home: int  # number of the element that holds it and its siblings
    place: float = 0.0  # evidence from the elements around it: above 0 for content


@dataclass
class _Element:
    tag: str
    number: int
    outer: int  # number of the element around it
    bad: bool  # its tag or names stand for boilerplate
    header: bool  # boilerplate too, unless it is an article's header
    unseen: bool
    comments: bool


class BlockParser(HTMLParser):
    """Splits a page into text blocks with what surrounds them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [_Element("", 0, 0, False, False, False, False)]
        self.open = self.elements[:]
        self.text: list[str] = []
        self.linked = 0
        self.links = 0

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE and not any(k in ("class", "id", "hidden", "role", "style") for k, _ in attrs):
            self.links += tag == "a"
            return
        if tag not in INLINE:
            self.flush()
            for i in range(len(self.open) - 1, 0, -1):
                if self.open[i].tag in CLOSES.get(tag, ()):
                    del self.open[i:]
                    break
                if self.open[i].tag not in INLINE:
                    break
        self.links += tag == "a"
        if tag not in VOID:
            self.elements.append(self._element(tag, dict(attrs)))
            self.open.append(self.elements[-1])

    def _element(self, tag, attrs) -> _Element:
        outer = self.open[-1]
        bad, header, comments = tag in BOILERPLATE_TAGS, tag == "header", outer.comments
        if tag not in ("html", "body"):
            for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''} {attrs.get('role') or ''}".lower().split():
                parts = set(NAME_PART.findall(name))
                if parts & BOILERPLATE_NAMES and not parts & CONTENT_NAMES:
                    header |= parts == {"header"}
                    bad |= parts != {"header"}
                comments |= bool(parts & COMMENT_NAMES and not parts & {"no", "with", "has"})
        style = (attrs.get("style") or "").replace(" ", "").lower()
        unseen = outer.unseen or tag in UNSEEN or "hidden" in attrs or "display:none" in style or "visibility:hidden" in style
        return _Element(tag, len(self.elements), outer.number, bad, header, unseen, comments)

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag not in INLINE:
            self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                if tag in INLINE and len(self.open) - 1 > i:
                    break
                del self.open[i:]
                break

    def handle_data(self, data):
        if not self.open[-1].unseen:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def flush(self):
        if self.text:
            text = " ".join("".join(self.text).split())
            if text:
                self.blocks.append(Block(text, self.linked, self.open[-1].number, self.open[-2:][0].number))
            self.text, self.linked = [], 0


def places(elements: list[_Element], blocks: list[Block]) -> list[float]:
    """Evidence of each element that what it holds is content.

    Boilerplate tags and names count against it, articles for it.  An element around most
    of the page's article text isn't boilerplate, whatever its name.  On a page
    without articles, the innermost element with a main heading and most of the text is one.
    """
    article, heading = [False] * len(elements), [False] * len(elements)
    for e in elements:
        article[e.number] = not e.comments and (article[e.outer] or e.tag in ARTICLE_TAGS)
        heading[e.number] = e.tag == "h1" and not e.comments
    marked = any(article)
    core = [0] * len(elements)  # characters of the text that counts, but for links
    for block in blocks:
        if not elements[block.element].comments and (article[block.element] or not marked):
            core[block.element] += max(0, len(block.text) - block.linked)
    for e in reversed(elements[1:]):
        core[e.outer] += core[e.number]
        heading[e.outer] |= heading[e.number]
    around = [2 * n > core[0] and (marked or h) for n, h in zip(core, heading)]
    inferred = -1 if marked else max((i for i, x in enumerate(around) if x), default=-1)
    found = [0.0] * len(elements)
    for e in elements:
        outer = found[e.outer]
        bad = e.bad or (e.header and outer <= 0)
        if e.comments or (bad and not (around[e.number] and outer == 0 and e.tag not in NEVER_AROUND)):
            found[e.number] = -6.0
        elif e.tag in ARTICLE_TAGS and outer == 0:
            found[e.number] = 5.0
        elif e.number == inferred and outer == 0:
            found[e.number] = 1.0
        else:
            found[e.number] = outer
    return found


def parse(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    found = places(parser.elements, parser.blocks)
    for block in parser.blocks:
        block.place = found[block.element]
    return parser.blocks


def evidence(block: Block) -> float:
    """The classifier: log odds that a block is content, from its place, links, length and punctuation."""
    n = len(block.text)
    wording = 0.6 * min(n, 200) / 100 + (0.5 if block.text[-1] in ".!?…\"”»" else -0.4) - 0.5
    return block.place + wording - 3.0 * min(1.0, block.linked / n)


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Label nodes True (content) or False at the least total cost.

    A node's gain is what calling it content saves; an edge costs its weight if its ends
    differ.  Flow is pushed from each node with a positive gain to the nearest
    one with a negative gain.  Once none can be reached, the nodes reached are
    cut off from the other terminal for good: they are the content side.
    """
    left = list(gains)
    spare: list[dict[int, float]] = [{} for _ in gains]
    for a, b, weight in edges:
        spare[a][b] = spare[a].get(b, 0.0) + weight
        spare[b][a] = spare[b].get(a, 0.0) + weight
    content = [False] * len(gains)
    for start in range(len(gains)):
        while left[start] > 1e-9 and not content[start]:
            came, todo, sink = {start: start}, deque([start]), None
            while todo and sink is None:
                node = todo.popleft()
                for other, room in spare[node].items():
                    if room > 1e-9 and other not in came and not content[other]:
                        came[other] = node
                        if left[other] < -1e-9:
                            sink = other
                            break
                        todo.append(other)
            if sink is None:
                for node in came:
                    content[node] = True
                break
            path, node = [], sink
            while node != start:
                path.append((came[node], node))
                node = came[node]
            flow = min(left[start], -left[sink], *(spare[a][b] for a, b in path))
            left[start] -= flow
            left[sink] += flow
            for a, b in path:
                spare[a][b] -= flow
                spare[b][a] += flow
    return content


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line."""
    blocks = parse(html or "")
    edges = []
    last_in: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, SMOOTH_NEXT))
        if block.home in last_in:
            edges.append((last_in[block.home], i, SMOOTH_SAME_PARENT))
        last_in[block.home] = i
    labels = minimum_cut([evidence(b) for b in blocks], edges)
    return "\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Each page with its main text in column ``text`` (replaced if there is one) instead of its HTML.

    White space inside a block becomes one space; NULL, empty and text-free pages
    give an empty text.  Other columns pass through as they are.
    """
    others = [f for f in pages.schema if f.name.lower() not in (html.lower(), text.lower())]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in others), f"`{text}` string"])

    def work(batch: pa.RecordBatch) -> dict:
        out = {f.name: batch[i] for i, f in enumerate(others)}
        return out | {text: [main_text(x) for x in batch[len(others)].to_pylist()]}

    return map_batches(pages.select(*(f"`{f.name}`" for f in others), html), schema, work)
