"""Extract the article of a web page, without menus, adverts, comments and the like.

The page is cut into blocks of text.  A linear classifier gives each block a
score from its place in the document (tags, class and id words of what encloses
it) and its text (length, links, sentence end).  The costs of calling it content
or boilerplate become capacities to the two terminals of a graph; neighbours in
the page and siblings in the document tree are tied by smoothness edges.  The
minimum cut is the labelling with the lowest total cost.
"""

from __future__ import annotations

import math
import re
from collections import deque
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.support import table, with_columns

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split())
# Elements that hold one block rather than several.
LEAF_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre td th caption figcaption blockquote summary legend".split())
# Elements whose text is never shown as part of the page's prose.
SILENT_TAGS = frozenset("head title script style noscript template svg math iframe object canvas audio video select "
                        "textarea button datalist".split())
# Elements that can stand in a head; others end it, as its end tag may be left out.
HEAD_TAGS = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A new element of the first kind ends an open one of the second kind.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
          "th": ("td", "th")}

# Evidence of the classifier, in log-odds of being content.
FIRM = -6.0
BOILERPLATE_TAGS = {"nav": FIRM, "footer": FIRM, "aside": FIRM, "menu": FIRM, "search": FIRM, "dialog": FIRM,
                    "header": -4.0, "form": -4.0, "fieldset": -4.0}
CONTENT_TAGS = {"article": 4.0, "main": 3.0}
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion nav navbar "
    "navigation navi menu menubar breadcrumb breadcrumbs sidebar side aside rail footer foot header masthead topbar toolbar "
    "cookie cookies consent gdpr notice notices alert warning popup modal overlay newsletter subscribe subscription signup "
    "login register search share sharing social follow related recommended recommendations trending popular more teaser "
    "widget pagination pager tags copyright legal disclaimer hidden contentinfo complementary form".split())
COMMENT_WORDS = frozenset("comment comments commentlist reply replies respond discussion disqus feedback reviews".split())
CONTENT_WORDS = frozenset("article articlebody content main post story entry body text prose".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
NEAR, SIBLING, APART = 1.0, 0.5, 0.3


def element_evidence(tag: str, attributes: dict[str, str | None]) -> float:
    """What an element's tag, class, id and role say about the text inside."""
    if tag in ("html", "body"):
        return 0.0
    named = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    words = {word.lower() for word in WORD.findall(named)}
    if words & COMMENT_WORDS:
        return FIRM
    if "hidden" in attributes or "display:none" in (attributes.get("style") or "").replace(" ", "").lower():
        return FIRM
    if tag in BOILERPLATE_TAGS:
        return BOILERPLATE_TAGS[tag]
    if tag in CONTENT_TAGS:
        return CONTENT_TAGS[tag]
    if words & CONTENT_WORDS and not words & BOILERPLATE_WORDS - {"more", "side", "header"}:
        return 2.0
    return -4.0 if words & BOILERPLATE_WORDS else 0.0


def inherited_evidence(outer: float, own: float) -> float:
    """Evidence inside an element: the stronger of two that agree; else its own, with what speaks against it."""
    if own * outer >= 0:
        return max(outer, own, key=abs)
    return own + (outer if outer <= FIRM else outer / 2)


class PageBlocks(HTMLParser):
    """Blocks of a page as (text, characters in links, tag, evidence, container)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, float, int]] = [("", 0.0, 0)]
        self.counts: dict[str, int] = {}
        self.blocks: list[tuple[str, int, str, float, int]] = []
        self.parts: list[str] = []
        self.linked = self.elements = 0

    def handle_starttag(self, tag, attrs):
        if tag == "body" or self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self._end("head", frozenset(["template"]))
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCK_TAGS:
            self.flush()
            for other in CLOSES.get(tag, ()):
                self._end(other, BLOCK_TAGS - LEAF_TAGS - {"tr"})
            self._end("p", frozenset(["table", "td", "th"]))
        if tag not in VOID_TAGS:
            self.elements += 1
            evidence = self.open[-1][1]
            own = element_evidence(tag, dict(attrs))
            if tag == "header" and own == BOILERPLATE_TAGS["header"] and self.counts.get("article"):
                own = 0.0
            self.open.append((tag, inherited_evidence(evidence, own), self.elements))
            self.counts[tag] = self.counts.get(tag, 0) + 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self.flush()
        self._end(tag, frozenset())

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if self.counts.get("svg") or self.counts.get("math"):  # Elsewhere the slash has no meaning.
            self._end(tag, frozenset())

    def handle_data(self, data):
        if self.open[-1][0] == "head" and data.strip():
            self._end("head", frozenset())
        if not any(self.counts.get(tag) for tag in SILENT_TAGS):
            self.parts.append(data)
            if self.counts.get("a"):
                self.linked += len(data.strip())

    def _end(self, tag: str, barriers: frozenset) -> None:
        """Close the innermost open element of a kind, and all inside it, unless a barrier lies between."""
        if not self.counts.get(tag):
            return
        at = len(self.open) - 1
        while self.open[at][0] != tag:
            if self.open[at][0] in barriers:
                return
            at -= 1
        for name, _, _ in self.open[at:]:
            self.counts[name] -= 1
        del self.open[at:]

    def flush(self) -> None:
        """End the current block; white space inside it becomes single spaces."""
        text = " ".join("".join(self.parts).split())
        if text:
            at = len(self.open) - 1
            while at and self.open[at][0] not in BLOCK_TAGS:
                at -= 1
            tag = self.open[at][0]
            self.blocks.append((text, self.linked, tag, self.open[-1][1], self.open[at - (tag in LEAF_TAGS)][2]))
        self.parts, self.linked = [], 0


def content_score(text: str, linked: int, tag: str, evidence: float) -> float:
    """Log-odds that a block is content."""
    words = text.count(" ") + 1
    score = evidence + min(3.0, math.log2(1 + words / 8)) - 1.0
    score += 0.5 if text.endswith((".", "!", "?", "”", '"', "。")) else -0.5
    score += 1.0 if tag in ("h1", "h2", "h3") else 0.0
    return score - 4.0 * min(1.0, linked / len(text))


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source in a minimum cut.

    A node's score is its capacity from the source if positive, else to the
    sink.  Flow is sent along shortest paths, a layer at a time, until none is
    left.
    """
    spare, ends, room, nearby = list(scores), [], [], [[] for _ in scores]
    for a, b, weight in edges:
        for start, end in ((a, b), (b, a)):
            nearby[start].append(len(ends))
            ends.append(end)
            room.append(weight)
    while True:
        level = {node: 0 for node, left in enumerate(spare) if left > 1e-9}
        queue, drained = deque(level), False
        while queue:
            node = queue.popleft()
            drained |= spare[node] < -1e-9
            for edge in nearby[node]:
                if room[edge] > 1e-9 and ends[edge] not in level:
                    level[ends[edge]] = level[node] + 1
                    queue.append(ends[edge])
        if not drained:
            return [node in level for node in range(len(scores))]
        following = [0] * len(scores)
        for source in [node for node, depth in level.items() if depth == 0]:
            path: list[int] = []
            node = source
            while spare[source] > 1e-9:
                if spare[node] < -1e-9:
                    amount = min([spare[source], -spare[node], *(room[edge] for edge in path)])
                    spare[source] -= amount
                    spare[node] += amount
                    for edge in path:
                        room[edge] -= amount
                        room[edge ^ 1] += amount
                    path, node = [], source
                elif following[node] < len(nearby[node]):
                    edge = nearby[node][following[node]]
                    if room[edge] > 1e-9 and level.get(ends[edge]) == level[node] + 1:
                        path.append(edge)
                        node = ends[edge]
                    else:
                        following[node] += 1
                elif path:
                    node = ends[path.pop() ^ 1]
                    following[node] += 1
                else:
                    break


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line; empty for a null or empty page."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.flush()
    edges, latest = [], {}
    for at, (_, _, _, _, container) in enumerate(page.blocks):
        if at:
            edges.append((at - 1, at, NEAR if page.blocks[at - 1][4] == container else APART))
        if latest.get(container, at - 1) != at - 1:
            edges.append((latest[container], at, SIBLING))
        latest[container] = at
    content = minimum_cut([content_score(*block[:4]) for block in page.blocks], edges)
    return "\n".join(block[0] for block, kept in zip(page.blocks, content, strict=True) if kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of the page in ``html``, to any table of pages; a column of that name is replaced."""
    return with_columns(pages, ["html"], "text string", lambda: lambda pages: [[main_text(html) for html in pages]])


def main_text_job(spark: SparkSession, base: str) -> DataFrame:
    """Main text and its length per crawled page."""
    return extract_main_text(table(spark, base, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
