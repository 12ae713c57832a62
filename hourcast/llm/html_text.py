"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A small classifier gives each block a cost
for either label, content or boilerplate, from its tags, class names, length
and links.  Blocks that follow each other or share a parent pay if their labels
differ.  The cheapest labelling is a minimum cut, found by maximum flow.
"""

from __future__ import annotations

import re
from collections import deque
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Elements without an end tag.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page's text.
HIDDEN_TAGS = frozenset("script style title noscript template textarea select button svg iframe object canvas".split())
#: Elements that end an open element of the same kind when they begin.
SIBLING_TAGS = frozenset("li dt dd tr td th option".split())

#: Costs in favour of content (positive) or boilerplate (negative) of a block inside such an element.
TAG_COSTS = {
    "nav": -8.0, "footer": -8.0, "aside": -8.0, "menu": -8.0, "dialog": -8.0, "form": -6.0, "header": -5.0,
    "article": 4.0, "main": 3.0,
}
#: Names on these speak of what a page has, as in ``has-sidebar``.
WHOLE_TAGS = frozenset("html body article main".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "breadcrumb breadcrumbs sidebar footer cookie cookies consent gdpr notice notices alert popup modal overlay comment "
    "comments reply replies disqus respond share sharing social related recommended newsletter subscribe subscription "
    "signup login search pagination pager widget copyright masthead toolbar".split()
)
#: Words that name a part of a layout and say nothing of what it holds, as in ``share-buttons``.
LAYOUT_NAMES = frozenset(
    "area bar block body box button buttons card column container content div entry feed form group header icons inner item "
    "items left link links list main module outer panel post posts right row section slot unit wrap wrapper zone".split()
)
CONTENT_NAMES = frozenset("article content post entry story main body text".split())
NAMED_BOILERPLATE, NAMED_CONTENT = -8.0, 2.0
#: What it costs to part two neighbours, and two blocks of one parent.
NEIGHBOURS, SIBLINGS = 0.5, 1.0

_NAME = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


def _names_boilerplate(value: str) -> bool:
    """Whether one of the names in an attribute is that of boilerplate.

    The last word of a name counts, behind any words for a part of the layout:
    ``site-footer`` and ``social-links`` do, ``social-history`` doesn't.
    """
    for name in value.lower().split():
        words = _NAME.findall(name)
        while len(words) > 1 and words[-1] in LAYOUT_NAMES:
            words.pop()
        if words and words[-1] in BOILERPLATE_NAMES:
            return True
    return False


def _element_cost(tag: str, attrs: list[tuple[str, str | None]], inside: float, wraps_page: bool = False) -> float:
    """Cost of blocks in an element whose parent's blocks cost ``inside``: boilerplate stays so, whatever lies in it.

    If the element ``wraps_page``, it isn't boilerplate for being a form or for its names.
    """
    cost = 0.0 if wraps_page and tag == "form" else TAG_COSTS.get(tag, 0.0)
    if tag == "header" and inside > 0:
        cost = 0.0  # the heading of an article
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            if tag not in WHOLE_TAGS and not wraps_page and _names_boilerplate(value):
                cost = min(cost, NAMED_BOILERPLATE)
            elif CONTENT_NAMES.intersection(_NAME.findall(value.lower())):
                cost = max(cost, NAMED_CONTENT) if cost >= 0 else cost
        elif name == "hidden" or (name == "aria-hidden" and value == "true"):
            cost = NAMED_BOILERPLATE
    if inside < 0 or cost < 0:
        return min(inside, cost)
    return max(inside, cost)


def _has_boilerplate_name(attrs: list[tuple[str, str | None]]) -> bool:
    return any(value and name in ("class", "id", "role") and _names_boilerplate(value) for name, value in attrs)


class PageBlocks(HTMLParser):
    """Blocks of a page in order: ``texts``, ``costs`` and ``parents`` (a number for the element around each)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.costs: list[float] = []
        self.parents: list[int] = []
        self._open: list[tuple[str, int]] = [("", 0)]  # tag and number
        self._elements: list[tuple[str, list[tuple[str, str | None]], int]] = [("", [], 0)]  # tag, attributes, parent's number
        self._inside: list[int] = []  # the element of each block
        self._hidden = self._links = 0
        self._parts: list[str] = []
        self._linked = 0
        self.feed(html)
        self.close()
        self._end_block()
        inside = self._element_costs()
        self.costs = [cost + inside[at] for cost, at in zip(self.costs, self._inside)]

    def _element_costs(self) -> list[float]:
        """Cost of the blocks in each element.

        If no article or main element with text is content, some wrapper is
        taken for boilerplate wrongly: first those that hold most of the page's
        text no longer count, then none around an article or main element that
        is a form or has a name.
        """
        held = [0] * len(self._elements)
        for text, at in zip(self.texts, self._inside):
            held[at] += len(text)
        for at in range(len(held) - 1, 0, -1):
            held[self._elements[at][2]] += held[at]
        costs: list[float] = []
        for step in range(3):
            costs, firm, found = [0.0], [False], False  # firm: in an element whose tag or attributes leave no doubt
            for at in range(1, len(held)):
                tag, attrs, parent = self._elements[at]
                cost, sure = costs[parent], firm[parent]
                if attrs or tag in TAG_COSTS:
                    if step == 2 and tag in ("article", "main") and not sure and not _has_boilerplate_name(attrs):
                        cost = 0.0
                    cost = _element_cost(tag, attrs, cost, step > 0 and 2 * held[at] > held[0])
                    sure = sure or (tag != "form" and TAG_COSTS.get(tag, 0.0) < 0) or any(name in ("hidden", "aria-hidden") for name, _ in attrs)
                costs.append(cost)
                firm.append(sure)
                found |= tag in ("article", "main") and cost > 0 and held[at] > 0
            if found:
                break
        return costs

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Pass over sections like ``<![if ...]>``, known or not."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag in SIBLING_TAGS and self._open[-1][0] == tag:
                self._close(len(self._open) - 1)
            for at in range(len(self._open) - 1, 0, -1):  # a block ends an open paragraph
                if self._open[at][0] in BLOCK_TAGS:
                    if self._open[at][0] == "p":
                        self._close(at)
                    break
        elif tag == "br":
            self._parts.append(" ")
        if tag in VOID_TAGS:
            return
        self._hidden += tag in HIDDEN_TAGS
        self._links += tag == "a"
        self._elements.append((tag, attrs, self._open[-1][1]))
        self._open.append((tag, len(self._elements) - 1))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and tag not in BLOCK_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                if any(t in BLOCK_TAGS for t, _ in self._open[at:]):
                    self._end_block()
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._parts.append(data)
            if self._links:
                self._linked += len(data)

    def _close(self, at: int) -> None:
        for tag, _ in self._open[at:]:
            self._hidden -= tag in HIDDEN_TAGS
            self._links -= tag == "a"
        del self._open[at:]

    def _end_block(self) -> None:
        text = _SPACE.sub(" ", "".join(self._parts)).strip()
        if text:
            tag, inside = next(x for x in reversed(self._open) if x[0] in BLOCK_TAGS or not x[0])
            level = next((k for k in range(len(self._open) - 1, 0, -1) if self._open[k][0] in BLOCK_TAGS), 1)
            # Long texts with few links are content, short ones and lists of links are not.
            cost = min(len(text), 300) / 100 - 1 - 3 * min(1.0, self._linked / len(text)) + (tag in ("p", "h1", "h2", "h3"))
            self.texts.append(text)
            self.costs.append(cost)
            self._inside.append(inside)
            self.parents.append(self._open[level - 1][1])
        self._parts.clear()
        self._linked = 0


def cheapest_labels(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """True for each block labelled content, at the least total cost.

    A block with a positive cost pays it if it is labelled boilerplate, one
    with a negative cost if it is labelled content, and an edge pays if its
    blocks' labels differ.  Blocks whose own cost outweighs all their edges are
    settled first, which leaves little for the flow (Dinic, 1970).
    """
    costs = list(costs)
    near: list[dict[int, float]] = [{} for _ in costs]
    for a, b, capacity in edges:
        near[a][b] = near[a].get(b, 0.0) + capacity
        near[b][a] = near[b].get(a, 0.0) + capacity
    label: list[bool | None] = [None] * len(costs)
    queue = deque(range(len(costs)))
    while queue:
        i = queue.popleft()
        if label[i] is None and abs(costs[i]) >= sum(near[i].values()):
            label[i] = costs[i] > 0
            for j, capacity in near[i].items():
                costs[j] += capacity if label[i] else -capacity
                del near[j][i]
                queue.append(j)
    left = [i for i, own in enumerate(label) if own is None]
    if left:
        source, sink = len(costs), len(costs) + 1
        room = {i: near[i] for i in left} | {source: {}, sink: {}}
        for i in left:
            room[source][i], room[i][source] = max(costs[i], 0.0), 0.0
            room[i][sink], room[sink][i] = max(-costs[i], 0.0), 0.0
        reached = _source_side(room, source, sink)
        for i in left:
            label[i] = i in reached
    return [bool(own) for own in label]


def _source_side(room: dict[int, dict[int, float]], source: int, sink: int) -> dict[int, int]:
    """Send the maximum flow and return the nodes that the source still reaches."""
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return level
        ahead = {i: [j for j in room[i] if level.get(j) == level[i] + 1] for i in level}
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                sent = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= sent
                    room[b][a] += sent
                # Go on from where the path is full.
                full = next(n for n, (a, b) in enumerate(zip(path, path[1:])) if room[a][b] <= 1e-9)
                del path[full + 1 :]
                continue
            while ahead[i] and room[i][ahead[i][-1]] <= 1e-9:
                ahead[i].pop()
            if ahead[i]:
                path.append(ahead[i][-1])
            else:
                path.pop()
                if path:
                    ahead[path[-1]].pop()


def main_text(html: str) -> str:
    """The content blocks of a page in page order, one on each line."""
    page = PageBlocks(html)
    edges, last_of = [], {}
    for i, parent in enumerate(page.parents):
        if i:
            edges.append((i - 1, i, NEIGHBOURS))
        if parent in last_of:
            edges.append((last_of[parent], i, SIBLINGS))
        last_of[parent] = i
    content = cheapest_labels(page.costs, edges)
    return "\n".join(text for text, own in zip(page.texts, content) if own)


def extract(html: Column) -> Column:
    """Main text of each page; empty if there is none or ``html`` is null."""

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())

    return texts(html)
