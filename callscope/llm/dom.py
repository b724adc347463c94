"""A forgiving HTML reader and the alignment of page trees.

Only what main-text extraction needs is kept: the tree of block elements, and
the text blocks with the element they stand in.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

# Elements nested deeper hang on the last one above; their text is kept.
MAX_DEPTH = 100

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe|"
    r"annotation-xml|annotation)"
    r"\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)"
    r"(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE)
_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Class names that say what an element has, not what it is.
_STATE = re.compile(r"(?<!\S)(?:(?:has|with|without|no)[-_]\S+"
                    r"|\S+[-_](?:open|closed|enabled|disabled|on|off))(?!\S)",
                    re.I)
# The ids of these are made of their own words, as aims of links.
_TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figure"
                 .split())
_BLOCKS = set(
    "address article aside blockquote body button center dd details dialog div "
    "dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
    "hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split())
_VOID = set("area base br col embed hr img input link meta source track wbr"
            .split())
# An element that starts ends an open one of these kinds.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
         "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
         "option": {"option"}}
_SCOPE = set("table ul ol dl article section div body".split())


@dataclass(eq=False, slots=True)
class Element:
    tag: str
    names: frozenset[str]
    parent: Element | None
    depth: int
    children: list[Element] = field(default_factory=list)

    @property
    def label(self) -> str:
        return ".".join([self.tag, *sorted(self.names)])


@dataclass(slots=True)
class Block:
    """A run of text in one element; ``linked`` characters are in links."""

    element: Element
    text: str
    linked: int


def _names(tag: str, attributes: str) -> frozenset[str]:
    """Words in the class, id and role that tell what an element is; numbers,
    which tell pages apart, are left out."""
    if "=" not in attributes:
        return frozenset()
    found = _STATE.sub(" ", " ".join(
        b or c or d for name, b, c, d in _ATTRIBUTE.findall(attributes)
        if name.lower() != "id" or tag not in _TEXT_TAGS))
    return frozenset(re.findall(r"[a-z]+", re.sub(
        r"([a-z])([A-Z])", r"\1 \2", found).lower()))


def parse(page: str) -> tuple[Element, list[Block]]:
    """The root element and the text blocks of a page in order."""
    root = Element("html", frozenset(), None, 0)
    open_: list[Element] = [root]
    links = 0
    parts: list[str] = []
    linked = 0
    blocks: list[Block] = []

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                blocks.append(Block(open_[-1], text, linked))
            parts.clear()
        linked = 0

    def add_text(text: str) -> None:
        nonlocal linked
        text = html.unescape(text) if "&" in text else text
        parts.append(text)
        if links:
            linked += len(text)

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            add_text(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or token["tag2"] or "").lower()
        if not tag:
            continue
        ends = token["end"] or token["end2"]
        if tag == "a":
            links = max(0, links - 1) if ends else links + 1
            continue
        if tag not in _BLOCKS:
            if tag == "br":
                parts.append(" ")
            continue
        close_block()
        links = 0
        if ends:
            if tag != "html" and any(e.tag == tag for e in open_[1:]):
                while open_.pop().tag != tag:
                    pass
            continue
        if tag == "html":
            continue
        implied = _ENDS.get(tag, ())
        for k in range(len(open_) - 1, 0, -1):
            if open_[k].tag in implied or open_[k].tag == "p":
                del open_[k:]
                break
            if open_[k].tag in _SCOPE:
                break
        if tag in _VOID:
            continue
        above = open_[-1]
        element = Element(tag, _names(tag, token["attributes"] or ""), above,
                          above.depth + 1)
        if element.depth <= MAX_DEPTH:
            above.children.append(element)
            open_.append(element)
    if at < len(page):
        add_text(page[at:])
    close_block()
    return root, blocks


class Shape:
    """A tree of element labels in which neighbours with equal labels are one
    node, so that lists and paragraphs of any length look the same.

    ``members`` are the page's elements at the node; ``number`` counts the
    nodes in page order.
    """

    def __init__(self, label: str, members: list[Element]):
        self.label = label
        self.members = members
        self.children: list[Shape] = []
        self.number = 0

    @classmethod
    def of(cls, root: Element) -> Shape:
        top = cls(root.label, [root])
        waiting = [top]
        while waiting:
            node = waiting.pop()
            for element in node.members:
                for child in element.children:
                    if node.children and (node.children[-1].label
                                          == child.label):
                        node.children[-1].members.append(child)
                    else:
                        node.children.append(cls(child.label, [child]))
            node.children = _merge_repeats(node.children)
            waiting += node.children
        return top.numbered()

    def numbered(self) -> Shape:
        waiting, n = [self], 0
        while waiting:
            node = waiting.pop()
            node.number = n
            n += 1
            waiting += reversed(node.children)
        return self

    def as_list(self) -> list:
        return [self.label, [c.as_list() for c in self.children]]

    @classmethod
    def from_list(cls, data: list) -> Shape:
        def build(item):
            node = cls(item[0], [])
            node.children = [build(c) for c in item[1]]
            return node
        return build(data).numbered()


def _merge_repeats(nodes: list[Shape]) -> list[Shape]:
    """Fold a label that comes again later (h2 p h2 p) into its first node."""
    first: dict[str, Shape] = {}
    for node in nodes:
        if node.label in first:
            first[node.label].members += node.members
        else:
            first[node.label] = node
    return list(first.values())


def match_trees(a: Shape, b: Shape) -> dict[int, int]:
    """Simple tree matching: the largest set of node pairs with equal labels
    that keeps order and parents, as {number in a: number in b}."""
    memo: dict[tuple[int, int], tuple[int, list]] = {}

    def match(x: Shape, y: Shape) -> tuple[int, list]:
        if x.label != y.label:
            return 0, []
        key = x.number, y.number
        if key not in memo:
            rows = len(x.children) + 1
            best = [[(0, None)] * (len(y.children) + 1) for _ in range(rows)]
            for i, p in enumerate(x.children, 1):
                for j, q in enumerate(y.children, 1):
                    size = match(p, q)[0]
                    best[i][j] = max(
                        (best[i - 1][j][0], (i - 1, j, False)),
                        (best[i][j - 1][0], (i, j - 1, False)),
                        (best[i - 1][j - 1][0] + size,
                         (i - 1, j - 1, size > 0)), key=lambda c: c[0])
            pairs, i, j = [], len(x.children), len(y.children)
            while i and j:
                up, left, taken = best[i][j][1]
                if taken:
                    pairs.append((x.children[i - 1], y.children[j - 1]))
                i, j = up, left
            memo[key] = 1 + best[-1][-1][0], pairs
        return memo[key]

    found: dict[int, int] = {}
    waiting = [(a, b)] if match(a, b)[0] else []
    while waiting:
        x, y = waiting.pop()
        found[x.number] = y.number
        waiting += match(x, y)[1]
    return found
