"""The main text of web pages, by a wrapper learned for each host.

Pages of a host share a template.  The trees of a host's pages are aligned
with its most common tree; a text that stands at the same node on most pages
is template, and nodes whose text varies hold content.  Menus, adverts and the
like vary too; these are told by their elements and names.
"""

from __future__ import annotations

import json

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm.dom import Block, Element, Shape, match_trees, parse
from callscope.llm.rows import map_texts
from callscope.sources.sinks import stage
from callscope.sources.tables import read_table, table_path

# A text is template when it stands at a node on more than this share of a
# host's different pages, and on at least so many.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 5
# Bytes of wrappers sent to all tasks; more are joined by host.
BROADCAST_BYTES = 32 << 20

#: Elements that never hold main text.
OTHER_TAGS = set("head nav footer aside form fieldset button select option "
                 "dialog menu label legend".split())
#: Words in the class, id or role of elements that never hold main text.
OTHER_NAMES = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr login menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted related replies "
    "respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split())
_MAIN_TAGS = {"article", "main"}


def host_of(url):
    """The host in a URL column; an empty string where there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")),
                                    r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))


def _places(element: Element, known: dict) -> tuple[bool, bool]:
    """Whether an element lies in something other than text, and whether it
    lies in an article."""
    chain = []
    while element is not None and element not in known:
        chain.append(element)
        element = element.parent
    other, main = known[element] if element is not None else (False, False)
    for e in reversed(chain):
        main = main or e.tag in _MAIN_TAGS
        other = (other or e.tag in OTHER_TAGS
                 or (bool(e.names & OTHER_NAMES)
                     and e.tag not in ("html", "body", "main"))
                 or (not main and (e.tag == "header" or "header" in e.names)))
        known[e] = other, main
    return other, main


def text_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks that may be main text: those of the articles, or without
    any article all that aren't mostly links."""
    known: dict[Element, tuple[bool, bool]] = {}
    places = [_places(b.element, known) for b in blocks]
    inside = [b for b, (other, main) in zip(blocks, places)
              if main and not other]
    return inside or [b for b, (other, _) in zip(blocks, places)
                      if not other and 2 * b.linked <= len(b.text)]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) \
        - (1 << 63)


def _nodes(root: Element, shape: str | None) -> dict[Element, int]:
    """Number of the wrapper's node at which each element stands."""
    own = Shape.of(root)
    found = match_trees(own, _shape(shape)) if shape else {}
    out, waiting = {}, [own]
    while waiting:
        node = waiting.pop()
        if node.number in found:
            out.update(dict.fromkeys(node.members, found[node.number]))
        waiting += node.children
    return out


_SHAPES: dict[str, Shape] = {}


def _shape(data: str) -> Shape:
    if data not in _SHAPES:
        if len(_SHAPES) > 10_000:
            _SHAPES.clear()
        _SHAPES[data] = Shape.from_list(json.loads(data))
    return _SHAPES[data]


def _join_hosts(pages: DataFrame, hosts: DataFrame, size: str) -> DataFrame:
    """Join a table by host; it is broadcast when its ``size`` allows."""
    total = hosts.agg(F.sum(F.expr(size)), F.count(F.lit(1))).first()
    if (total[0] or 0) + 100 * total[1] <= BROADCAST_BYTES:
        hosts = F.broadcast(hosts)
    return pages.join(hosts, "_host", "left")


def learn_wrappers(pages: DataFrame) -> DataFrame:
    """(_host, shape, template) from pages (_host, html): the tree that most
    pages of a host have, and node number and text hash of its template texts.

    Pages with the same longest text count once, so a host full of copies of
    one article doesn't make that article template.
    """

    def shapes(hosts, texts):
        return hosts, [json.dumps(Shape.of(parse(t or "")[0]).as_list())
                       for t in texts]

    common = map_texts(pages, "_host string, shape string", shapes).groupBy(
        "_host", "shape").count().groupBy("_host").agg(F.max_by(
            "shape", F.struct("count", "shape")).alias("shape"))
    common = stage(common, "page-shapes")

    def texts_at_nodes(hosts, shapes, texts):
        rows = set()
        for host, shape, text in zip(hosts, shapes, texts):
            root, blocks = parse(text or "")
            kept = text_blocks(blocks)
            if kept:
                nodes = _nodes(root, shape)
                page = _hash(max((b.text for b in kept), key=len))
                rows.add((host, -1, 0, page))
                rows |= {(host, nodes[b.element], _hash(b.text), page)
                         for b in kept if b.element in nodes}
        return tuple(zip(*rows)) if rows else ([], [], [], [])

    seen = map_texts(
        _join_hosts(pages, common, "length(shape)").select("_host", "shape",
                                                           "html"),
        "_host string, node int, text long, page long", texts_at_nodes)
    counts = seen.distinct().groupBy("_host", "node", "text").agg(
        F.count(F.lit(1)).alias("pages"))
    counts = stage(counts.where(F.col("pages") >= TEMPLATE_PAGES), "template")
    totals = counts.where("node = -1").select("_host",
                                              F.col("pages").alias("total"))
    template = counts.where("node >= 0").join(totals, "_host").where(
        F.col("pages") > TEMPLATE_SHARE * F.col("total")).groupBy("_host").agg(
        F.collect_list(F.struct("node", "text")).alias("template"))
    return stage(common.join(template, "_host", "left"), "wrappers")


def extract(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and others) as struct ``row`` without html, and
    the main ``text``: its blocks in page order, joined by line feeds.

    NULL, empty and broken pages give what text they hold, or an empty
    string.  Pages without a host in their URL share one wrapper.
    """
    rows = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != "html"])
        .alias("row"), host_of(F.col("url")).alias("_host"), "html")
    wrappers = learn_wrappers(rows.select("_host", "html"))
    joined = _join_hosts(rows, wrappers, "length(shape) + 12 * "
                         "coalesce(size(template), 0)")
    kind = joined.schema["row"].dataType.simpleString()

    def work(row, shapes, templates, texts):
        out = []
        for shape, template, text in zip(shapes, templates, texts):
            root, blocks = parse(text or "")
            kept = text_blocks(blocks)
            if template and kept:
                fixed = {(t["node"], t["text"]) for t in template}
                nodes = _nodes(root, shape)
                kept = [b for b in kept if (nodes.get(b.element),
                                            _hash(b.text)) not in fixed]
            out.append("\n".join(b.text for b in kept))
        return row, out

    return map_texts(joined.select("row", "shape", "template", "html"),
                     f"row {kind}, text string", work)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read_table(spark, table_path(folder, "pages"))
    found = extract(pages.select("page_id", "url", "html"))
    return found.select("row.page_id", "row.url", "text",
                        F.length("text").cast("long").alias("n_chars"))
