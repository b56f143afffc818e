"""Main text of web pages by composite text density.

Every block element gets its characters per tag, lowered by the share of link
text.  An element's density sum adds up its children's densities; the subtree with the
largest sum is the core of the main text.  The least dense element on the path from
there to the body sets a threshold: what lies beside the path and is at least as
dense belongs to the main text as well, and so do headlines.  Where the core lies in an
``article`` or ``main`` element, all of that element is main text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm.arrays import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript iframe template xmp noembed noframes".split())
#: Elements that never hold main text.
BOILERPLATE = frozenset("head nav footer aside form button select option label fieldset dialog menu "
                        "svg canvas object audio video map".split()) | RAW
#: Elements that start a block of their own.
BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section "
                   "summary table tbody td tfoot th thead tr ul head".split())
HEADLINES = frozenset("h1 h2 h3 h4 h5 h6 hgroup header".split())
#: Blocks that hold text rather than other blocks.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre td th tr tbody thead tfoot ul ol dl blockquote table".split())
#: Words in class, id or role that mark menus, notices, adverts, forms and reader comments.
MARKED = frozenset("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
                   "complementary consent contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav "
                   "navbar navigation newsletter notice popup promo promoted recommended related replies respond search "
                   "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that make a class name describe what an element has or lacks, not what it is.
LAYOUT = frozenset("has with no without".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_MAY_HIDE = re.compile("hidden|none", re.I)
_UNSEEN = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b")


class _Node:
    __slots__ = ("tag", "parent", "skip", "parts", "chars", "links", "tags", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: _Node | None, skip: bool) -> None:
        self.tag, self.parent, self.skip = tag, parent, skip
        self.parts: list[_Node | str] = []
        self.chars = self.links = self.link_tags = 0
        self.tags = 1
        self.density = self.total = 0.0


def _hidden(attributes: str) -> bool:
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and _UNSEEN.search(value):
            return True
    return False


def _marked(name: str, tag: str) -> bool:
    """Whether a class name marks boilerplate; on a paragraph each of its words must."""
    words = [x for x in re.split(r"[^a-z0-9]+", name.lower()) if x]
    if not words or words[0] in LAYOUT:
        return False
    return (all if tag in PARAGRAPHS else any)(x in MARKED for x in words)


def _unwanted(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in BOILERPLATE or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if _MAY_HIDE.search(attributes) and _hidden(attributes):
        return True
    return any(_marked(name, tag) for x in _NAMES.findall(attributes) for name in "".join(x).split())


def _parse(html: str) -> tuple[_Node, list[_Node]]:
    """Block elements in page order; inline elements only count as tags of their block."""
    root = node = _Node("html", None, False)
    nodes, inline, at, end = [root], [], 0, len(html)
    # How many elements of each name are open, so that end tags without one cost no search.
    blocks_open, inline_open = Counter(), Counter()

    def leave() -> None:
        nonlocal node
        blocks_open[node.tag] -= 1
        node = node.parent or root

    def close_inline(start: int = 0) -> None:
        inline_open.subtract(inline[start:])
        del inline[start:]

    def text(upto: int) -> None:
        if upto > at and not node.skip:
            raw = html[at:upto]
            piece = unescape(raw) if "&" in raw else raw
            node.parts.append(piece)
            size = len(piece) - piece.count(" ") if piece.strip() else 0
            node.chars += size
            if inline_open["a"]:
                node.links += size

    while match := _TAG.search(html, at):
        text(match.start())
        at = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if tag not in BLOCKS:
                if inline_open[tag]:
                    start = len(inline) - 1
                    while inline[start] != tag:
                        start -= 1
                    close_inline(start)
                    if node.skip and node.tag == tag:
                        leave()
                elif node.tag == tag and node.parent:
                    leave()
            elif blocks_open[tag]:
                while node.tag != tag:
                    leave()
                leave()
                close_inline()
            continue
        if tag in RAW:
            close = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = close.end() if close else end
            continue
        if tag == "br":
            node.parts.append(" ")
        if tag in VOID and tag != "hr" or attributes.endswith("/") and tag not in BLOCKS:
            continue
        skip = node.skip or _unwanted(tag, attributes, bool(blocks_open["article"] or blocks_open["main"]))
        if tag in BLOCKS or skip and not node.skip:
            if tag in BLOCKS:
                close_inline()
                while node.tag == "p" or node.tag == tag == "li" or node.tag in ("dt", "dd") and tag in ("dt", "dd"):
                    leave()
                if tag in ("html", "body"):
                    continue
            child = _Node(tag, node, skip)
            if skip and tag not in BLOCKS:
                inline.append(tag)
                inline_open[tag] += 1
            node.parts.append(child)
            nodes.append(child)
            if tag != "hr":
                node = child
                blocks_open[tag] += 1
        else:
            inline.append(tag)
            inline_open[tag] += 1
            node.tags += 1
            node.link_tags += tag == "a"
    text(end)
    return root, nodes


def _densest(root: _Node, nodes: list[_Node]) -> _Node:
    for node in reversed(nodes):  # children stand behind their parents
        if node.parent and not node.skip:
            for name in ("chars", "links", "tags", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    page_links = root.links / max(1, root.chars)
    for node in reversed(nodes):
        if node.skip or not node.chars:
            continue
        plain = max(1, node.chars - node.links)
        base = math.log(node.chars / plain * node.links + page_links * node.chars + math.e)
        value = node.chars / max(1, node.links) * node.tags / max(1, node.link_tags)
        node.density = node.chars / node.tags * max(0.0, math.log(value) / max(1.0, math.log(base) + 1))
        if node.parent:
            node.parent.total += node.density
    best = max((x for x in nodes if not x.skip and x.tag not in PARAGRAPHS), key=lambda x: x.total, default=root)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(x.density for x in path)
    article = next((i for i, x in reversed(list(enumerate(path))) if x.tag in ("article", "main")), None)
    _keep_beside(path[article or 0:], least, article is not None)
    return root


def _keep_beside(path: list[_Node], least: float, in_article: bool) -> None:
    """Leave out what lies beside the path to the body, but for text as dense as ``least`` and headlines.

    Beside an ``article`` or ``main`` element, only others of them count."""
    for inner, around in zip(path, path[1:], strict=False):
        blocks = [x for x in around.parts if isinstance(x, _Node) and not x.skip]
        loose = around.chars - sum(x.chars for x in blocks)
        plain = not in_article and 2 * (around.links - sum(x.links for x in blocks)) <= loose

        def belongs(part: _Node | str, inner: _Node = inner, plain: bool = plain) -> bool:
            if isinstance(part, str):
                return plain
            if part is inner or part.skip:
                return True
            wanted = part.tag in ("article", "main") if in_article else part.density >= least or part.tag in HEADLINES
            return wanted and 2 * part.links <= part.chars

        around.parts = [x for x in around.parts if belongs(x)]


def main_text(html: str | None) -> str:
    """Blocks of the page's main text, joined by line breaks; empty if there is none."""
    if not html:
        return ""
    root, nodes = _parse(html)
    blocks, block = [], []

    def close() -> None:
        if line := " ".join("".join(block).split()):
            blocks.append(line)
        block.clear()

    stack: list[Iterator] = [iter(_densest(root, nodes).parts)]
    while stack:
        for part in stack[-1]:
            if isinstance(part, str):
                block.append(part)
            elif not part.skip:
                close()
                stack.append(iter(part.parts))
                break
            elif part.tag in BLOCKS:
                close()
        else:
            stack.pop()
            close()
    return "\n".join(blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())
        yield pa.record_batch([*batch.columns[:2], texts], ["page_id", "url", "text"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored, and
    every row is kept.  Null, empty or text-free pages give an empty ``text``.  White
    space inside a block becomes one space; blocks are joined by a line break.
    """
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        _extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every crawled page."""
    return extract_pages(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
