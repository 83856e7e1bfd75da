"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, lowered by the
share of them that are link text. The element whose children have the largest
sum of densities is the core of the text. When it lies in an ``article`` or
``main`` element, all of that element is text, short blocks too, but for blocks
that are mostly links. Outside such an element, neighbours on the way up to the
body are kept when they are as dense as the sparsest element on that way, which
takes in articles that are split over several sections.

Menus, forms, scripts, adverts and similar parts are told by tag, role, class
or id and are never text. A name that fits such a part does not count on an
element around most of the page's text, as in ``<div class="has-sidebar">``.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
#: One attribute after the other: its name and its value, if any.
_ATTRIBUTE = re.compile(r"""([^\s"'/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']\S*))?""")
_NAME_PART = re.compile(r"[a-z]+")
_SPACES = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is raw characters up to their end tag.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes".split())
#: Elements that never hold article text.
SKIPPED = RAW | frozenset("head nav footer aside button select svg canvas object audio video map dialog menu".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split())
#: Elements that the page names as holding its text.
ARTICLES = frozenset(("article", "main"))
#: Elements that only group blocks: when mostly links, their blocks are judged one by one.
GROUPS = ARTICLES | {"section", "div", "header"}
#: Parts of a class, id or role that name something beside the article.
ASIDES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar comment comments "
    "disqus replies respond nav navbar navigation menu breadcrumb breadcrumbs footer masthead cookie cookies consent "
    "gdpr notice notices alert popup modal overlay newsletter subscribe subscription share sharing social related "
    "recommended recommendations pagination pager login signup search widget toolbar copyright disclaimer "
    "contentinfo complementary".split())
#: Elements that a start tag of the key closes when they are still open.
_BLOCKS_CLOSE_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr main menu nav ol p pre section table ul".split())
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",), "tbody": ("thead", "tbody", "tr", "td", "th")}
_SCOPES = frozenset("table ul ol dl select body".split())


class Node:
    """An element: its children and texts in page order, and its counts."""

    __slots__ = ("tag", "parent", "parts", "aside", "named", "plain", "titled", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False, named: frozenset[str] = frozenset()):
        self.tag, self.parent, self.aside, self.named = tag, parent, aside, named
        self.plain, self.titled = 0, tag == "h1"
        self.parts: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0

    def children(self) -> Iterator[Node]:
        return (p for p in self.parts if isinstance(p, Node) and not p.aside)


def _is_aside(tag: str, attributes: str, inside_article: bool) -> tuple[bool, frozenset[str]]:
    """Whether an element is surely no text, and the names that suggest it."""
    if tag in SKIPPED or tag == "header" and not inside_article:
        return True, frozenset()
    names = frozenset(("form",)) if tag == "form" else frozenset()
    if tag in ("html", "body", "article", "main") or not attributes:
        return False, names
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or name == "aria-hidden" and value.strip("\"'").lower() == "true":
            return True, frozenset()
        if name in ("class", "id", "role"):
            names |= ASIDES.intersection(_NAME_PART.findall(value.lower()))
    return False, names


def settle_asides(nodes: list[Node]) -> None:
    """Leave out the elements whose names suggest it, but for those around most of
    the page's plain text: more than half of it with the title, or nearly all.
    Comments or a notice alone can be longer than a short article."""
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.plain += len(part.strip())
            elif not part.aside:
                node.plain += part.plain
                node.titled |= part.titled
        if node.tag == "a":
            node.plain = 0
    for node in nodes:
        if node.named:
            share = node.plain / max(1, nodes[0].plain)
            node.aside = share <= (0.5 if node.titled else 0.9)


def parse(page: str) -> tuple[Node, list[Node]]:
    """The element tree of a page, and its elements in page order."""
    root = here = Node("body", None)
    nodes, at, is_open = [root], 0, Counter()

    def close(until: Node) -> None:
        nonlocal here
        while here is not until:
            is_open[here.tag] -= 1
            here = here.parent
        is_open[here.tag] -= 1
        here = here.parent

    def open_ancestor(tags: tuple[str, ...], stop: frozenset[str]) -> Node | None:
        if not any(is_open[tag] for tag in tags):
            return None
        node, found = here, None
        while node.parent is not None and node.tag not in stop:
            if node.tag in tags:
                found = node
            node = node.parent
        return found

    while at < len(page):
        token = _TOKEN.search(page, at)
        text = page[at:token.start() if token else len(page)]
        if text:
            here.parts.append(html.unescape(text))
        if not token:
            break
        at = token.end()
        if token[0].startswith("<![CDATA["):
            here.parts.append(token[0][9:].removesuffix("]]>"))
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if is_open[tag] > 0:
                node = here
                while node.tag != tag:
                    node = node.parent
                close(node)
            elif tag == "p":
                here.parts.append(Node("br", here))
            continue
        if tag in ("html", "body"):
            continue
        if tag in _BLOCKS_CLOSE_P and (node := open_ancestor(("p",), _SCOPES | {"button", "td", "th"})):
            close(node)
        if tag in _CLOSES and (node := open_ancestor(_CLOSES[tag], _SCOPES - {"body"})):
            close(node)
        node = Node(tag, here, *_is_aside(tag, token[3], is_open["article"] + is_open["main"] > 0))
        here.parts.append(node)
        nodes.append(node)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID:
            here = node
            is_open[tag] += 1
    settle_asides(nodes)
    return root, nodes


def measure(nodes: list[Node]) -> None:
    """Count characters, tags and links of every element, then its density and
    the sum of its children's densities."""
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(_SPACES.sub(" ", part).strip())
            elif not part.aside:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    body = nodes[0]
    link_share = body.link_chars / max(1, body.chars)
    for node in nodes:
        plain = max(1, node.chars - node.link_chars)
        base = math.log(node.chars * node.link_chars / plain + link_share * node.chars + math.e)
        links = max(1, node.link_chars) * max(1, node.link_tags)
        weight = math.log(max(1.0, node.chars * max(1, node.tags) / links)) / math.log(max(base, 1.1))
        node.density = node.chars / max(1, node.tags) * weight
    for node in nodes:
        node.total = sum(child.density for child in node.children())


def main_parts(nodes: list[Node]) -> list[Node]:
    """The elements that hold the article, in page order."""
    body = nodes[0]
    hidden = set()
    best = body
    for node in nodes[1:]:
        if node.aside or id(node.parent) in hidden:
            hidden.add(id(node))
        elif node.tag not in INLINE and node.tag != "p" and node.total > best.total * (best is not body):
            best = node
    if best is body or _own_text(body) > best.chars:
        return [body]
    path = [best]
    while path[-1].parent is not None:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)
    top = max((i for i, node in enumerate(path) if node.tag in ARTICLES), default=0)
    if top:
        _leave_out_links(path[top], path[:top])
    parts = {id(path[top])}
    for inner, outer in zip(path[top:], path[top + 1:]):
        for child in outer.children():
            block = child.tag == inner.tag or child.tag not in INLINE
            if child is not inner and block and child.chars and child.density >= threshold:
                parts.add(id(child))
    return [node for node in nodes if id(node) in parts]


def _leave_out_links(article: Node, path: list[Node]) -> None:
    """Take blocks that are mostly links out of an article, but for those in
    its densest element, the first of ``path``, and for its titles."""
    inner, groups = set(path), [article]
    while groups:
        group = groups.pop()
        runs: list[list[Node | str]] = [[]]
        for part in group.parts:
            if isinstance(part, str) or part not in inner and part.tag in INLINE | {"br"}:
                runs[-1].append(part)
            else:
                runs += [part], []
        group.parts = []
        for run in filter(None, runs):
            node = run[0] if isinstance(run[0], Node) else None
            if node is not path[0] and (node in inner or _mostly_links(run)):
                if node in inner or node and node.tag in GROUPS:
                    groups.append(node)
                elif not node or node.tag not in ("h1", "h2"):
                    continue
            group.parts += run


def _mostly_links(run: list[Node | str]) -> bool:
    nodes = [part for part in run if isinstance(part, Node) and not part.aside]
    chars = sum(node.chars for node in nodes) + sum(len(part.strip()) for part in run if isinstance(part, str))
    return 2 * sum(node.link_chars for node in nodes) > chars


def _own_text(node: Node) -> int:
    return sum(len(p.strip()) for p in node.parts if isinstance(p, str))


def blocks(node: Node) -> list[str]:
    """The texts of an element's blocks, white space made single."""
    found, line = [], []

    def end_block() -> None:
        if text := _SPACES.sub(" ", "".join(line)).strip():
            found.append(text)
        line.clear()

    stack: list[Iterator] = [iter([node])]
    names = [""]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if names.pop() not in INLINE:
                end_block()
        elif isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif not part.aside:
            if part.tag not in INLINE:
                end_block()
            stack.append(iter(part.parts))
            names.append(part.tag)
    return found


def page_text(page: str | None) -> str:
    """The main text of one page; empty for null, empty or textless pages."""
    if not page:
        return ""
    _, nodes = parse(page)
    measure(nodes)
    return "\n".join(text for node in main_parts(nodes) for text in blocks(node))


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of each page and ``n_chars``, its code points.

    The page column is left out; other columns pass through, but for columns
    that already have the new names, which are replaced. Null and empty pages
    get an empty text; repeated rows stay.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col, "n_chars")]
    source = pages.select(*(F.col(f"`{c}`") for c in kept), F.col(html_col).alias("__page"))
    schema = source.drop("__page").schema.add(text_col, "string").add("n_chars", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(page) for page in batch.column("__page").to_pylist()]
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*kept, text_col, "n_chars"])

    return source.mapInArrow(run, schema)
