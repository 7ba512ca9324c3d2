"""Main text of web pages by composite text density.

Menus, adverts and other page furniture go by tag, role and class.  In what is
left, every node gets its characters per tag, lowered by the share of link text.
The node whose children's densities sum highest holds the text.  Beside the
path from the body to that node, subtrees at least as dense as the thinnest
node on the path belong to the text too, and so does the page's main heading.
An <article> or <main> around the densest node is a hint only: plain text in it
stays even if it is thin, while lists of links in it must be dense enough.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
FURNITURE_TAGS = frozenset(
    "head script style noscript template iframe object svg nav footer aside form button select textarea dialog menu".split()
)
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog menu menubar".split())
#: Class and id names that mark page furniture, alone or as the last part of a longer name.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs cookie cookies consent gdpr notice notices banner popup modal overlay newsletter subscribe signup share sharing social "
    "related recommended comment comments disqus respond footer masthead topbar pagination pager widget toolbar".split()
)
#: Parts that may follow such a name, as in "cookie-bar"; "ad-free" and "share-price" name no furniture.
BOX_NAMES = frozenset(
    "area bar block body bottom box button buttons center column container content desktop form frame group holder icons image inner item items left "
    "link links list main mobile outer panel posts right row section slot text title top unit wrap wrapper zone".split()
)
#: A "header" in a class or id is the page's, unless it is named together with one of these.
TEXT_NAMES = frozenset("article post entry story content section".split())
#: Class names such as "has-sidebar" speak of the surroundings, not of the element.
_SURROUNDINGS = re.compile(r"\b(?:has|with|no|without|hide)[-_][a-z0-9]+")
TEXT_TAGS = frozenset(("article", "main"))
#: A start tag closes an open element of these kinds.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
KEEPS_OPEN = frozenset("ul ol dl table article section div body html".split())


@dataclass
class Node:
    tag: str
    parent: Node | None = None
    furniture: bool = False
    parts: list[Node | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    density: float = 0.0
    total: float = 0.0


def names_furniture(name: str) -> bool:
    """Whether a class or id name is that of page furniture."""
    parts = [p for p in re.split(r"[^a-z0-9]+", name) if p]
    while len(parts) > 1 and parts[-1] not in FURNITURE_NAMES and (parts[-1] in BOX_NAMES or parts[-1].isdigit()):
        parts.pop()
    return bool(parts) and parts[-1] in FURNITURE_NAMES


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html")
        self.open = Counter()

    # As in browsers, a tag or comment that never ends takes the rest of the page,
    # and a marked section ends at the next ">".
    def parse_starttag(self, i):
        return super().parse_starttag(i) if self.rawdata.find(">", i) >= 0 else len(self.rawdata)

    def parse_endtag(self, i):
        return super().parse_endtag(i) if self.rawdata.find(">", i) >= 0 else len(self.rawdata)

    def parse_comment(self, i, report=1):
        end = super().parse_comment(i, report)
        return end if end >= 0 else len(self.rawdata)

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._close({"p"}, KEEPS_OPEN)
        if tag in CLOSES:
            self._close(CLOSES[tag], KEEPS_OPEN)
        node = Node(tag, self.at, self._is_furniture(tag, attrs))
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._close({tag}, frozenset())

    def handle_data(self, data):
        self.at.parts.append(data)

    def _close(self, tags, barrier):
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in barrier:
                return
            node = node.parent
        if node.parent:
            while self.at is not node.parent:
                self.open[self.at.tag] -= 1
                self.at = self.at.parent

    def _is_furniture(self, tag, attrs):
        if tag in FURNITURE_TAGS:
            return True
        values = dict(attrs)
        named = _SURROUNDINGS.sub("", f"{values.get('class') or ''} {values.get('id') or ''}".lower())
        if tag in TEXT_TAGS:
            return tag == "article" and not FURNITURE_NAMES.isdisjoint(named.split())
        names = set(re.split(r"[^a-z0-9]+", named))
        if tag == "header" or ("header" in names and TEXT_NAMES.isdisjoint(names)):
            node = self.at
            while node and node.tag not in TEXT_TAGS:
                node = node.parent
            if not node:
                return True
        return "hidden" in values or values.get("role") in FURNITURE_ROLES or any(map(names_furniture, named.split()))


def _nodes(root: Node) -> list[Node]:
    """The nodes outside furniture, parents before children."""
    found, stack = [], [root]
    while stack:
        node = stack.pop()
        found.append(node)
        stack.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.furniture)
    return found


def _measure(root: Node) -> list[Node]:
    nodes = _nodes(root)
    for node in reversed(nodes):
        children = [p for p in node.parts if isinstance(p, Node) and not p.furniture]
        node.chars = sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str)) + sum(c.chars for c in children)
        node.tags = len(children) + sum(c.tags for c in children)
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in children)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in children)
    share = root.link_chars / max(1, root.chars)
    for node in reversed(nodes):
        plain, tags = node.chars - node.link_chars, max(1, node.tags)
        if node.chars:
            base = math.log(node.chars * node.link_chars / max(1, plain) + share * node.chars + math.e)
            ratio = node.chars / max(1, node.link_chars) * tags / max(1, node.link_tags)
            node.density = node.chars / tags * math.log(max(ratio, 1.0)) / math.log(max(base, math.e))
        node.total = sum(p.density for p in node.parts if isinstance(p, Node) and not p.furniture)
    return nodes


def _blocks(node: Node, skip: set[int]) -> list[str]:
    """Texts of the blocks below ``node`` in page order."""
    blocks, run = [], []

    def end():
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    stack: list[Node | str | None] = [node]
    while stack:
        part = stack.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        elif not part.furniture and id(part) not in skip:
            if part.tag not in INLINE:
                end()
                stack.append(None)
            stack.extend(reversed(part.parts))
    end()
    return blocks


def main_text(html: str | None) -> str:
    """The page's main text, blocks joined by one line break; empty if there is none."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    nodes = _measure(tree.root)
    best = max(nodes, key=lambda n: n.total)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(n.density for n in path)
    kept = {id(n) for n in path}
    for node in nodes:
        if node.tag == "h1":
            while node and id(node) not in kept:
                kept.add(id(node))
                node = node.parent
    # Inside the article around the densest text, short paragraphs belong to it however thin they are.
    depth = next((i for i, n in enumerate(path) if n.tag in TEXT_TAGS), 0)
    skip = set()
    for i, node in enumerate(path[1:], 1):
        for part in node.parts:
            if isinstance(part, Node) and id(part) not in kept and part.density < least:
                if i > depth or (part.tag not in INLINE and 2 * part.link_chars > part.chars):
                    skip.add(id(part))
    return "\n".join(_blocks(tree.root, skip))


def extract_main_text(pages: DataFrame, html_col: str = "html", into: str = "main_text") -> DataFrame:
    """``pages`` plus the column ``into``, in place of one of that name; null and empty pages give an empty text."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(main_text)

    return pages.withColumn(into, extract(F.col(html_col)))
