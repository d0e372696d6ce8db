"""Main text of web pages by tag-path ratios.

Text nodes with the same path of tags from the root play the same role in a page. For every
path the lengths and the punctuation of its texts outside links are summed and divided by the
number of its nodes; menus come out low, prose comes out high. The ratios are smoothed along
the page, fused and compared with a threshold. The smallest container around all texts above
it is the content root: everything in it but marked boilerplate is the main text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = r"""((?:[^>"']++|"[^"]*+"|'[^']*+')*+)"""
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"""
                   rf"""|<(/?)([a-z][^\s/>]*){ATTRIBUTES}>|<[!?/][^>]*>|<(/?)([a-z][^\s/>]*)[^>]*>""", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
HIDING_STYLE = re.compile(r"display\s*:\s*none", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup td th time tt u var wbr".split())
CONTAINERS = frozenset("article main section div td body html".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ENDS_PARAGRAPH_SEARCH = CONTAINERS | {"blockquote"}
LISTS = frozenset("ul ol table dl select".split())
BOILERPLATE_TAGS = frozenset("nav header footer aside form head select button menu dialog".split())
BOILERPLATE_ROLES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies responses share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget complementary contentinfo search".split())
# Words that say where or in what a role is shown, as in site-footer or comment-list.
LAYOUT_WORDS = frozenset("area bar block bottom box container global inner left links list page primary reader right secondary "
                         "site slot top user wrap wrapper".split())
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")
# How much more a text counts inside an element that the page itself marks as its article.
MARKED_WEIGHT = 100


class TextNode(NamedTuple):
    path: int
    container: int
    block: int
    text: str
    linked: bool
    headline: bool


class Element(NamedTuple):
    tag: str
    path: int
    container: int
    boilerplate: bool


@dataclass
class Page:
    """A page's texts outside boilerplate, and its containers as a tree; number 0 is the page."""

    nodes: list[TextNode] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])
    marked: list[bool] = field(default_factory=lambda: [False])

    def article_around(self, container: int) -> int | None:
        """The innermost container from this one upwards that is marked as an article."""
        while container and not self.marked[container]:
            container = self.parents[container]
        return container or None


class OpenElements:
    """The elements open at a place of the page, with the places of each tag among them."""

    def __init__(self) -> None:
        self.stack = [Element("", 0, 0, False)]
        self.places: dict[str, list[int]] = defaultdict(list)

    def push(self, element: Element) -> None:
        self.places[element.tag].append(len(self.stack))
        self.stack.append(element)

    def last(self, tags: frozenset[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close(self, tags: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Closes the innermost of ``tags`` and all in it, unless one of ``within`` is nearer."""
        place = self.last(tags)
        if place > self.last(within - tags):
            while len(self.stack) > place:
                self.places[self.stack.pop().tag].pop()


def is_boilerplate_role(name: str) -> bool:
    """Whether a whole class, id or role names boilerplate, alone or with layout words only."""
    parts = set(re.split(r"[-_]+", name))
    return bool(parts & BOILERPLATE_ROLES) and parts <= BOILERPLATE_ROLES | LAYOUT_WORDS


def roles_and_hidden(attributes: str) -> tuple[set[str], bool]:
    """The classes, id and role among a tag's attributes, and whether they hide the element."""
    values = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(attributes)}
    roles = {role for name in ("class", "id", "role") for role in values.get(name, "").lower().split()}
    return roles, "hidden" in values or bool(HIDING_STYLE.search(values.get("style", "")))


def read_page(html: str) -> Page:
    """The texts and containers of a page, in time and memory that grow with its length."""
    page, opened = Page(), OpenElements()
    paths: dict[tuple[int, str], int] = {}
    block, at = 0, 0

    def take(text: str) -> None:
        top = opened.stack[-1]
        if text and not top.boilerplate:
            page.nodes.append(TextNode(top.path, top.container, block, unescape(text), bool(opened.places["a"]), bool(opened.places["h1"])))

    for token in TOKEN.finditer(html):
        take(html[at:token.start()])
        at = token.end()
        tag = (token[4] or token[7] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            block += 1
        elif tag in ("br", "td", "th"):
            take(" ")
        if token[3] or token[6]:
            opened.close(frozenset([tag]))
        elif tag not in VOID:
            if tag not in INLINE:
                opened.close(frozenset(["p"]), ENDS_PARAGRAPH_SEARCH)
            if tag in ("li", "tr", "td", "th", "dt", "dd", "option"):
                opened.close(frozenset([tag]), LISTS)
            above = opened.stack[-1]
            roles, hidden = roles_and_hidden(token[5]) if token[5] else (set(), False)
            named = tag not in HEADINGS and tag not in ("html", "body", "main") and any(map(is_boilerplate_role, roles))
            container = above.container
            if tag in CONTAINERS:
                container = len(page.parents)
                page.parents.append(above.container)
                page.marked.append(tag in ("article", "main") or "main" in roles)
            path = paths.setdefault((above.path, tag), len(paths) + 1)
            opened.push(Element(tag, path, container, above.boilerplate or hidden or named or tag in BOILERPLATE_TAGS))
    take(html[at:])
    return page


def content_nodes(page: Page, threshold: float) -> list[TextNode]:
    """The texts whose smoothed and fused tag-path ratio reaches ``threshold`` of the best."""
    told = [node for node in page.nodes if node.text.strip()]
    length: dict[int, int] = defaultdict(int)
    marks: dict[int, int] = defaultdict(int)
    count: dict[int, int] = defaultdict(int)
    for node in told:
        count[node.path] += 1
        if not node.linked:
            length[node.path] += len(node.text)
            marks[node.path] += len(PUNCTUATION.findall(node.text))
    in_article = [False]
    for parent, marked in zip(page.parents[1:], page.marked[1:]):
        in_article.append(marked or in_article[parent])
    fused = [(length[n.path] / count[n.path]) * (1 + marks[n.path] / count[n.path]) * (MARKED_WEIGHT if in_article[n.container] else 1)
             for n in told]
    around = [fused[0], *fused, fused[-1]] if fused else []
    # A short text between long ones gains from them, but at most as much as it has itself.
    ratios = [min((before + 2 * own + after) / 4, 2 * own) for before, own, after in zip(around, fused, around[2:])]
    least = threshold * max(ratios, default=0)
    return [node for node, ratio in zip(told, ratios) if ratio >= least]


def content_root(page: Page, content: list[TextNode]) -> int:
    """The smallest container around all ``content``, or the marked article around that one."""
    holds = [0] * len(page.parents)
    for node in content:
        holds[node.container] += 1
    # Containers are numbered from the outside in, so the last one that holds all is the smallest.
    for container in range(len(holds) - 1, 0, -1):
        if holds[container] == len(content):
            return page.article_around(container) or container
        holds[page.parents[container]] += holds[container]
    return 0


def main_text(html: str | None, threshold: float = 0.15) -> str:
    """The main text of a page: its blocks, white space collapsed, joined by line feeds.

    A headline (h1) before the content root belongs to it if the root has none of its own.
    """
    page = read_page(html or "")
    root = content_root(page, content_nodes(page, threshold))
    inside = [root == 0]
    for container, parent in enumerate(page.parents[1:], 1):
        inside.append(container == root or inside[parent])
    kept = [node for node in page.nodes if inside[node.container]]
    if kept and not any(node.headline for node in kept):
        kept = [node for node in page.nodes if node.headline and node.block < kept[0].block] + kept
    blocks: dict[int, list[str]] = {}
    for node in kept:
        blocks.setdefault(node.block, []).append(node.text)
    return "\n".join(text for parts in blocks.values() if (text := " ".join("".join(parts).split())))


def extract_main_text(pages: DataFrame, html_col: str = "html", threshold: float = 0.15) -> DataFrame:
    """``pages`` with text, the main text of the page, and n_chars, its code points, in place of the html.

    Null and empty pages, and pages of boilerplate only, have an empty text. Repeated rows are
    treated alike, other columns but text and n_chars pass unchanged, no rows give no rows.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda html: main_text(html, threshold))

    return pages.withColumn("text", extract(F.col(html_col))).drop(html_col).withColumn("n_chars", F.char_length("text").cast("long"))
