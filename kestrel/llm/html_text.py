"""Main text of web pages by composite text density.

For every DOM node the density is its characters per tag, lowered by the share of
characters and tags that lie in links.  The node whose children's densities have the
largest sum holds the main text.  The lowest density on the way from it up to the
body is the threshold for other parts that may continue the text.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary "
                   "table tbody td tfoot th thead tr ul".split())
# Elements whose start ends an open element of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}, "body": {"head"}}
# An open element is not ended from inside these.
SCOPES = frozenset("html body table td th ul ol dl article section div main".split())
# Never main text.
DROPPED_TAGS = frozenset("script style noscript template head nav footer aside form button select textarea iframe object svg math "
                         "dialog menu search title canvas audio video".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alertdialog alert".split())
DROPPED_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar navigation menu "
                          "breadcrumb breadcrumbs sidebar aside footer header masthead cookie cookies consent gdpr notice notices banner "
                          "popup modal newsletter subscribe comment comments disqus replies related share sharing social widget".split())
# Names of parts that are never a section of an article, however they read, and words that such names are made with.
SURE_NAMES = frozenset("ad ads advert adverts comment comments disqus replies".split())
FILLERS = frozenset("area block box container form list section slot thread wrapper".split())
CONTENT = frozenset(("article", "main"))
HEADINGS = frozenset("h2 h3 h4 h5 h6".split())
PARAGRAPHS = HEADINGS | frozenset("h1 p blockquote pre".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "dropped", "named", "only_named", "holds", "titled", "headed", "chars", "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, dropped: bool):
        self.tag, self.parent, self.parts, self.dropped = tag, parent, [], dropped
        self.only_named = False
        self.named, self.holds, self.titled, self.headed = "", tag in CONTENT, tag == "h1", tag in HEADINGS
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


class TreeBuilder(HTMLParser):
    """A tolerant DOM builder that also lists nodes in closing order, children first."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("html", None, False)
        self.closed: list[Node] = []

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag in ("html",):
            return
        ended = ENDS.get(tag) or ({"p"} if tag in BLOCKS else None)
        if ended:
            self.end(ended, SCOPES - ended)
        named = "" if tag in ("body", "article", "main", "h1") else self.boilerplate_name(tag, attrs)
        node = Node(tag, self.open, tag in DROPPED_TAGS or bool(named) or self.is_boilerplate(tag, attrs))
        if named != "sure" and not self.is_boilerplate(tag, attrs):
            node.named = named.removesuffix(" only")
            node.only_named = named.endswith(" only")
        self.open.parts.append(node)
        if tag in VOID:
            self.closed.append(node)
        else:
            self.open = node

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self.end({tag}, BLOCKS - {tag} if tag not in BLOCKS else {"html", "body"} | ({"article", "main", "td"} - {tag}))

    def handle_data(self, data):
        self.open.parts.append(data)

    def end(self, tags, barriers):
        """Close open elements up to the nearest of ``tags``, unless a barrier comes first."""
        node = self.open
        while node is not None and node.tag not in tags:
            if node.tag in barriers:
                return
            node = node.parent
        if node is None or node.parent is None:
            return
        while self.open is not node.parent:
            self.closed.append(self.open)
            self.open = self.open.parent

    def finish(self) -> list[Node]:
        self.close()
        while self.open is not None:
            self.closed.append(self.open)
            self.open = self.open.parent
        return self.closed

    @staticmethod
    def is_boilerplate(tag, attrs) -> bool:
        if tag in ("body", "article", "main", "h1"):
            return False
        for name, value in attrs:
            if name == "role" and value in DROPPED_ROLES or name in ("hidden",) or name == "aria-hidden" and value == "true":
                return True
        return tag == "header"

    @staticmethod
    def boilerplate_name(tag, attrs) -> str:
        """Where an element has a name of boilerplate: "class" or "id", "sure" if no article section is named so, or "".

        "only" follows if a name says nothing else, as ``sidebar`` does but ``has-sidebar`` does not.
        """
        found, only = "", False
        for name, value in attrs:
            if not value or name not in ("class", "id") or name == "id" and tag in HEADINGS:
                continue
            for one in value.lower().split():
                words = {w for w in re.split(r"[^a-z0-9]+", one) if w and not w.isdigit()}
                if DROPPED_NAMES.isdisjoint(words):
                    continue
                if not SURE_NAMES.isdisjoint(words) and (name == "class" or words <= SURE_NAMES | FILLERS):
                    return "sure"
                found = "class" if "class" in (name, found) else "id"
                only |= words <= DROPPED_NAMES | FILLERS
        return found + " only" * only


def measure(nodes: list[Node]) -> Node:
    """Fill in counts and densities of nodes listed children first; return the body."""
    body = nodes[-1]
    for node in nodes:
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part) - part.count(" ")
                continue
            node.holds |= part.holds
            node.titled |= part.titled
            node.headed |= part.headed
            if not part.dropped:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags
        if node.dropped and (node.tag == "form" or node.tag not in DROPPED_TAGS):
            node.dropped = not (inside_content(node) if node.tag == "header" else
                                holds_article(node) or node.named and inside_content(node) and reads_as_text(node))
        if node.tag == "body":
            body = node
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
    for wrapper in nodes:   # inner ones first
        if wrapper.dropped and wraps_page(wrapper, body):
            wrapper.dropped, node = False, wrapper
            while node.parent is not None and not node.dropped:
                node = node.parent
                node.chars += wrapper.chars
                node.tags += wrapper.tags + 1
                node.link_chars += wrapper.link_chars
                node.link_tags += wrapper.link_tags
    share = body.link_chars / max(body.chars, 1)
    for node in nodes:
        node.density = density(node, share)
        node.density_sum = sum(p.density for p in node.parts if not isinstance(p, str) and not p.dropped)
    return body


def holds_article(node: Node) -> bool:
    """Whether an element named like a sidebar or header, or a form, is in fact a wrapper around the article."""
    return node.holds or node.titled and node.chars > 250 and node.link_chars < 0.3 * node.chars


def wraps_page(node: Node, body: Node) -> bool:
    """Whether a form, or an element with a boilerplate word in its name, holds most of the page's text.

    One whose name says nothing else must hold nearly all of it.
    """
    least = 10 * body.chars + 250 if node.only_named else max(body.chars, 250 if node.tag == "form" else 0)
    return ((node.tag == "form" or bool(node.named) and node.tag not in DROPPED_TAGS)
            and node.chars > least and node.link_chars < 0.3 * node.chars and not inside_content(node))


def reads_as_text(node: Node) -> bool:
    """Whether a part of an article that is named like boilerplate is a section of it.

    Its text is mostly outside links, and long and dense or under a heading that gave the id.
    """
    return node.link_chars < 0.3 * node.chars and (node.headed and node.named == "id" or node.chars >= max(100, 10 * (node.tags + 1)))


def inside_content(node: Node) -> bool:
    while node is not None and node.tag not in CONTENT:
        node = node.parent
    return node is not None


def density(node: Node, body_share: float) -> float:
    """Characters per tag, adjusted for links."""
    chars, tags = node.chars, max(node.tags, 1)
    if not chars:
        return 0.0
    plain = max(chars - node.link_chars, 1)
    base = math.log(math.log(chars / plain * node.link_chars + body_share * chars + math.e))
    ratio = chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    return chars / tags * (math.log(ratio) / base if base > 1e-9 else 1.0)


def main_parts(nodes: list[Node]) -> list[Node | str]:
    """The subtrees and loose texts that make up the main text, in page order."""
    body = measure(nodes)
    hidden = set()
    for node in reversed(nodes):   # parents first
        if node.dropped or node.parent in hidden:
            hidden.add(node)
    shown = [n for n in nodes if n not in hidden]
    if not shown:
        return []
    best = max(shown, key=lambda n: (n.density_sum, n.chars))
    path = [best]
    while path[-1].parent is not None and path[-1] is not body:
        path.append(path[-1].parent)
    whole = [n for n in path if n.tag in CONTENT]
    if whole:   # a marked article is the text as a whole
        chosen = next((n for n in whole if n.tag == "article"), whole[0])
        least = min(n.density for n in path[:path.index(chosen) + 1])
        others = {n for n in chosen.parent.parts if not isinstance(n, str) and n.tag == "article" == chosen.tag and not n.dropped
                  and n.density >= least and n.link_chars < 0.3 * n.chars}
        return [n for n in chosen.parent.parts if n is chosen or n in others]
    articles = [n for n in shown if n.tag == "article" and n.parent is best and n.link_chars < 0.3 * n.chars]
    if articles:   # several side by side
        return [n for n in best.parts if n in articles]
    threshold, found, left = min((n.density for n in path[:-1]), default=body.density), [], [body]
    while left:
        node = left.pop()
        if node is not body and node.density >= threshold and (node in path or node.tag in BLOCKS):
            found.append(node)
        else:
            left += [p for p in reversed(node.parts) if not isinstance(p, str) and not p.dropped]
    return with_neighbours(found) if found else [best]


def with_neighbours(found: list[Node]) -> list[Node | str]:
    """``found`` with the loose texts and plain paragraphs that stand beside them, in page order."""
    out, seen = [], set()
    for node in found:
        if node.parent in seen:
            continue
        seen.add(node.parent)
        out += [p for p in node.parent.parts if isinstance(p, str) or p in found or not p.dropped and (
            p.tag not in BLOCKS or p.tag in PARAGRAPHS) and p.link_chars < 0.3 * max(p.chars, 1)]
    return out


def block_text(parts: list[Node | str]) -> str:
    """Text of the subtrees: a line for each block, white space within it made one space."""
    blocks, line, left = [], [], [p for p in reversed(parts)]
    while left:
        part = left.pop()
        if part is None:
            blocks.append("".join(line))
            line = []
        elif isinstance(part, str):
            line.append(part)
        elif not part.dropped:
            is_block = part.tag in BLOCKS
            if is_block:
                blocks.append("".join(line))
                line = []
                left.append(None)
            elif part.tag == "br":
                line.append(" ")
            left += reversed(part.parts)
    blocks.append("".join(line))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def main_text(html: str | None) -> str:
    """Main text of one page; empty for null, empty or text-free pages."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    return block_text(main_parts(builder.finish()))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``; a column of that name is replaced."""
    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", text("html"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = extract_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
