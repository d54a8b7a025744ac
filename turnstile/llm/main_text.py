"""Main text of web pages by composite text density.

A page becomes a tree of elements.  Each element's density is its characters
per tag, lowered by its share of link text; an element's score is the sum of
its children's densities, which is highest where paragraphs stand side by
side.  The element with the highest score is taken, and then every other part
of the page at least as dense as the thinnest element between it and the body.

Parts that are never an article's own words (navigation, headers and footers
of the page, forms, adverts, notices, reader comments, scripts) are cut out
before densities are taken, by element and by the names in ``class`` and ``id``.
What such a name or element wraps around the article itself stays.  The time
taken grows with the length of a page, however deep its elements are nested.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser
from math import e, log

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Elements whose content is never text of the article.
LEFT_OUT = frozenset(
    "aside button canvas dialog embed fieldset footer form head iframe input math menu nav noscript object option"
    " script select style svg template textarea title".split()
)

#: Those of them that a page may wrap around its article all the same.
WRAPPERS = frozenset("aside dialog fieldset footer form menu nav".split())

#: Names in ``class``, ``id`` or ``role`` of parts that are not the article's own, also as a part of a longer name.
LEFT_OUT_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|breadcrumbs?|comments?|replies|respond|disqus|cookies?|consent|gdpr|popup|modal"
    r"|newsletter|subscribe|signup|login|sidebar|masthead|pagination|pager|contentinfo|complementary|navigation|skip)(?:$|[\s_-])",
    re.IGNORECASE,
)

#: Words that name such a part alone, but the article's own parts with others (side-effects, related-work).
DOUBTFUL_NAMES = re.compile(
    r"(?:^|[\s_-])(?:banner|notices?|side|widget\w*|menu|nav\w*|toolbar|footer|share|sharing|social|related|recommended|search)(?:$|[\s_-])", re.IGNORECASE
)

#: Pages give headings and paragraphs ids made of their words, so only a whole class tells about them.
NAMED_BY_WORDS = frozenset("h1 h2 h3 h4 h5 h6 p".split())

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header hr html legend li main ol p pre"
    " section summary table tbody tfoot thead tr ul".split()
)

#: Elements without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: An open element that a new one ends, unless an element of the second set lies between.
ENDED_BY_SAME = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}


class Element:
    __slots__ = ("tag", "parts", "parent", "out", "doubtful", "chars", "tags", "link_chars", "link_tags", "density", "score")

    def __init__(self, tag: str, parent: Element | None, out: bool = False):
        self.tag, self.parent, self.out, self.doubtful = tag, parent, out, False
        self.parts: list[Element | str] = []
        self.density = self.score = 0.0


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, ending elements where the page leaves it to the reader."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html", None)
        #: The open elements, outermost first, and where those of each tag stand among them.
        self.path = [self.root]
        self.open: dict[str, list[int]] = {"html": [0]}

    def _innermost(self, tags: Iterable[str]) -> int:
        return max((self.open[tag][-1] for tag in tags if self.open.get(tag)), default=-1)

    def _end(self, tags: set[str], border: set[str]) -> None:
        place = self._innermost(tags)
        if place < 1 or place < self._innermost(border):
            return
        for node in reversed(self.path[place:]):
            self.open[node.tag].pop()
        del self.path[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.path[-1].tag in ("html", "body", "head"):
            self._end({"head"}, set())
        if tag in BLOCKS:
            self._end({"p"}, {"td", "th", "button", "object", "table"})
        if tag in ENDED_BY_SAME:
            self._end(*ENDED_BY_SAME[tag])
        header = tag == "header" and self._innermost(("article", "main")) < 0
        node = Element(tag, self.path[-1], tag in LEFT_OUT or header)
        if attrs and tag not in ("html", "body", "main"):
            self._judge_names(node, {name: value or "" for name, value in attrs})
        node.parent.parts.append(node)
        if tag not in VOID:
            self.open.setdefault(tag, []).append(len(self.path))
            self.path.append(node)

    @staticmethod
    def _judge_names(node: Element, named: dict[str, str]) -> None:
        if node.tag in NAMED_BY_WORDS:
            whole, names = named.get("class", ""), ""
        else:
            whole = names = " ".join(named.get(name, "") for name in ("class", "id", "role"))
        alone = [word for word in whole.split() if not re.search("[_-]", word)]
        if LEFT_OUT_NAMES.search(names) or any(LEFT_OUT_NAMES.search(word) or DOUBTFUL_NAMES.search(word) for word in alone):
            node.out = True
        elif DOUBTFUL_NAMES.search(names):
            node.doubtful = True

    def handle_endtag(self, tag: str) -> None:
        if tag not in VOID:
            self._end({tag}, set())

    def handle_data(self, data: str) -> None:
        self.path[-1].parts.append(data)


def _settle(root: Element) -> None:
    """Decide on elements with doubtful names, and keep what wraps the article.

    A doubtful name counts if links are half of the text or more.  Elements
    around the page's main part and its article stay, or, if it marks
    neither, those around most of its text.  Of several articles, the page's
    own is inside the fewest parts to leave out; of those, the longest.
    """
    found, waiting = [], [(root, 0)]
    while waiting:
        node, around = waiting.pop()
        around += node.out
        found.append((node, around))
        waiting += [(p, around) for p in node.parts if not isinstance(p, str) and (p.tag in WRAPPERS or p.tag not in LEFT_OUT)]
    for node, _ in reversed(found):
        inner = [p for p in node.parts if not isinstance(p, str) and hasattr(p, "chars")]
        node.chars = sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str)) + sum(p.chars for p in inner)
        node.link_chars = node.chars if node.tag == "a" else sum(p.link_chars for p in inner)
        node.out = node.out or (node.doubtful and 2 * node.link_chars >= node.chars)
    articles = [(around, -node.chars, k) for k, (node, around) in enumerate(found) if node.tag == "article" and node.chars]
    inner = [node for node, _ in found if node.tag == "main" and node.chars] + [found[k][0] for *_, k in sorted(articles)[:1]]
    for node in inner:
        while node:
            node.out = False
            node = node.parent
    if not inner:
        for node, _ in found:
            # Navigation, footers and the like are no article, however long.
            if 2 * node.chars > root.chars and (node.tag in ("form", "fieldset") or node.tag not in WRAPPERS | {"header"}):
                node.out = False


def _elements(root: Element) -> list[Element]:
    """The elements that are not left out, each before those inside it."""
    found, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        found.append(node)
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.out]
        waiting += [p for p in reversed(node.parts) if not isinstance(p, str)]
    return found


def _measure(elements: list[Element]) -> None:
    """Density and score of every element."""
    for node in reversed(elements):
        inner = [p for p in node.parts if not isinstance(p, str)]
        node.chars = sum(len(" ".join(p.split())) for p in node.parts if isinstance(p, str)) + sum(p.chars for p in inner)
        node.tags = len(inner) + sum(p.tags for p in inner)
        node.link_chars = node.chars if node.tag == "a" else sum(p.link_chars for p in inner)
        node.link_tags = sum(p.link_tags + (p.tag == "a") for p in inner)
    body = elements[0]
    link_share = body.link_chars / max(1, body.chars)
    for node in elements:
        if not node.chars:
            continue
        tags, links, link_tags = max(1, node.tags), max(1, node.link_chars), max(1, node.link_tags)
        base = log(node.chars / max(1, node.chars - node.link_chars) * node.link_chars + link_share * node.chars + e)
        node.density = node.chars / tags * log(max(1.0, node.chars / links * tags / link_tags) + e) / base
    for node in elements:
        node.score = sum(p.density for p in node.parts if not isinstance(p, str))


def _blocks(node: Element, chosen: set[int]) -> list[str]:
    """Text of the chosen elements: blocks in page order, white space inside each made one space."""
    blocks, words = [], []

    def close() -> None:
        if line := " ".join("".join(words).split()):
            blocks.append(line)
        words.clear()

    waiting: list[tuple[Element | str | None, bool]] = [(node, False)]
    while waiting:
        part, inside = waiting.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            if inside:
                words.append(part)
        else:
            inside = inside or id(part) in chosen
            if part.tag in BLOCKS:
                close()
                waiting.append((None, False))
            elif part.tag in ("br", "td", "th"):
                words.append(" ")
            waiting += [(p, inside) for p in reversed(part.parts)]
    close()
    return blocks


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by newlines; empty for NULL and for pages without text.

    Character references are decoded.  If the chosen element lies in one that
    the page marks as ``article`` or ``main``, that one is taken whole.
    """
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _settle(builder.root)
    elements = _elements(builder.root)
    _measure(elements)
    best = max(elements, key=lambda n: n.score)
    if not best.score:
        return "\n".join(_blocks(builder.root, {id(builder.root)}))
    node = best
    while node and node.tag not in ("article", "main"):
        node = node.parent
    if node:
        return "\n".join(_blocks(builder.root, {id(node)}))
    least, node = best.density, best
    while node.parent:
        node = node.parent
        if node.density and node.tag != "html":
            least = min(least, node.density)
    chosen = {id(best)} | {id(n) for n in elements if n.density >= least and n.tag in BLOCKS and n.tag not in ("html", "body")}
    return "\n".join(_blocks(builder.root, chosen))


@F.pandas_udf(T.StringType())
def main_text_of(html: pd.Series) -> pd.Series:
    """``main_text`` of a column of pages."""
    return html.map(main_text)
