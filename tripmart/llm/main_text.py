"""The main text of web pages, found by scoring the page's tree.

Every paragraph earns points for its length and commas and passes them to its ancestors,
the nearer the more; so does text that stands directly in a section. An element's points are
discounted by the share of its text that stands in links. The best element is kept, with all
that stands beside it and doesn't consist of links for the most part, however short; if it
lies in an article or main element, that element is kept whole.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader
comments never count; they are known by their tag, role, class or id. Being a form or a class or
id doesn't tell against an element that holds an article or most of the page's points, since layouts
name wrappers after what stands beside the article, and some put the whole page into a form. A
class name tells something only if all its words are about the layout. Character references are decoded, white space inside a block becomes one space, and blocks are
joined by one space in page order. Null and empty pages have an empty text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*'|["'])*+)>?""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "ruby", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that a new one of the same kind ends, and those that keep it from doing so.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_HOLDS = {"ul", "ol", "dl", "table"}
_UNWANTED_TAGS = {"nav", "header", "footer", "aside", "button", "select", "menu", "dialog", "head"}
#: Words in a role, class or id that tell what isn't the article.
_UNWANTED_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "gdpr",
    "header", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification",
    "pagination", "popup", "promo", "promotion", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget",
}
#: Words that may stand beside them in a class or id without making it the name of a subject.
_LAYOUT_NAMES = {
    "area", "article", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "col", "column", "container",
    "content", "entry", "form", "global", "group", "icons", "inner", "item", "items", "left", "link", "links", "list", "main",
    "outer", "page", "panel", "post", "posts", "primary", "right", "row", "secondary", "section", "signup", "site", "slot",
    "text", "thread", "top", "unit", "wrap", "wrapper",
}
#: Those of reader comments, which can be longer than the article and have article elements of their own.
_READER_NAMES = {"comment", "comments", "disqus", "replies", "respond"}
_KEPT_WHOLE = {"article", "main"}
_NEVER_UNWANTED = {"html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPHS = {"p", "pre", "blockquote", "td", "li", "dd"}
_SECTIONS = {"html", "article", "main", "section", "div"}
#: What an article can't lie in: if one begins there, the end tag was forgotten.
_BEFORE_ARTICLES = {"header", "nav"}
#: From this share of link text on, what stands beside the best element isn't part of the article.
_LINKED = 2 / 3


class Element:
    __slots__ = ("tag", "parent", "start", "end", "points", "held", "unwanted", "names", "whole", "length", "linked", "block", "bare", "bare_linked", "commas", "all_commas", "in_link")

    def __init__(self, tag: str, parent: Element | None, start: int, unwanted: bool = False, names: frozenset = frozenset(), whole: bool = False):
        self.tag, self.parent, self.start, self.unwanted, self.names, self.whole = tag, parent, start, unwanted, names, whole
        self.end, self.points, self.held, self.length, self.linked = -1, 0.0, 0.0, 0, 0
        #: The element that text in this one directly belongs to, and what it has of such text.
        self.block = parent.block if parent is not None and tag in _INLINE else self
        self.bare, self.bare_linked, self.commas, self.all_commas = 0, 0, 0, 0
        self.in_link = tag == "a" or parent is not None and parent.in_link


def _telling(name: str) -> set[str]:
    """Words of a class or id that tell what isn't the article; none if another word names a subject."""
    words = {word.lower() for word in _NAME.findall(name) if not word.isdigit()}
    return words & _UNWANTED_NAMES if words <= _UNWANTED_NAMES | _LAYOUT_NAMES else set()


def _described(tag: str, attributes: str) -> tuple[bool, frozenset, bool]:
    """Whether an element isn't part of the article, names in its class and id that hint at it, and whether it is an article."""
    names, unwanted, whole = {tag} & {"form"}, False, tag in _KEPT_WHOLE
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            return True, frozenset(), False
        if name in ("class", "id", "role"):
            found = set().union(*map(_telling, value.split()))
            if name == "role":
                unwanted |= tag not in _NEVER_UNWANTED and bool(found)
                whole |= value in _KEPT_WHOLE
            else:
                names |= found
    return unwanted, frozenset(names), whole


def tree(html: str) -> tuple[list[Element], list[tuple[str, Element]]]:
    """All elements, and the text pieces in page order with the element that holds each.

    An element covers the pieces from its start up to its end.
    """
    root = Element("html", None, 0)
    elements, pieces, at, position, opened = [root], [], root, 0, Counter()

    def closed(element: Element) -> Element:
        """Ends the open elements up to this one; gives the one around it."""
        last = at
        while last is not element.parent:
            opened[last.tag] -= 1
            last.end, last = len(pieces), last.parent
        return last

    while (found := _TAG.search(html, position)) is not None:
        if found.start() > position:
            pieces.append((html[position : found.start()], at))
        position = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            if opened[tag]:
                above = at
                while above.tag != tag:
                    above = above.parent
                at = closed(above)
            if tag not in _INLINE:
                pieces.append((" ", at))
        elif tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>?", re.I).search(html, position)
            position = end.end() if end else len(html)
        else:
            if tag not in _INLINE:
                ends = _ENDS.get(tag, set()) if tag in _ENDS else {"p"} if tag not in _VOID or tag == "hr" else set()
                above = at if any(opened[x] for x in ends) else root
                while above.parent is not None and above.tag not in ends and above.tag not in _HOLDS and (above.tag in _INLINE or tag in _ENDS):
                    above = above.parent
                if above.tag in ends and above.parent is not None:
                    at = closed(above)
                if tag in _KEPT_WHOLE and not any(opened[x] for x in _KEPT_WHOLE):
                    while any(opened[x] for x in _BEFORE_ARTICLES):
                        at = closed(at)
                pieces.append((" ", at))
            if tag in ("html", "body") or tag in _VOID:
                continue
            unwanted, names, whole = _described(tag, found[3]) if found[3] or tag == "form" else (False, frozenset(), tag in _KEPT_WHOLE)
            unwanted |= tag in _UNWANTED_TAGS or at.unwanted
            at = Element(tag, at, len(pieces), unwanted, names, whole and not unwanted)
            elements.append(at)
            opened[tag] += 1
    if position < len(html):
        pieces.append((html[position:], at))
    while at is not None:
        at.end, at = len(pieces), at.parent
    return elements, pieces


def _commas(text: str) -> int:
    return text.count(",") + text.count("、") + text.count("，")


def _weigh(elements: list[Element], pieces: list[tuple[str, Element]]) -> None:
    """Sets the elements' lengths and points, without what is unwanted, from the innermost ones outwards."""
    for element in elements:
        element.points, element.held, element.length, element.linked = 0.0, 0.0, 0, 0
        element.bare, element.bare_linked, element.commas, element.all_commas = 0, 0, 0, 0
    for text, holder in pieces:
        size = len(text.strip())
        if size and not holder.unwanted:
            block, commas = holder.block, _commas(text)
            holder.length += size
            holder.all_commas += commas
            block.bare += size
            block.bare_linked += size * holder.in_link
            block.commas += commas
    for element in reversed(elements):
        above, points = element.parent, 0.0
        if element.tag == "a":
            element.linked = element.length
        if element.length and element.tag in _PARAGRAPHS:
            points = 1 + element.all_commas + min(element.length / 100, 3)
        elif element.length and element.tag in _SECTIONS and element.bare_linked < element.bare * _LINKED:
            own = element.commas + min(element.bare / 100, 3)
            element.points += own
            element.held += own
        if above is not None:
            above.length += element.length
            above.linked += element.linked
            above.all_commas += element.all_commas
            above.points += points + element.points / 2
            above.held += points + element.held


def _reject_by_name(elements: list[Element]) -> None:
    """Marks elements whose class or id tells that they aren't part of the article, with all they hold."""
    around = set()
    for element in elements:
        if element.whole and not element.names & _READER_NAMES and element.linked < element.length / 2:
            above = element.parent
            while above is not None and above not in around:
                around.add(above)
                above = above.parent
    page = elements[0].held
    for element in elements[1:]:
        most = element.held == page > 0 if element.names & _READER_NAMES else element.held > page / 2
        named = element.names and element.tag not in _NEVER_UNWANTED and not element.whole
        element.unwanted |= element.parent.unwanted or bool(named) and element not in around and not most
        element.whole &= not element.unwanted


def main_text(html: str | None) -> str:
    """The article's text; empty if the page has none."""
    elements, pieces = tree(html or "")
    _weigh(elements, pieces)
    if any(element.names for element in elements):
        _reject_by_name(elements)
        _weigh(elements, pieces)
    score = lambda e: e.points * (1 - e.linked / e.length) if e.length else 0.0
    wanted = [e for e in elements if not e.unwanted and e.length]
    if not wanted:
        return ""
    best = max(wanted, key=score)
    if not best.points:
        best = elements[0]
    above, whole = best, None
    while above is not None:
        whole, above = above if above.whole else whole, above.parent
    kept, left_out = whole or best, set()
    if whole is None and best.parent is not None:
        kept = best.block.parent.block if best.block.parent is not None else best.block
        if kept.bare_linked >= kept.bare * _LINKED:
            left_out.add(kept)
        beside = (e for e in wanted if e.parent is not None and e.block is e and e.parent.block is kept and e is not best.block)
        for element in beside:
            if element.linked >= element.length * _LINKED:
                left_out.update(range(element.start, element.end))
    text = "".join(
        t for i, (t, holder) in enumerate(pieces[kept.start : kept.end], kept.start)
        if not holder.unwanted and i not in left_out and (t == " " or holder.block not in left_out)
    )
    return " ".join(unescape(text).split())


def with_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """The pages with their main text in place of the html; a column named `text_col` is replaced."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], names=["page", "text"])

    names = [c for c in pages.columns if c not in (html_col, text_col)]
    whole = pages.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("page"), F.col(f"`{html_col}`").alias("html"))
    rows = whole.mapInArrow(extracted, f"page {whole.schema['page'].dataType.simpleString()}, text string")
    return rows.select("page.*", F.col("text").alias(text_col))
