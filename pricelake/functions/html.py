"""Extraction of offers from one stored search page (a per-row helper run inside tasks).

A small tree builder on the standard library's ``html.parser`` keeps a stack
of open elements: an end tag closes the most recent open element with that
name (and everything opened after it), an end tag with no open match is
ignored, void elements never open, and whatever is still open when the text
ends is closed there, so a truncated download is read as far as it goes.

A profile names which elements are offers (cards, tiles, articles, links)
and how to read one.  Every page is parsed to its end; the first ``limit``
offer elements in document order are read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Callable

# The void elements of the HTML standard.
VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr",
})
# A tag that the end of the text cuts off.
CUT_TAG = re.compile(r"<[/!a-zA-Z][^<>]*\Z")
# Text inside these elements is code, not page text.
HIDDEN_TEXT_TAGS = frozenset({"script", "style", "template"})


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def descendants(self):
        """Elements below this one, in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))

    def first(self, pred: Callable[["Node"], bool]) -> "Node | None":
        return next((n for n in self.descendants() if pred(n)), None)

    def _ordered_strings(self) -> list[str]:
        """Text nodes below this element in document order, code aside."""
        out, waiting = [], [self]
        while waiting:
            item = waiting.pop()
            if isinstance(item, str):
                out.append(item)
            elif item.tag not in HIDDEN_TEXT_TAGS:
                waiting.extend(reversed(item.children))
        return out

    def text_stripped(self) -> str:
        """Every text node stripped of surrounding whitespace, joined with nothing between."""
        return "".join(s.strip() for s in self._ordered_strings() if s.strip())

    def text_rendered(self) -> str:
        """All text with whitespace runs collapsed to one space, as a browser shows it."""
        return " ".join("".join(self._ordered_strings()).split())


@dataclass(frozen=True)
class Profile:
    """Which elements of a page are offers and how many to take."""

    name: str
    is_offer: Callable[[Node, list], bool]
    read: Callable[[Node, int], tuple[str, str, float]]


class _Builder(HTMLParser):
    def __init__(self, profile: Profile, limit: int):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack: list[Node] = [self.root]
        self.profile = profile
        self.limit = limit
        self.offers: list[Node] = []

    def _open(self, tag: str, attrs, push: bool):
        parent = self.stack[-1]
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, parent)
        parent.children.append(node)
        if len(self.offers) < self.limit and self.profile.is_offer(node, self.stack):
            self.offers.append(node)
        if push:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs, tag not in VOID_TAGS)

    def handle_startendtag(self, tag, attrs):
        self._open(tag, attrs, False)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        # The parser delivers one text in pieces around signs such as a bare "<".
        siblings = self.stack[-1].children
        if siblings and isinstance(siblings[-1], str):
            siblings[-1] += data
        else:
            siblings.append(data)

    def _end_text(self, data):
        """What is not text, such as a comment, parts the text around it."""
        self.stack[-1].children.append("")

    handle_comment = handle_decl = handle_pi = unknown_decl = _end_text


def find_offers(html: str, profile: Profile, limit: int) -> list[Node]:
    """The first ``limit`` offer elements of a page, in document order."""
    builder = _Builder(profile, limit)
    builder.feed(CUT_TAG.sub("", html))
    builder.close()
    return builder.offers


def digits_price(text: str) -> float:
    """All digits of a price label joined into one number; no digit gives 0."""
    digits = "".join(ch for ch in text if ch.isdigit())
    if not digits:
        return 0.0
    try:
        return float(digits)
    except ValueError:
        ascii_digits = "".join(ch for ch in digits if "0" <= ch <= "9")
        return float(ascii_digits) if ascii_digits else 0.0


# --- the four shop profiles ----------------------------------------------------

def _card_read(card: Node, idx: int):
    nm_id = card.attrs.get("data-nm-id", "")
    name_el = card.first(lambda n: "product-card__name" in n.classes() or "goods-name" in n.classes())
    price_el = card.first(lambda n: "price__lower-price" in n.classes() or n.tag == "ins")
    name = name_el.text_stripped() if name_el is not None else f"WB product {nm_id}"
    price = digits_price(price_el.text_stripped()) if price_el is not None else 0.0
    return nm_id, name, price


def _tile_read(tile: Node, idx: int):
    return f"oz-{idx}", tile.text_stripped()[:200] or f"Ozon product {idx}", 0.0


def _article_read(art: Node, idx: int):
    title = art.first(lambda n: n.tag == "h3" or (n.tag == "span" and n.attrs.get("data-auto") == "snippet-title"))
    name = title.text_stripped() if title is not None else f"YM product {idx}"
    return f"ym-{idx}", name, 0.0


def _link_read(link: Node, idx: int):
    return f"oz-sel-{idx}", link.text_rendered()[:512] or f"Ozon dynamic {idx}", 0.0


PRODUCT_CARDS = Profile(
    "html_product_cards",
    lambda node, stack: "data-nm-id" in node.attrs,
    _card_read,
)
RESULT_TILES = Profile(
    "html_result_tiles",
    lambda node, stack: node.tag == "a"
    and any(n.attrs.get("data-widget") == "searchResultsV2" for n in stack[1:]),
    _tile_read,
)
ARTICLES = Profile(
    "html_articles",
    lambda node, stack: node.tag == "article",
    _article_read,
)
PRODUCT_LINKS = Profile(
    "html_product_links",
    lambda node, stack: node.tag == "a" and "/product/" in node.attrs.get("href", ""),
    _link_read,
)


def extract(html: str | None, profile: Profile, limit: int = 5) -> list[tuple[int, str, str, float]]:
    """``(idx, external_id, name, price)`` of the first ``limit`` offers of one page."""
    if not html:
        return []
    return [(idx, *profile.read(node, idx)) for idx, node in enumerate(find_offers(html, profile, limit))]
