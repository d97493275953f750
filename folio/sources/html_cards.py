"""Product cards of one shop listing page (runs inside Spark tasks).

A small element tree is built with the standard library's ``html.parser``:
start tags open elements, void elements never do, an end tag closes the
nearest open element of that name (and everything opened inside it), and an
end tag with no open element of that name is ignored.  ``script`` and
``style`` content is text, so card-like markup inside a script is not a card.
Entities in text and attribute values are decoded.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)

# Class of a product card element and of its price and availability elements.
CARD_CLASS = "product_pod"
PRICE_CLASS = "price_color"
AVAILABILITY_CLASS = "availability"
STAR_RATING_CLASS = "star-rating"

_TOKENS = re.compile(r"\S+")


class Element:
    # No link to the parent: a tree without cycles is freed as soon as its page is done.
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []

    def classes(self) -> list[str]:
        return _TOKENS.findall(self.attrs.get("class") or "")

    def descendants(self):
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Element):
                yield node
                stack.extend(reversed(node.children))

    def find(self, predicate) -> Element | None:
        return next((e for e in self.descendants() if predicate(e)), None)

    def text(self) -> str:
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", {})
        self.open: list[Element] = [self.root]

    def handle_starttag(self, tag, attrs):
        # A repeated attribute keeps its last value; a bare attribute is "".
        values = {name: "" if value is None else value for name, value in attrs}
        el = Element(tag, values)
        self.open[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.open.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.open.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_document(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def rating_word(class_text: str | None) -> str | None:
    """Second class token with ``star-rating`` removed and white space
    stripped; None with fewer than two tokens."""
    if class_text is None:
        return None
    tokens = class_text.split()
    if len(tokens) < 2:
        return None
    return tokens[1].replace(STAR_RATING_CLASS, "").strip()


def card_fields(card: Element) -> dict:
    """Fields of one card; ``complete`` is False when any is missing.

    One walk over the card finds the first ``h3``, the first ``p`` and the
    first elements with the price and availability classes.
    """
    h3 = first_p = price = avail = None
    for e in card.descendants():
        if h3 is None and e.tag == "h3":
            h3 = e
        if first_p is None and e.tag == "p":
            first_p = e
        if (price is None or avail is None) and "class" in e.attrs:
            classes = e.classes()
            if price is None and PRICE_CLASS in classes:
                price = e
            if avail is None and AVAILABILITY_CLASS in classes:
                avail = e
        if h3 is not None and first_p is not None and price is not None and avail is not None:
            break
    link = h3.find(lambda e: e.tag == "a") if h3 is not None else None
    class_text = first_p.attrs.get("class") if first_p is not None else None
    out = {
        "title": link.attrs.get("title") if link is not None else None,
        "price": price.text() if price is not None else None,
        "availability": avail.text().strip() if avail is not None else None,
        "rating": rating_word(class_text),
        "product_page_url": link.attrs.get("href") if link is not None else None,
        "class_text": class_text,
    }
    out["complete"] = all(
        out[k] is not None for k in ("title", "price", "availability", "rating", "product_page_url")
    )
    return out


def page_cards(html: str | None) -> list[dict]:
    """Every card of a page in document order (complete or not); a page
    without HTML has none."""
    if html is None:
        return []
    root = parse_document(html)
    cards = [e for e in root.descendants() if e.tag == "article" and CARD_CLASS in e.classes()]
    return [dict(card_fields(c), card_no=i) for i, c in enumerate(cards, start=1)]
