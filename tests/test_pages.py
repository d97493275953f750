"""Product cards and the per-crawl cut-off on hand-written listing pages."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa

from folio.sources.html_cards import page_cards


def card(title="T", href="catalogue/t/index.html", price="£1.00", avail="In stock", rating_class="star-rating One",
         extra=""):
    t = f' title="{title}"' if title is not None else ""
    p = f'<p class="price_color">{price}</p>' if price is not None else ""
    a = f'<p class="availability">\n  <i></i> {avail}  </p>' if avail is not None else ""
    r = f'<p class="{rating_class}"></p>' if rating_class is not None else "<p>no class</p>"
    return f'<article class="product_pod">{r}<h3><a href="{href}"{t}>{title}</a></h3>{p}{a}{extra}</article>'


def page(*cards, head=""):
    return f"<html><head>{head}</head><body><ol>" + "".join(f"<li>{c}" for c in cards) + "</ol></body></html>"


def test_fields_and_entities():
    html = page(card(title="Tom &amp; Jerry&#39;s &quot;Hat&quot;", price="Â£12.50 ", avail="In stock"))
    (c,) = page_cards(html)
    assert c["title"] == "Tom & Jerry's \"Hat\""
    assert c["price"] == "Â£12.50 "
    assert c["availability"] == "In stock"
    assert c["rating"] == "One"
    assert c["product_page_url"] == "catalogue/t/index.html"
    assert c["complete"]


def test_incomplete_cards_dropped_siblings_kept():
    html = page(
        card(title=None),
        card(price=None),
        card(avail=None),
        card(rating_class="badge"),
        card(rating_class=None),
        card(title="ok"),
    )
    cards = page_cards(html)
    assert [c["complete"] for c in cards] == [False, False, False, False, False, True]
    assert cards[3]["class_text"] == "badge" and cards[4]["class_text"] is None


def test_script_markup_and_stray_price_are_not_cards():
    script = '<script>var t = "<article class=\\"product_pod\\"><p class=\\"price_color\\">£0</p></article>";</script>'
    html = page(card(title="real"), head=script) + '<p class="price_color">£9.99</p>'
    cards = page_cards(html)
    assert [c["title"] for c in cards] == ["real"]


def test_unclosed_tags_and_nested_text():
    html = (
        '<div><ul><li>a<li>b</ul><article class="x product_pod"><p class="star-rating  Two  extra">'
        '<h3><a title="Unclosed" href="u">U</a></h3><div class="price_color">£<b>3</b>.00</div>'
        '<p class="availability">Only <b>2</b> left<br></p></article>'
    )
    (c,) = page_cards(html)
    assert c["title"] == "Unclosed"
    assert c["price"] == "£3.00"
    assert c["availability"] == "Only 2 left"
    assert c["rating"] == "Two"


def test_repeated_and_bare_attributes():
    html = (
        '<article class="product_pod"><p class="star-rating Four"></p>'
        '<h3><a href="first" href="second" title="One" title="Two" hidden>x</a></h3>'
        '<span class="price_color">£2</span><p class="availability">ok</p></article>'
    )
    (c,) = page_cards(html)
    assert (c["title"], c["product_page_url"]) == ("Two", "second")


def test_null_page_has_no_cards():
    assert page_cards(None) == []


PAGES_SCHEMA = "page_id bigint, crawl_id bigint, page_no int, crawl_date date, url string, status int, html string"
DAY = dt.date(2025, 6, 1)


def _pages(spark):
    good = page(card(title="a"), card(title="b"), card(price=None))
    only_bad = page(card(avail=None))
    rows = [
        # crawl 1: page 2 failed, page 4 loads without complete cards, page 5 still has cards
        (1, 1, 1, DAY, "u1", 200, good),
        (2, 1, 2, DAY, "u2", 500, None),
        (3, 1, 3, DAY, "u3", 200, good),
        (4, 1, 4, DAY, "u4", 200, only_bad),
        (5, 1, 5, DAY, "u5", 200, good),
        # crawl 2: no empty page
        (6, 2, 1, DAY, "u6", 200, good),
        (7, 2, 2, DAY, "u7", 200, good),
        # crawl 3: the first page is empty, so the crawl fails
        (8, 3, 1, DAY, "u8", 200, page()),
        (9, 3, 2, DAY, "u9", 200, good),
        # beyond the listing's last page
        (10, 2, 51, DAY, "u10", 200, good),
    ]
    return spark.createDataFrame(rows, PAGES_SCHEMA), rows
