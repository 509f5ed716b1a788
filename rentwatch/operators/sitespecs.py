"""Site specs: how each layout's pages turn into raw card and detail fields.

A spec only *locates* text and links in a page; it returns raw strings
(collapsed text, hrefs as written). All cleaning, parsing, link resolution
and filtering happens afterwards in native Spark expressions
(``rentwatch.operators.extract``).

Each list spec maps a parsed page to a list of dicts with the keys of
``CARD_FIELDS``; each detail spec maps a page to one dict with the keys of
``DETAIL_FIELDS``. Users add a site by registering their own pair of
functions under a new type name (``register_site``).
"""

from __future__ import annotations

import re
from typing import Callable, NamedTuple

from rentwatch.functions.layouts import TYPE_NAMES
from rentwatch.operators.html_dom import Node, collapse, select, select_one, text_of

CARD_FIELDS = (
    "ordinal", "address", "link", "city", "price", "area", "badge", "card_ref", "slug_city", "keep",
)
DETAIL_FIELDS = ("address", "city", "price", "area", "title", "specs", "locality_meta")

AREA_NUM = re.compile(r"(\d+)\s*(?:m²|m2)")
AREA_NUM_ZONNENBERG = re.compile(r"(\d+)\s*(?:m²|m2|㎡)")
PRICE_LIKE = re.compile(r"€|euro|EUR|(?i:prijs)")


def _card(**kw) -> dict:
    d = dict.fromkeys(CARD_FIELDS)
    d.update(kw)
    if d["keep"] is None:
        d["keep"] = True
    return d


def _href(n):
    return None if n is None else n.get("href")


def _first_href(*nodes):
    for n in nodes:
        h = _href(n)
        if h is not None:
            return h
    return None


def _stripped_join(n: Node | None) -> str | None:
    """Text fragments each trimmed and joined with no separator."""
    if n is None:
        return None
    return "".join(s.strip() for s in n.strings())


def _labelled(pairs) -> str | None:
    """Value of the first (label, value) whose label mentions Woonoppervlakte and value is not blank."""
    for label, value in pairs:
        if label is not None and "Woonoppervlakte" in label and value is not None and value.strip():
            return value
    return None


# ------------------------------------------------------------------ list pages
#
# A list spec is a pair: the card elements of a page in document order, and
# the raw fields of one card. The job reads each card on its own, so a card
# that fails is skipped (and reported) while the rest of its page is kept.


class ListSpec(NamedTuple):
    cards: Callable[[Node], list]
    card: Callable[[Node], dict]


def vdbunt_card(c: Node) -> dict:
    a = select_one(c, "a.aanbodEntryLink")
    href = _href(a)
    return _card(
        keep=a is not None,
        address=text_of(c, "h3.street-address"),
        city=text_of(c, "span.locality"),
        area=text_of(c, "span.kenmerk.woonoppervlakte span.kenmerkValue"),
        price=text_of(c, "span.kenmerk.huurprijs span.kenmerkValue"),
        link=href if href is not None else "",
    )


def pararius_cards(doc: Node) -> list:
    return select(doc, "ul.search-list li.search-list__item--listing") or select(doc, "section.listing-search-item")


def pararius_card(c: Node) -> dict:
    t = select_one(c, ".listing-search-item__link--title")
    area = text_of(c, ".listing-search-item__features .surface")
    if not area:
        area = text_of(c, ".illustrated-features__item--surface-area")
    return _card(
        address=None if t is None else collapse(t.text()),
        link=_href(t),
        city=text_of(c, ".listing-search-item__sub-title"),
        price=text_of(c, ".listing-search-item__price"),
        area=area,
    )


def zonnenberg_card(c: Node) -> dict:
    link = None
    for n in c.elements():
        h = n.get("href")
        if h is not None and "woningaanbod/huur/" in h and "/page/" not in h:
            link = h
            break
    if link is None:
        link = _href(c.parent if c.parent is not None and c.parent.tag == "a" else None)
    return _card(
        address=text_of(c, "h4"),
        city=text_of(c, "span.d-block.place"),
        price=text_of(c, "span.price"),
        area=text_of(c, "span.dimension"),
        link=link,
        card_ref=c.get("id"),
    )


def ditters_cards(doc: Node) -> list:
    return select(doc, "div.aanbod-list__inner.product-starters-template-row-link") or select(
        doc, 'div[class*="template-row-link"]'
    )


def ditters_card(c: Node) -> dict:
    area = None
    for s in select(c, "div.metadata-item span"):
        t = collapse(s.text())
        if "m²" in t or "m2" in t:
            area = t
            break
    link = c.get("href")
    if link is None:
        link = _first_href(*select(c, "a")[:1])
    return _card(
        address=text_of(c, "h4.title"),
        city=text_of(c, "div.UITextArea.element-content span"),
        price=text_of(c, "div.UILabelPrice.element-content span"),
        area=area,
        link=link,
        slug_city=text_of(c, "span.city"),
    )


def interhouse_card(c: Node) -> dict:
    pairs = []
    for item in select(c, "div.c-result-item__data-table-item"):
        h = select_one(item, "p.c-result-item__data-header")
        v = select_one(item, "p.c-result-item__data-value")
        pairs.append((None if h is None else h.text(), _stripped_join(v)))
    anchors = select(c, "a")
    link = _first_href(
        select_one(c, "div.c-result-item__button-wrapper a"),
        select_one(c, "a.c-button"),
        anchors[0] if anchors else None,
    )
    return _card(
        address=text_of(c, "span.c-result-item__title-address"),
        city=text_of(c, "p.c-result-item__location-label"),
        price=text_of(c, "p.c-result-item__price-label"),
        area=_labelled(pairs),
        link=link,
    )


def vastgoednederland_card(c: Node) -> dict:
    a = select_one(c, "a.propertyLink")
    fig = None if a is None else select_one(a, "figure.property")
    if a is None or a.get("href") is None or fig is None:
        return _card(keep=False)
    return _card(
        address=text_of(fig, "figcaption span.street"),
        city=text_of(fig, "figcaption span.city"),
        price=text_of(fig, "figcaption span.price"),
        area=text_of(fig, "figcaption div.bottom ul li:first-child"),
        link=a.get("href"),
    )


def vbt_card(c: Node) -> dict:
    rows = []
    for tr in select(c, "table tr"):
        label = select_one(tr, "td:first-child")
        value = select_one(tr, "td:nth-child(2)")
        rows.append((None if label is None else label.text(), None if value is None else collapse(value.text())))
    return _card(
        address=text_of(c, "span.normal"),
        city=text_of(c, "div.items > div:first-child"),
        price=text_of(c, "div.price"),
        area=_labelled(rows),
        badge=text_of(c, "span.status.rentinuse"),
        link=c.get("href"),
    )


def nederwoon_card(c: Node) -> dict:
    a = select_one(c, "h2.heading-sm a.see-page-button")
    name = None if a is None else collapse(a.text())
    area = None
    for li in select(c, "ul li"):
        t = li.text()
        if "woonoppervlakte" in t.lower() and "m²" in t:
            area = collapse(t)
            break
    return _card(
        keep=a is not None and a.get("href") is not None and bool(name),
        address=name,
        link=_href(a),
        city=text_of(c, "p.color-medium.fixed-lh"),
        price=text_of(c, "p.heading-md.text-regular.color-primary"),
        area=area,
    )


def _all(selector: str):
    return lambda doc: select(doc, selector)


# Card elements and card readers of the eight layouts.
LIST_SPECS = {
    "vdbunt": ListSpec(_all("li.al2woning.aanbodEntry"), vdbunt_card),
    "pararius": ListSpec(pararius_cards, pararius_card),
    "zonnenberg": ListSpec(_all("article"), zonnenberg_card),
    "ditters": ListSpec(ditters_cards, ditters_card),
    "interhouse": ListSpec(_all("div.c-result-item.building-result"), interhouse_card),
    "vastgoednederland": ListSpec(_all("div.col-12.col-sm-6.col-lg-4"), vastgoednederland_card),
    "vbt": ListSpec(_all("a.property"), vbt_card),
    "nederwoon": ListSpec(_all("div.location"), nederwoon_card),
}


def read_cards(spec, doc: Node):
    """(ordinal, fields, error) per card of a page.

    A ``ListSpec`` is read card by card, so one failing card gives an error
    and the others are kept; a plain function of the page (a user's spec)
    gives its cards as they are.
    """
    if isinstance(spec, ListSpec):
        for i, node in enumerate(spec.cards(doc)):
            try:
                yield i, spec.card(node), None
            except Exception as e:
                yield i, None, f"{type(e).__name__}: {e}"
    else:
        for i, fields in enumerate(spec(doc)):
            yield fields.get("ordinal", i), fields, None


# ------------------------------------------------------------------ detail pages


def _detail(**kw) -> dict:
    d = dict.fromkeys(DETAIL_FIELDS)
    d.update(kw)
    return d


def _first_with(doc: Node, sel: str, pred) -> str | None:
    for n in select(doc, sel):
        t = collapse(n.text())
        if t and pred(t):
            return t
    return None


def _area_num(t: str | None, rx=AREA_NUM, sep="") -> str | None:
    if t is None:
        return None
    m = rx.search(t)
    return None if m is None else f"{m.group(1)}{sep}m²"


def detail_vdbunt(doc: Node) -> dict:
    return _detail(
        address=text_of(doc, "h1.street-address, h1.obj-address"),
        city=text_of(doc, "span.locality"),
        price=text_of(doc, ".kenmerk.huurprijs .kenmerkValue, .obj-kenmerken.first .huurprijs .rechts"),
        area=text_of(doc, ".kenmerk.woonoppervlakte .kenmerkValue, .obj-kenmerken .woonoppervlakte .rechts"),
    )


def detail_pararius(doc: Node) -> dict:
    area = _first_with(doc, "ul.listing-features li", lambda t: "Woonoppervlakte" in t)
    return _detail(
        address=text_of(doc, "h1.listing-detail-summary__title"),
        city=text_of(doc, "div.listing-detail-summary__location"),
        price=text_of(doc, "span.listing-detail-summary__price"),
        area=area,
    )


def detail_zonnenberg(doc: Node) -> dict:
    area = text_of(doc, "span.dimension")
    if not area:
        t = _first_with(
            doc, "span, div",
            lambda t: AREA_NUM_ZONNENBERG.search(t) is not None and PRICE_LIKE.search(t) is None,
        )
        area = _area_num(t, AREA_NUM_ZONNENBERG)
    meta = select_one(doc, 'meta[property="og:locality"]')
    return _detail(
        address=text_of(doc, "h1.property-title, h1, .object-title, .address, .property-address"),
        city=text_of(doc, "span.d-block.place"),
        locality_meta=None if meta is None else collapse(meta.get("content")),
        price=text_of(doc, "span.price"),
        area=area,
    )


def detail_ditters(doc: Node) -> dict:
    t = _first_with(
        doc, "div.metadata-item span, div.specifications div, div.kenmerk",
        lambda t: "oppervlakte" in t.lower() and AREA_NUM.search(t) is not None,
    ) or _first_with(doc, "span, div", lambda t: AREA_NUM.search(t) is not None)
    return _detail(
        address=text_of(doc, "h1.title, h1.property-title, h3.title"),
        city=text_of(doc, "span.city, div.city span"),
        price=text_of(doc, "span.price, div.price span, div.UILabelPrice span"),
        area=_area_num(t),
    )


def detail_interhouse(doc: Node) -> dict:
    pairs = []
    for item in select(doc, "div.c-listing-specs div.c-listing-specs__item"):
        l = select_one(item, "p.c-listing-specs__label")
        v = select_one(item, "p.c-listing-specs__value")
        pairs.append((None if l is None else l.text(), _stripped_join(v)))
    area = _labelled(pairs)
    if area is None:
        area = _area_num(_first_with(doc, "p, div, span", lambda t: AREA_NUM.search(t) is not None))
    return _detail(
        address=text_of(doc, "h1.c-listing-heading__address-part"),
        city=text_of(doc, "p.c-listing-heading__location-label"),
        price=text_of(doc, "p.c-listing-heading__price-label"),
        area=area,
    )


def detail_nederwoon(doc: Node) -> dict:
    t = _first_with(
        doc, "ul li, .property-details li, .kenmerken li",
        lambda t: "woonoppervlakte" in t.lower() and AREA_NUM.search(t) is not None,
    )
    return _detail(
        address=text_of(doc, "h1, h2.heading-sm"),
        city=text_of(doc, "p.color-medium.fixed-lh"),
        price=text_of(doc, "p.heading-md.text-regular.color-primary"),
        area=_area_num(t, sep=" "),
    )


def spec_rows(doc: Node) -> list[tuple[str, str]]:
    """(key, value) per 'div.specs table tr' row with both a th and a td."""
    out = []
    for tr in select(doc, "div.specs table tr"):
        th = select_one(tr, "th")
        td = select_one(tr, "td")
        if th is None or td is None:
            continue
        out.append(("_".join(th.text().strip().lower().split(" ")), td.text().strip()))
    return out


def detail_vbt(doc: Node) -> dict:
    return _detail(title=text_of(doc, "h1"), specs=spec_rows(doc))


def detail_vastgoednederland(doc: Node) -> dict:
    return _detail()


DETAIL_SPECS = {
    "vdbunt": detail_vdbunt,
    "pararius": detail_pararius,
    "zonnenberg": detail_zonnenberg,
    "ditters": detail_ditters,
    "interhouse": detail_interhouse,
    "nederwoon": detail_nederwoon,
    "vbt": detail_vbt,
    "vastgoednederland": detail_vastgoednederland,
}


def register_site(layout: str, list_spec=None, detail_spec=None) -> None:
    """Add a user-supplied site: page-to-cards and page-to-record functions.

    ``list_spec`` is a ``ListSpec`` (card elements, one card's fields) or a
    function of a parsed page (``html_dom.Node``) returning card dicts with
    the keys of ``CARD_FIELDS``; ``detail_spec`` returns one dict with the
    keys of ``DETAIL_FIELDS``. The same extraction job and cleaning
    expressions then apply. The specs travel with the job's task functions.
    Sources whose type name is ``layout`` are dispatched to it from then on.
    """
    TYPE_NAMES.setdefault(layout.lower(), (layout.lower(), None))
    layout = layout.lower()
    if list_spec is not None:
        LIST_SPECS[layout] = list_spec
    if detail_spec is not None:
        DETAIL_SPECS[layout] = detail_spec
