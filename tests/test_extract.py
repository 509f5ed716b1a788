"""Extraction from hand-written list and detail pages, one layout at a time.

Every page, address and host here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rentwatch.operators import extract as ex
from rentwatch.operators.html_dom import parse, select, text_of
from rentwatch.plans.page_jobs import CUSTOM_SITES
from rentwatch.sources.tables import SCHEMAS

RUN = dt.datetime(2024, 3, 4, 10, 0)
LANDED = dt.datetime(2024, 3, 4, 10, 0, 5)

PAGES = {
    "vdbunt": """<html><body><ul>
<li class="al2woning aanbodEntry"><a class="aanbodEntryLink" href="/huren/1/kade-1/"><h3 class="street-address">Kade&nbsp;1</h3>
<span class="locality"> Stad
</span><span class="kenmerk huurprijs"><span class="kenmerkValue">€ 1.250,- per maand</span></span>
<span class="kenmerk woonoppervlakte"><span class="kenmerkValue">80 m²</span></span></a></li>
<li class="al2woning aanbodEntry"><a class="aanbodEntryLink"><h3 class="street-address">Laan 2</h3></a></li>
<li class="al2woning aanbodEntry"><h3 class="street-address">Geen link 3</h3></li>
<li class="al2woning aanbodEntry"><a class="aanbodEntryLink" href="https://h.example/x"><h3 class="street-address">Afgekapt 4""",
    "pararius": """<html><body>
<section class="listing-search-item"><a class="listing-search-item__link--title" href="/huren/9">Straat 9</a>
<div class="listing-search-item__sub-title">3512 AG Stad (Centrum)</div>
<div class="listing-search-item__price">Transparant Meer informatie 12 x Meer informatie Sluiten € 975 per maand</div>
<li class="illustrated-features__item--surface-area">55 m²</li></section>
<section class="listing-search-item"><span class="listing-search-item__link--title">Zonder link</span></section>
</body></html>""",
    "zonnenberg": """<html><body>
<a href="https://h.example/woningaanbod/huur/5/"><article id="post-5"><h4>Hof 5</h4><span class="d-block place">3901 AB Dorp</span>
<span class="price">€ 800</span><span class="dimension">60 m²</span></article></a>
<article id="post-6"><h4>Hof 6</h4><a href="/relatief/6">x</a></article>
<article id="post-7"><h4>Hof 5</h4><a href="https://h.example/woningaanbod/huur/7/">dubbel</a></article>
<article><h4>Login</h4><a href="https://h.example/woningaanbod/huur/">x</a></article>
<article><h4>Pagina</h4><a href="https://h.example/woningaanbod/huur/page/2/">x</a></article>
<article><h4>Hof 9</h4><a href="/woningaanbod/huur/9/a/">x</a></article>
<article><h4> </h4><a href="https://h.example/woningaanbod/huur/10/">zonder adres</a></article>
<article><a href="https://h.example/woningaanbod/huur/11/">zonder kop</a></article>
</body></html>""",
    "ditters": """<html><body>
<div class="x template-row-link y"><h4 class="title">Lange Laan 4</h4><span class="city">De Klomp</span>
<div class="UITextArea element-content"><span>De Klomp</span></div>
<div class="metadata-item"><span>3 kamers</span></div><div class="metadata-item"><span>ca. 70 m2</span></div></div>
<div class="x template-row-link" href="/woning/8"><h4 class="title">Dorp 8</h4>
<div class="UILabelPrice element-content"><span>€ 1.100,-</span></div></div>
<div class="template-row-link"><span class="city">Stad</span></div>
</body></html>""",
    "interhouse": """<html><body>
<div class="c-result-item building-result"><span class="c-result-item__title-address">Gracht 3</span>
<p class="c-result-item__location-label">Stad</p><p class="c-result-item__price-label">€ 2.000</p>
<div class="c-result-item__data-table-item"><p class="c-result-item__data-header">Woonoppervlakte</p><p class="c-result-item__data-value">  </p></div>
<div class="c-result-item__data-table-item"><p class="c-result-item__data-header">Woonoppervlakte</p><p class="c-result-item__data-value">85 m<sup>2</sup></p></div>
<a class="c-button" href="/aanbod/3">Bekijk</a></div>
<div class="c-result-item building-result"><span class="c-result-item__title-address">Zonder stad</span></div>
</body></html>""",
    "vastgoednederland": """<html><body><div class="col-12 col-sm-6 col-lg-4"><a class="propertyLink" href="../woning/302/">
<figure class="property"><figcaption><span class="street">Weg 302</span><span class="city">Stad</span>
<span class="price">€ 800,- per maand</span><div class="bottom"><ul><li>icon-meter 25m²</li><li>2 kamers</li></ul></div>
</figcaption></figure></a></div>
<div class="col-12 col-sm-6 col-lg-4"><a class="propertyLink" href="/x"><span class="street">Zonder figuur</span></a></div>
</body></html>""",
    "vbt": """<html><body>
<a class="property" href="/woning/1"><span class="normal">Plein 1</span><div class="items"><div>Stad</div><div>Ander</div></div>
<div class="price">1.250,-</div><table><tr><td>Woonoppervlakte</td><td>85 mÂ²</td></tr></table></a>
<a class="property" href="/woning/2"><span class="normal">Plein 2</span><span class="status rentinuse">Verhuurd</span></a>
<a class="property" href="/woning/3"><span class="normal">Plein 3</span><table><tr><td>Woonoppervlakte</td><td>70</td></tr></table></a>
</body></html>""",
    "nederwoon": """<html><body>
<div class="location"><h2 class="heading-sm"><a class="see-page-button" href="/huren/stad/36852/kerkstraat/">Kerkstraat</a></h2>
<p class="color-medium fixed-lh">3829DS Hooglanderveen</p><p class="heading-md text-regular color-primary">€ 1.450,- p/m</p>
<ul><li>2 slaapkamers</li><li>Woonoppervlakte 111 m²</li></ul></div>
<div class="location"><h2 class="heading-sm"><a class="see-page-button">Geen href</a></h2></div>
</body></html>""",
}

SOURCES = {lay: (f"Bron {lay}", "InterHouse-Utrecht" if lay == "interhouse" else lay, f"https://{lay}.example/start/")
           for lay in PAGES}


@pytest.fixture(scope="module")
def extracted(spark):
    caps = [(RUN, SOURCES[lay][0], "list", 1, f"https://{lay}.example/p1", 200, html, LANDED) for lay, html in PAGES.items()]
    caps.append(caps[0])
    captures = spark.createDataFrame(caps, SCHEMAS["captures"])
    sources = spark.createDataFrame([(n, t, u, True) for n, t, u in SOURCES.values()], SCHEMAS["site_sources"])
    rows = ex.extract_cards(captures, sources).collect()
    out = {}
    for r in rows:
        out.setdefault(r["layout"], []).append(r)
    return {k: sorted(v, key=lambda r: r["position"]) for k, v in out.items()}


def fields(rows, *names):
    return [tuple(r[n] for n in names) for r in rows]


def test_vdbunt(extracted):
    got = fields(extracted["vdbunt"], "position", "address", "link", "city", "price", "area")
    assert got == [
        (1, "Kade 1", "https://vdbunt.example/huren/1/kade-1/", "Stad", 1250, "80 m²"),
        (2, "Laan 2", "https://vdbunt.example", None, 0, None),
        (3, "Afgekapt 4", "https://h.example/x", None, 0, None),
    ]


def test_pararius(extracted):
    got = fields(extracted["pararius"], "address", "link", "city", "price", "area")
    assert got == [
        ("Straat 9", "https://pararius.example/huren/9", "Stad", 975, "55 m²"),
        ("Zonder link", None, None, 0, None),
    ]


def test_zonnenberg(extracted):
    got = fields(extracted["zonnenberg"], "position", "address", "link", "city", "price")
    assert got == [
        (1, "Hof 5", "https://h.example/woningaanbod/huur/5/", "Dorp", 800),
        (2, "Hof 6", "https://zonnenberg.example/woningaanbod/huur/6/", None, 0),
        (3, "Hof 9", "https://zonnenberg.example/woningaanbod/huur/9/a/", None, 0),
        (4, None, "https://h.example/woningaanbod/huur/11/", None, 0),
    ]


def test_ditters(extracted):
    got = fields(extracted["ditters"], "address", "link", "city", "price", "area")
    assert got == [
        ("Lange Laan 4", "https://ditters.example/woningaanbod/de klomp-lange-laan-4/", "De Klomp", None, "ca. 70 m2"),
        ("Dorp 8", "https://ditters.example/woning/8", None, 1100, None),
    ]


def test_interhouse(extracted):
    got = fields(extracted["interhouse"], "address", "link", "city", "price", "area")
    assert got == [("Gracht 3", "https://interhouse.example/aanbod/3", "Stad", 2000, "85 m2")]


def test_vastgoednederland(extracted):
    got = fields(extracted["vastgoednederland"], "address", "link", "city", "price", "area")
    assert got == [("Weg 302", "../woning/302/", "Stad", 800, "25m²")]


def test_vbt(extracted):
    got = fields(extracted["vbt"], "position", "address", "city", "price", "area")
    assert got == [(1, "Plein 1", "Stad", 1250, "85 m²"), (2, "Plein 3", None, None, "70 m²")]


def test_nederwoon(extracted):
    got = fields(extracted["nederwoon"], "address", "link", "city", "price", "area")
    assert got == [("Kerkstraat (36852)", "https://nederwoon.example/huren/stad/36852/kerkstraat/", "Hooglanderveen",
                    1450, "111 m²")]


def test_repeated_delivery_counts_once(extracted):
    assert len(extracted["vdbunt"]) == 3


def test_details_and_spec_map(spark):
    vbt = ("<html><body><h1> Plein  1 </h1><div class='specs'><table><tr><th>Huur prijs</th><td> € 900 </td></tr>"
           "<tr><th>Kamers</th><td>2</td></tr><tr><th>huur prijs</th><td>€ 950</td></tr><tr><td>los</td></tr></table></div></body></html>")
    zon = ("<html><head><meta property='og:locality' content='Dorp'></head><body><h1>Hof 5, 3901 AB Dorp</h1>"
           "<span class='price'>€ 800</span><span>Woonoppervlakte 60 m²</span></body></html>")
    caps = [
        (RUN, "V", "detail", None, "https://v.example/1", 200, vbt, LANDED),
        (RUN, "Z", "detail", None, "https://z.example/5", 200, zon, LANDED),
        (RUN, "Z", "detail", None, "https://z.example/6", 404, None, LANDED),
    ]
    captures = spark.createDataFrame(caps, SCHEMAS["captures"])
    sources = spark.createDataFrame([("V", "vbt", "https://v.example/", True), ("Z", "zonnenberg", "https://z.example/", True)],
                                    SCHEMAS["site_sources"])
    rows = {r["link"]: r for r in ex.extract_details(captures, sources).collect()}
    assert rows["https://v.example/1"]["title"] == "Plein 1"
    assert rows["https://v.example/1"]["specs"] == {"huur_prijs": "€ 950", "kamers": "2"}
    z = rows["https://z.example/5"]
    assert (z["address"], z["city"], z["price"], z["area"]) == ("Hof 5, 3901 AB Dorp", "Dorp", 800, "60m²")
    failed = rows["https://z.example/6"]
    assert failed["address"] is None and failed["price"] is None and failed["status"] == 404


def test_custom_site_spec(spark):
    page = PAGES["vastgoednederland"]
    captures = spark.createDataFrame([(RUN, "Portaal", "list", 1, "https://p.example/", 200, page, LANDED)], SCHEMAS["captures"])
    sources = spark.createDataFrame([("Portaal", "HuurZone", "https://p.example/", True)], SCHEMAS["site_sources"])
    assert ex.extract_cards(captures, sources).count() == 0
    rows = ex.extract_cards(captures, sources, custom=CUSTOM_SITES).collect()
    assert [(r["layout"], r["address"], r["link"], r["price"], r["area"]) for r in rows] == [
        ("huurzone", "Weg 302", "https://p.example/woning/302/", 800, "25m²")]


def test_dom_tolerates_broken_markup():
    doc = parse("<div class='a'><p>een<b>twee</p><script>var s='</p>';</script><!-- x --><p>drie &amp; vier")
    assert [text_of(p, "b") for p in select(doc, "p")][:1] == ["twee"]
    assert text_of(doc, "div.a") == "eentweedrie & vier"


def test_sql_table_function_matches_job(spark):
    ex.register_sql_functions(spark, custom=CUSTOM_SITES)
    pages = spark.createDataFrame([(lay, html) for lay, html in PAGES.items()] + [("huurzone", PAGES["vastgoednederland"])],
                                  "layout string, html string")
    pages.createOrReplaceTempView("test_pages")
    got = spark.sql(
        "SELECT p.layout, c.ordinal, c.address, c.link, c.keep FROM test_pages p, LATERAL site_cards(p.layout, p.html) c"
    ).collect()
    by_layout = {}
    for r in got:
        by_layout.setdefault(r["layout"], []).append((r["ordinal"], r["address"], r["link"], r["keep"]))
    assert [a for _, a, _, k in sorted(by_layout["vdbunt"]) if k] == ["Kade 1", "Laan 2", "Afgekapt 4"]
    assert [a for _, a, _, _ in by_layout["huurzone"]] == ["Weg 302"]
    assert "unknown" not in by_layout


def test_union_is_the_bag_of_the_eight_layouts(spark, data_root):
    from rentwatch.plans import page_jobs
    from tests.conftest import bag, folder

    base = folder(data_root, "sf0.01")
    union = page_jobs.union_sources(spark, base)
    total = 0
    for layout in ["vdbunt", "pararius", "zonnenberg", "ditters", "interhouse", "vastgoednederland", "vbt", "nederwoon"]:
        part = getattr(page_jobs, f"extract_{layout}")(spark, base).collect()
        assert bag(part) == bag(union.where(f"layout = '{layout}'").drop("layout").collect())
        total += len(part)
    assert union.count() == total > 0


def test_saved_html_files_as_captures(spark, tmp_path):
    from rentwatch.sources.files import read_html_files

    folder = tmp_path / "crawl" / "run1"
    folder.mkdir(parents=True)
    (folder / "page-1.html").write_text(PAGES["vbt"], encoding="utf-8")
    # a made-up damaged file: invalid UTF-8 bytes inside otherwise readable markup
    (folder / "page-2.html").write_bytes(PAGES["vbt"].replace("Plein 3", "Plein 4").encode("utf-8") + b"\xff\xfe")
    (folder / "notes.txt").write_text("not a page", encoding="utf-8")
    run = dt.datetime(2024, 3, 4, 10, 0)
    caps = read_html_files(spark, str(tmp_path / "crawl"), "Bron vbt", run_ts=run)
    assert sorted(r["page_num"] for r in caps.collect()) == [1, 2]
    sources = spark.createDataFrame([("Bron vbt", "vbt", "https://vbt.example/", True)], SCHEMAS["site_sources"])
    cards = ex.extract_cards(caps, sources).collect()
    assert sorted((r["page_num"], r["address"]) for r in cards) == [
        (1, "Plein 1"), (1, "Plein 3"), (2, "Plein 1"), (2, "Plein 4")]
    assert all(r["run_ts"] == run for r in cards)


def test_a_bad_card_is_skipped_and_reported(spark):
    from rentwatch.operators import sitespecs

    def strict_card(node):
        # made-up failure: a reader that cannot handle one of the cards
        if "Plein 2" in node.text():
            raise ValueError("unreadable card")
        return sitespecs.vbt_card(node)

    custom = {"strict": (sitespecs.ListSpec(lambda doc: select(doc, "a.property"), strict_card), None)}
    captures = spark.createDataFrame([(RUN, "Streng", "list", 1, "https://s.example/", 200, PAGES["vbt"], LANDED)],
                                     SCHEMAS["captures"])
    sources = spark.createDataFrame([("Streng", "strict", "https://s.example/", True)], SCHEMAS["site_sources"])
    raw = ex.raw_cards_from_pages(ex.usable_pages(captures, sources), sources, custom=custom)
    cards = ex.finish_cards(raw).collect()
    assert sorted(r["address"] for r in cards) == ["Plein 1", "Plein 3"]
    errors = ex.extraction_errors(raw).collect()
    assert [e["message"] for e in errors] == ["card: ValueError: unreadable card"]
