"""Literal cases for the cleaning functions, and their plans staying JVM-side."""

from __future__ import annotations

import datetime as dt
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentwatch.functions import links as L
from rentwatch.functions import text as T


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


PRICES = [
    ("€ 1.250,- per maand", 1250),
    ("€ 1.250,50", 1250),
    ("1,250", 1250),
    ("950,5", 950),
    ("Prijs op aanvraag", 0),
    ("N/A", 0),
    ("", 0),
    (None, 0),
    ("2 kamers € 900", 2),
    ("€ 1 250", 1),
    ("€ 1250", 125),
    ("€ 950.00", 95000),
    ("1,250.50", 125050),
    ("1,250,50", 125050),
]


def test_parse_price_literal_cases(spark):
    got = one_col(spark, [p for p, _ in PRICES], T.parse_price)
    assert got == [want for _, want in PRICES]


def test_parse_price_corrected(spark):
    cases = [("€ 1250", 1250), ("€ 950.00", 950), ("1,250.50", 1250), ("€ 1.250,- per maand", 1250),
             ("€ 1.250,50", 1250), ("950,5", 950), ("2 kamers € 900", 2), (None, 0), ("geen", 0)]
    assert one_col(spark, [c for c, _ in cases], T.parse_price_corrected) == [w for _, w in cases]


def test_clean_text(spark):
    got = one_col(spark, ["\ta b\n", "   ", None, "x  y\x1c\x85z", "  A  b "], T.clean_text)
    assert got == ["a b", None, None, "x y z", "A b"]


def test_clean_text_is_idempotent(spark):
    vals = ["\ta  b\n", " x ", "　y　"]
    once = one_col(spark, vals, T.clean_text)
    assert one_col(spark, once, T.clean_text) == once


def test_repair_text(spark):
    got = one_col(spark, ["85 mÂ²", "85m&sup2;", "€&nbsp;950", "â\u0082¬Â 700", "   ", None, "12 m2"], T.repair_text)
    assert got == ["85", "85m²", "€ 950", "€ 700", "", "", "12 m²"]


def test_banner_then_price(spark):
    text = "Transparant Meer informatie 12 x Meer informatie Sluiten € 975"
    assert one_col(spark, [text], T.clean_price_text) == ["€ 975"]
    assert one_col(spark, [text], lambda c: T.parse_price(T.clean_price_text(c))) == [975]


@pytest.mark.parametrize(
    "layout,text,want",
    [
        ("pararius", "3512 AG Utrecht (Domplein, Neude, Janskerkhof)", "Utrecht"),
        ("pararius", "1234AB Amsterdam (Centrum)", "Amsterdam"),
        ("pararius", "9876 ZX Groningen", "Groningen"),
        ("pararius", "Utrecht (Binnenstad)", "Utrecht"),
        ("nederwoon", "3829DS Hooglanderveen", "Hooglanderveen"),
        ("nederwoon", "3829DS", None),
        ("zonnenberg", "3901 AB", ""),
        ("other", " 3901 AB  Plaats ", "3901 AB Plaats"),
    ],
)
def test_parse_city(spark, layout, text, want):
    df = spark.createDataFrame([(text, layout)], "c string, l string")
    assert df.select(T.parse_city("c", "l")).first()[0] == want


@pytest.mark.parametrize(
    "layout,text,want",
    [
        ("vbt", "85 mÂ²", "85 m²"),
        ("vastgoednederland", "icon-meter 120m²", "120m²"),
        ("interhouse", "85 m<sup>2</sup>", "85 m2"),
        ("pararius", "Woonoppervlakte 70 m²", "70 m²"),
        ("vbt", None, None),
        ("other", "  90  m² ", "90 m²"),
    ],
)
def test_normalize_area(spark, layout, text, want):
    df = spark.createDataFrame([(text, layout)], "a string, l string")
    assert df.select(T.normalize_area("a", "l")).first()[0] == want


def test_format_price(spark):
    assert one_col(spark, [1250, 950, 95000, 0, None, 1234567], T.format_price, "bigint") == [
        "€ 1.250 p/m", "€ 950 p/m", "€ 95.000 p/m", "Onbekend", "Onbekend", "€ 1.234.567 p/m",
    ]


def test_local_run_time(spark):
    ts = dt.datetime(2024, 7, 1, 22, 30, 59)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    r = df.select(T.local_run_text("t"), T.run_date("t")).first()
    assert r[0] == "02-07-2024 00:30"
    assert r[1] == dt.date(2024, 7, 2)


def test_stable_id_is_md5_prefix(spark):
    import hashlib

    name = "Makelaar Één"  # made-up broker name for the test
    want = int(hashlib.md5(name.encode("utf-8")).hexdigest()[:15], 16)
    assert one_col(spark, [name], T.stable_id) == [want]


def test_links(spark):
    root = "https://h.example"
    df = spark.createDataFrame(
        [("De Klomp", "Lange Laan 4", None, "ditters", "", root),
         (None, None, "post-77", "zonnenberg", "/rel/link", root),
         (None, None, "post-7x", "zonnenberg", None, root)],
        "city string, address string, card_ref string, layout string, link string, root string",
    )
    got = [r[0] for r in df.select(L.synthesize_link("link", "city", "address", "card_ref", "layout", "root")).collect()]
    assert got == [root + "/woningaanbod/de klomp-lange-laan-4/", root + "/woningaanbod/huur/77/", None]
    q = spark.createDataFrame([("Kerkstraat", "/huur/36852/kerkstraat"), ("Plein 1", "/huur/x/")], "a string, l string")
    assert [r[0] for r in q.select(L.qualify_address("a", "l")).collect()] == ["Kerkstraat (36852)", "Plein 1"]


HREFS = ["", "/p", "p", "?q=1", "#f", "./a/../b", "../../x", "//other.example/p", "https://x.example/a",
         "a/./b/../c/", "/a/b/..", "/./", "mailto:x@y", "/é/ü?ä=1", "a?b/../c", "..", "."]


def test_resolve_link_matches_urljoin(spark):
    root = "https://h.example"
    df = spark.createDataFrame([(h,) for h in HREFS], "h string")
    got = [r[0] for r in df.select(L.resolve_link(F.col("h"), F.lit(root))).collect()]
    assert got == [urljoin(root, h) for h in HREFS]


# urljoin also drops the empty inner segments of paths that start with '/',
# which are kept here, so the property leaves them out of such paths.
segment = st.sampled_from(["a", "b", ".", "..", "x y", "ü"])


@settings(max_examples=40, deadline=None)
@given(st.lists(segment, min_size=1, max_size=6), st.booleans())
def test_resolve_link_property(spark, segs, absolute):
    href = ("/" if absolute else "") + "/".join(segs)
    if href.startswith("//"):
        return
    root = "https://h.example"
    got = spark.createDataFrame([(href,)], "h string").select(L.resolve_link(F.col("h"), F.lit(root))).first()[0]
    assert got == urljoin(root, href)


def test_resolve_link_drops_empty_inner_segments_of_relative_paths_only(spark):
    hrefs = ["a//b", "/a//b", "a//b/../c", "a///", "./b//c?d//e", "/a//b/../c"]
    got = spark.createDataFrame([(h,) for h in hrefs], "h string").select(L.resolve_link(F.col("h"), F.lit("https://h.example")))
    assert [r[0].removeprefix("https://h.example") for r in got.collect()] == [
        "/a/b", "/a//b", "/a/c", "/a/", "/b/c?d//e", "/a//c"]


def test_cleaning_plan_has_no_python(spark):
    df = spark.createDataFrame([("€ 1.250", "a", "/x")], "p string, a string, l string")
    out = df.select(T.parse_price("p"), T.clean_text("a"), T.repair_text("p"), L.resolve_link(F.col("l"), F.lit("https://h")))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_links_and_dom_on_independent_pages(spark, data_root):
    import os

    from rentwatch.operators.html_dom import parse, select

    base = os.path.join(data_root, "sf0.01")
    pages = spark.read.parquet(f"{base}/pages.parquet")
    hrefs = pages.select(F.explode(F.regexp_extract_all("html", F.lit('href="([^"]*)"'), 1)).alias("h")).distinct()
    root = "https://h.example"
    got = hrefs.select("h", L.resolve_link(F.col("h"), F.lit(root)).alias("abs")).collect()
    assert got
    checked = 0
    for r in got:
        path = r["h"].split("?")[0].split("#")[0]
        if "//" in path[1:] or r["h"].startswith("//"):
            continue
        assert r["abs"] == urljoin(root, r["h"]), r["h"]
        checked += 1
    assert checked > 0
    for (html,) in pages.select("html").collect():
        doc = parse(html)
        assert select(doc, "body, html, div, p, a") is not None


def _price_rule(text):
    import re

    m = re.search(r"[0-9]{1,3}(?:[.,][0-9]{3})*(?:[.,][0-9]{2})?", text or "")
    if not m:
        return 0
    s = m.group(0).replace(".", "")
    if re.fullmatch(r"[0-9]+,[0-9]{2}", s):
        s = s.split(",")[0]
    return int(s.replace(",", ""))


def _corrected_rule(text):
    import re

    m = re.search(r"[0-9]+(?:[.,][0-9]+)*", text or "")
    if not m:
        return 0
    return int(re.sub(r"[.,]", "", re.sub(r"[.,][0-9]{1,2}$", "", m.group(0))))


price_text = st.text(alphabet="0123456789.,- €ap", max_size=15)


@settings(max_examples=5, deadline=None)
@given(st.lists(price_text, min_size=50, max_size=200))
def test_price_readers_follow_their_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(T.parse_price("t"), T.parse_price_corrected("t")).collect()
    assert [(r[0], r[1]) for r in got] == [(_price_rule(t), _corrected_rule(t)) for t in texts]


_WHITE = set("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\u2028\u2029")


def _clean_rule(text):
    import unicodedata

    if text is None:
        return None
    out, gap = [], False
    for ch in text:
        if ch in _WHITE or unicodedata.category(ch) == "Zs":
            gap = True
        else:
            if gap and out:
                out.append(" ")
            out.append(ch)
            gap = False
    return "".join(out) or None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab \u00e9\t\n\x0b\x1c\x85\xa0\u2002\u2028\u3000-", max_size=12), min_size=50, max_size=200))
def test_clean_text_follows_its_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(T.clean_text("t")).collect()] == [_clean_rule(t) for t in texts]
