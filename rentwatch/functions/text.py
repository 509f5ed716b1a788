"""Scalar cleaning functions as native Spark Column expressions.

Every function here takes and returns a ``Column`` built only from built-in
Spark SQL functions, so the whole cleaning step stays inside whole-stage
codegen and never crosses into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as listing sites use it: every Unicode space separator (\p{Z}
# covers Zs plus U+2028/U+2029), tab, line feed, vertical tab, form feed,
# carriage return, the information separators U+001C..U+001F and U+0085.
WS_CLASS = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"
WS_RUN = WS_CLASS + "+"
WS_EDGES = "^" + WS_RUN + "|" + WS_RUN + "$"

# Dutch price notation: 1-3 digits, thousands groups, optional cents.
PRICE_DUTCH = r"[0-9]{1,3}(?:[.,][0-9]{3})*(?:[.,][0-9]{2})?"
# Any digit run with single separators between digits.
PRICE_PLAIN = r"[0-9]+(?:[.,][0-9]+)*"
# Information banner some portals print inside the price element.
PRICE_BANNER = r"(?s)Transparant Meer informatie.*?Meer informatie Sluiten"
# Dutch postcode: four digits, two capitals, optional spaces.
POSTCODE = r"[0-9]{4} ?[A-Z]{2} ?"
# Numeric listing id inside a link path.
LINK_ID = r"/([0-9]+)/"

# Mojibake of the euro sign as it appears when UTF-8 is read as Latin-1.
EURO_MOJIBAKE = "\u00e2\u0082\u00ac\u00c2"

AMSTERDAM = "Europe/Amsterdam"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def lit_date(d) -> Column:
    """A date literal from a ``datetime.date`` or an ISO date string."""
    return F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)))


def collapse_ws(col) -> Column:
    """Replace each run of white space by one space and trim the ends."""
    return F.trim(F.regexp_replace(_c(col), WS_RUN, " "))


def clean_text(col) -> Column:
    """Collapse white space and trim; NULL or blank text becomes NULL."""
    return F.nullif(collapse_ws(col), F.lit(""))


def strip_ws(col) -> Column:
    """Remove leading and trailing white space only; inner runs are kept."""
    return F.regexp_replace(_c(col), WS_EDGES, "")


def repair_text(col) -> Column:
    """Repair mojibake, entities and unit spellings; NULL or blank gives ''."""
    c = _c(col)
    c = F.replace(c, F.lit("\u00a0"), F.lit(" "))
    c = F.replace(c, F.lit("mÂ²"), F.lit(""))
    c = F.replace(c, F.lit("€&nbsp;"), F.lit("€ "))
    c = F.replace(c, F.lit(EURO_MOJIBAKE), F.lit("€"))
    c = F.replace(c, F.lit("m&sup2;"), F.lit("m²"))
    c = F.replace(c, F.lit("m2"), F.lit("m²"))
    return F.coalesce(collapse_ws(c), F.lit(""))


def parse_price(col) -> Column:
    """Whole euros from Dutch price text; no number gives 0.

    Takes the first Dutch-notation number, removes dots, drops a two-digit
    cents part after a single comma and removes any other commas. Text in
    other notations is read by the same rule, so '1250' reads as 125.
    """
    num = F.regexp_extract(F.coalesce(_c(col), F.lit("")), PRICE_DUTCH, 0)
    nodots = F.replace(num, F.lit("."), F.lit(""))
    whole = F.when(
        nodots.rlike(r"^[0-9]+,[0-9]{2}$"),
        F.regexp_replace(nodots, r",[0-9]{2}$", ""),
    ).otherwise(F.replace(nodots, F.lit(","), F.lit("")))
    return F.when(num == "", F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))


def parse_price_corrected(col) -> Column:
    """Whole euros that also reads plain ('1250') and dot-decimal ('950.00') text."""
    run = F.regexp_extract(F.coalesce(_c(col), F.lit("")), PRICE_PLAIN, 0)
    no_cents = F.regexp_replace(run, r"[.,][0-9]{1,2}$", "")
    digits = F.regexp_replace(no_cents, r"[.,]", "")
    return F.when(run == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))


def clean_price_text(col) -> Column:
    """Collapse white space and remove the information banner; empty gives NULL."""
    t = F.trim(F.regexp_replace(collapse_ws(col), PRICE_BANNER, ""))
    return F.nullif(t, F.lit(""))


def parse_city(col, layout) -> Column:
    """City without postcode, by the rule of the card's layout."""
    t = clean_text(col)
    lay = _c(layout)
    pararius = F.regexp_replace(t, POSTCODE, "")
    pararius = F.trim(
        F.when(pararius.startswith("("), pararius).otherwise(
            F.substring_index(pararius, "(", 1)
        )
    )
    nederwoon = F.nullif(
        F.trim(F.regexp_replace(F.regexp_replace(t, "^" + POSTCODE, ""), "[0-9]", "")),
        F.lit(""),
    )
    zonnenberg = F.regexp_replace(t, "^" + POSTCODE, "")
    return (
        F.when(lay == "pararius", pararius)
        .when(lay == "nederwoon", nederwoon)
        .when(lay == "zonnenberg", zonnenberg)
        .otherwise(t)
    )


def normalize_area(col, layout) -> Column:
    """Area text with a unit added and marker or label words removed, by layout."""
    raw = _c(col)
    a = collapse_ws(raw)
    lay = _c(layout)
    vbt = repair_text(raw)
    vbt = F.when((vbt != "") & ~vbt.contains("m²"), F.concat(vbt, F.lit(" m²"))).otherwise(vbt)
    out = (
        F.when(lay == "vastgoednederland", F.regexp_replace(a, "^icon-meter *", ""))
        .when(lay == "vbt", vbt)
        .when(lay == "interhouse", F.replace(F.replace(a, F.lit("<sup>"), F.lit("")), F.lit("</sup>"), F.lit("")))
        .when(lay == "pararius", F.trim(F.replace(a, F.lit("Woonoppervlakte"), F.lit(""))))
        .otherwise(a)
    )
    return F.when(raw.isNull(), F.lit(None).cast("string")).otherwise(out)


def key_text(col) -> Column:
    """Listing-key form of a text: outer white space removed, lower case, NULL as ''."""
    return F.coalesce(F.lower(strip_ws(col)), F.lit(""))


def format_price(col) -> Column:
    """'€ 1.250 p/m' for a positive rent, 'Onbekend' otherwise."""
    p = _c(col)
    shown = F.concat(
        F.lit("€ "), F.translate(F.format_number(p, 0), ",", "."), F.lit(" p/m")
    )
    return F.when(p > 0, shown).otherwise(F.lit("Onbekend"))


def amsterdam_wall_time(col) -> Column:
    """Amsterdam wall-clock time of a UTC instant, as TIMESTAMP_NTZ.

    Independent of the session time zone: the instant is first shown in the
    session zone and then converted from that zone to Amsterdam.
    """
    return F.convert_timezone(None, F.lit(AMSTERDAM), _c(col).cast("timestamp_ntz"))


def local_run_text(col) -> Column:
    """Digest subject time: 'dd-MM-yyyy HH:mm' in Amsterdam."""
    return F.date_format(amsterdam_wall_time(col), "dd-MM-yyyy HH:mm")


def run_date(col) -> Column:
    """Amsterdam calendar date of a run."""
    return F.to_date(amsterdam_wall_time(col))


def stable_id(*cols) -> Column:
    """Deterministic id: the first 15 hex digits of an MD5, read as a number."""
    key = cols[0] if len(cols) == 1 else F.concat_ws("\u0001", *[F.coalesce(_c(c).cast("string"), F.lit("\u0000")) for c in cols])
    return F.conv(F.substring(F.md5(F.encode(key, "UTF-8")), 1, 15), 16, 10).cast("bigint")


def html_escape(col) -> Column:
    """Escape text for HTML element content and attribute values."""
    c = _c(col)
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c
