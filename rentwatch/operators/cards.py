"""Card-level operators: filters, dedupe, paging cut-off, keys and broker tags.

A card is one listing as a list page shows it (the ``raw_cards`` shape, or
the output of HTML extraction). Every operator is a DataFrame -> DataFrame
function. Order-dependent steps ("keep the first card") are either
``min(struct(...))`` aggregations, which Spark combines map-side before the
shuffle so a hot address never lands whole in one task, or windows inside a
partitioning whose groups are bounded (one run holds at most ``max_pages``
pages).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.functions.layouts import with_layout
from rentwatch.functions.text import clean_text, key_text, parse_price, parse_price_corrected, strip_ws
from rentwatch.sources.tables import broadcast_if_small

CARD_ID = ["run_ts", "source", "page_num", "position"]


def required_fields(cards: DataFrame, sources: DataFrame) -> DataFrame:
    """Drop cards that lack the parts their layout requires.

    vdbunt, vastgoednederland and zonnenberg need a link; ditters and
    nederwoon an address and a link; interhouse an address and a city;
    pararius and vbt keep every card. Cards of unknown sources or layouts
    are dropped.
    """
    lay = F.col("layout")
    a, l, c = (F.col(x).isNotNull() for x in ("address", "link", "city"))
    keep = (
        F.when(lay.isin("vdbunt", "vastgoednederland", "zonnenberg"), l)
        .when(lay.isin("ditters", "nederwoon"), a & l)
        .when(lay == "interhouse", a & c)
        .when(lay.isin("pararius", "vbt"), F.lit(True))
        .otherwise(F.lit(False))
    )
    return with_layout(cards, sources, "inner").where(keep).select(*cards.columns)


def rented(badge) -> Column:
    """True when a status badge says 'Verhuurd' (case-sensitive)."""
    b = F.col(badge) if isinstance(badge, str) else badge
    return F.coalesce(b.contains("Verhuurd"), F.lit(False))


def drop_rented(cards: DataFrame, badge: str = "status_text") -> DataFrame:
    """Drop cards whose badge says the home is rented; no badge keeps the card."""
    return cards.where(~rented(badge))


def navigation(link, address, empty_link: bool = True) -> Column:
    """True for navigation and login cards: no link, a paging or index link, or 'login'.

    ``empty_link`` also treats an empty href as missing.
    """
    lk = F.col(link) if isinstance(link, str) else link
    ad = F.col(address) if isinstance(address, str) else address
    return (
        lk.isNull()
        | ((lk == "") if empty_link else F.lit(False))
        | lk.contains("/page/")
        | lk.endswith("/woningaanbod/huur/")
        | F.coalesce(F.lower(ad) == "login", F.lit(False))
    )


def drop_navigation(cards: DataFrame, sources: DataFrame) -> DataFrame:
    """Drop navigation and login cards of zonnenberg-layout sources."""
    return (
        with_layout(cards, sources, "inner")
        .where((F.col("layout") == "zonnenberg") & ~navigation("link", "address"))
        .select(*cards.columns)
    )


def price_cap(
    df: DataFrame,
    max_price: int = 1500,
    filtering_enabled: bool = True,
    cap_enabled: bool = True,
    price: str = "price",
) -> DataFrame:
    """Keep rows at most ``max_price``; unknown (0 or NULL) prices pass.

    With either switch off every row is kept.
    """
    if not (filtering_enabled and cap_enabled):
        return df
    p = F.col(price)
    return df.where(p.isNull() | (p == 0) | (p <= F.lit(max_price)))


def with_listing_key(
    df: DataFrame, address="address", link="link", price_text="price_text", corrected: bool = False
) -> DataFrame:
    """Add address_key, link_key and price_key, the identity of a sighting within a broker.

    Cards with raw price text key on its parsed price; cards that already
    carry a parsed ``price`` (extracted from markup) key on it, an absent
    price keying as 'N/A' the way a missing price is stored.
    """
    if price_text in df.columns:
        reader = parse_price_corrected if corrected else parse_price
        price_key = reader(price_text).cast("string")
    else:
        price_key = F.coalesce(F.col("price").cast("string"), F.lit("N/A"))
    return df.withColumns(
        {
            "address_key": key_text(address),
            "link_key": key_text(link),
            "price_key": price_key,
        }
    )


def stored_key_columns(adres="adres", hyperlink="hyperlink", price="price") -> dict:
    """Key columns of a stored listing row: lower-cased trimmed text, trimmed price."""
    return {
        "address_key": key_text(adres),
        "link_key": key_text(hyperlink),
        "price_key": strip_ws(price),
    }


def _first_per(df: DataFrame, group: list[str], order: list[str], carry: list[str]) -> DataFrame:
    """Row with the smallest ``order`` per ``group``, carrying ``carry`` columns.

    Implemented as ``min(struct(order..., carry...))`` so partial aggregation
    runs before the shuffle; ties on ``order`` fall to the carried values.
    """
    cols = order + [c for c in carry if c not in order and c not in group]
    agg = df.groupBy(*group).agg(F.min(F.struct(*cols)).alias("_first"))
    return agg.select(*group, *[F.col("_first." + c).alias(c) for c in cols])


def dedupe_address(cards: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """First card per exact cleaned address within each (run_ts, source).

    NULL addresses count as one address; comparison is case-sensitive.
    """
    carry = carry or []
    df = cards.withColumn("address_clean", clean_text("address"))
    return _first_per(df, ["run_ts", "source", "address_clean"], ["page_num", "position"], carry)


def page_cutoff(cards: DataFrame, max_pages: int = 5, carry: list[str] | None = None) -> DataFrame:
    """Pages from the first up to the first unproductive one, first card per address.

    A page is productive when it holds an address not seen on an earlier
    page. Paging stops at the first missing or unproductive page, and pages
    after it are ignored even if they hold new addresses.

    A run (run_ts, source) holds at most ``max_pages`` pages, so the cards
    are hash-partitioned by run once and both steps (first card per
    address, then the productive pages of the run) are windows inside that
    partitioning: one shuffle, no join, and no task larger than one run.
    """
    from pyspark.sql.window import Window

    carry = [c for c in (carry or []) if c not in CARD_ID]
    df = cards.where(F.col("page_num").between(1, max_pages)).select(
        *CARD_ID, clean_text("address").alias("address_clean"), *carry
    )
    df = df.repartition("run_ts", "source")
    # Ties on (page_num, position) fall to the carried values, so the choice is deterministic.
    by_address = Window.partitionBy("run_ts", "source", "address_clean").orderBy("page_num", "position", *carry)
    firsts = df.withColumn("_r", F.row_number().over(by_address)).where(F.col("_r") == 1).drop("_r")
    by_run = Window.partitionBy("run_ts", "source")
    pages = F.array_sort(F.collect_set("page_num").over(by_run))
    last_page = F.aggregate(pages, F.lit(0), lambda acc, p: F.when(p == acc + 1, acc + 1).otherwise(acc))
    return firsts.withColumn("_last", last_page).where(F.col("page_num") <= F.col("_last")).drop("_last")


def broker_lookup(cards: DataFrame, brokers: DataFrame) -> DataFrame:
    """Tag cards with the broker whose name equals the source exactly.

    A name registered twice uses its smallest id; cards with no broker are
    dropped. The registry is reduced to one row per name before the join.
    """
    reg = brokers.groupBy("broker_name").agg(F.min("broker_id").alias("broker_id"))
    reg = broadcast_if_small(reg)
    return cards.join(reg, cards["source"] == reg["broker_name"], "inner")


def fill_defaults(cards: DataFrame) -> DataFrame:
    """Display values: missing text as N/A, missing link as '#', price as shown in mail."""
    from rentwatch.functions.text import format_price

    return cards.select(
        *CARD_ID,
        F.coalesce(clean_text("address"), F.lit("N/A")).alias("address_shown"),
        F.coalesce(clean_text("city"), F.lit("N/A")).alias("city_shown"),
        F.coalesce(clean_text("area_text"), F.lit("N/A")).alias("area_shown"),
        F.coalesce(F.col("link"), F.lit("#")).alias("link_shown"),
        format_price(parse_price("price_text")).alias("price_shown"),
        F.coalesce(F.col("source"), F.lit("Onbekende makelaar")).alias("broker_shown"),
    )
