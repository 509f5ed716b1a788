"""Named jobs over card rows (``raw_cards``) and the source list.

Each job takes a SparkSession and a data folder and returns a lazy
DataFrame; nothing is collected. Jobs that need a day use the first
Amsterdam run date in the cards unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.functions.layouts import with_layout
from rentwatch.functions.links import qualify_address, resolve_link, site_root, synthesize_link
from rentwatch.functions.text import (
    clean_price_text,
    clean_text,
    format_price,
    key_text,
    local_run_text,
    normalize_area,
    parse_city,
    parse_price,
    parse_price_corrected,
    repair_text,
    run_date,
)
from rentwatch.operators import cards as ops
from rentwatch.plans import sql_parts as q
from rentwatch.plans.common import Tables

ID = ops.CARD_ID


def _cards_with_layout(t: Tables, how: str = "left") -> DataFrame:
    df = with_layout(t.raw_cards, t.site_sources, how)
    return df.withColumns(
        {"layout": F.coalesce("layout", F.lit("other")), "root": site_root("source_url")}
    )


def clean_card_text(spark: SparkSession, base: str) -> DataFrame:
    """Address and city with white space collapsed and trimmed; blank becomes NULL."""
    c = Tables(spark, base).raw_cards
    return c.select(*ID, clean_text("address").alias("address_clean"), clean_text("city").alias("city_clean"))


def repair_card_text(spark: SparkSession, base: str) -> DataFrame:
    """Area and price text with mojibake, entities and unit spellings repaired."""
    c = Tables(spark, base).raw_cards
    return c.select(*ID, repair_text("area_text").alias("area_repaired"), repair_text("price_text").alias("price_repaired"))


def card_prices(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rent in whole euros read from Dutch price text."""
    c = Tables(spark, base).raw_cards
    return c.select(*ID, "price_text", parse_price("price_text").alias("price"))


def card_prices_corrected(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rent that also reads plain and dot-decimal notations."""
    c = Tables(spark, base).raw_cards
    return c.select(*ID, "price_text", parse_price_corrected("price_text").alias("price"))


def card_price_text(spark: SparkSession, base: str) -> DataFrame:
    """Price text without the information banner."""
    c = Tables(spark, base).raw_cards
    return c.select(*ID, clean_price_text("price_text").alias("price_clean"))


def card_cities(spark: SparkSession, base: str) -> DataFrame:
    """City names without postcode, by the card's layout."""
    df = _cards_with_layout(Tables(spark, base))
    return df.select(*ID, parse_city("city", "layout").alias("city"))


def card_areas(spark: SparkSession, base: str) -> DataFrame:
    """Area text normalized by the card's layout."""
    df = _cards_with_layout(Tables(spark, base))
    return df.select(*ID, normalize_area("area_text", "layout").alias("area"))


def card_links(spark: SparkSession, base: str) -> DataFrame:
    """Links resolved against their source's site root."""
    df = _cards_with_layout(Tables(spark, base))
    return df.select(*ID, "link", resolve_link(F.col("link"), F.col("root")).alias("link_abs"))


def card_synthesized_links(spark: SparkSession, base: str) -> DataFrame:
    """Missing links built from city and address or from the card's post id."""
    df = _cards_with_layout(Tables(spark, base))
    return df.select(
        *ID,
        synthesize_link("link", "city", "address", "card_ref", "layout", "root").alias("link"),
    )


def card_qualified_addresses(spark: SparkSession, base: str) -> DataFrame:
    """nederwoon addresses with the link's numeric id appended."""
    df = _cards_with_layout(Tables(spark, base), "inner").where(F.col("layout") == "nederwoon")
    return df.select(*ID, qualify_address("address", "link").alias("address"))


def card_keys(spark: SparkSession, base: str) -> DataFrame:
    """Listing key of every card: address, link and price as text."""
    c = Tables(spark, base).raw_cards
    return ops.with_listing_key(c).select(*ID, "address_key", "link_key", "price_key")


def card_price_shown(spark: SparkSession, base: str) -> DataFrame:
    """Rent as the digest shows it."""
    c = Tables(spark, base).raw_cards.withColumn("price", parse_price("price_text"))
    return c.select(*ID, "price", format_price("price").alias("price_shown"))


def run_local_times(spark: SparkSession, base: str) -> DataFrame:
    """Amsterdam wall-clock text and local date of every run."""
    c = Tables(spark, base).raw_cards.select("run_ts").distinct()
    return c.select("run_ts", local_run_text("run_ts").alias("local_text"), run_date("run_ts").alias("run_date"))


def card_display(spark: SparkSession, base: str) -> DataFrame:
    """Display values with defaults for missing text, link and price."""
    return ops.fill_defaults(Tables(spark, base).raw_cards)


def cards_with_required_fields(spark: SparkSession, base: str) -> DataFrame:
    """Cards that have the parts their layout requires."""
    t = Tables(spark, base)
    return ops.required_fields(t.raw_cards, t.site_sources)


def cards_not_rented(spark: SparkSession, base: str) -> DataFrame:
    """Cards whose badge does not say the home is rented."""
    c = Tables(spark, base).raw_cards
    return ops.drop_rented(c).select(*ID, "address", "status_text")


def cards_without_navigation(spark: SparkSession, base: str) -> DataFrame:
    """zonnenberg cards without navigation and login entries."""
    t = Tables(spark, base)
    return ops.drop_navigation(t.raw_cards, t.site_sources).select(*ID, "address", "link")


def cards_within_budget(spark: SparkSession, base: str, max_price: int = 1500) -> DataFrame:
    """Cards at most the maximum rent; unknown prices pass."""
    c = Tables(spark, base).raw_cards.withColumn("price", parse_price("price_text"))
    return ops.price_cap(c, max_price).select(*ID, "address", "price")


def first_card_per_address(spark: SparkSession, base: str) -> DataFrame:
    """First card per exact address within each source's run."""
    return ops.dedupe_address(Tables(spark, base).raw_cards).select(*ID, "address_clean")


def cards_up_to_cutoff(spark: SparkSession, base: str, max_pages: int = 5) -> DataFrame:
    """First card per address on the pages before the first unproductive page."""
    return ops.page_cutoff(Tables(spark, base).raw_cards, max_pages).select(*ID, "address_clean")


def cards_with_broker(spark: SparkSession, base: str) -> DataFrame:
    """Cards tagged with the broker registered under their source name."""
    t = Tables(spark, base)
    return ops.broker_lookup(t.raw_cards, t.broker_registry).select(*ID, "broker_id", "broker_name")


def listing_lifetimes(spark: SparkSession, base: str) -> DataFrame:
    """First and last day, days seen and card count of every broker's listing key."""
    t = Tables(spark, base)
    df = ops.with_listing_key(ops.broker_lookup(t.raw_cards, t.broker_registry))
    key = ["broker_id", "address_key", "link_key", "price_key"]
    # One shuffle: a key's set of days is built map-side first and holds at most the days of the history.
    return df.withColumn("run_date", run_date("run_ts")).groupBy(*key).agg(
        F.min("run_date").alias("first_date"),
        F.max("run_date").alias("last_date"),
        F.size(F.collect_set("run_date")).cast("bigint").alias("days_seen"),
        F.count(F.lit(1)).alias("cards"),
    )


def price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each run where a source shows an address at a different price than before.

    The first card of each run per (source, address) is found by a map-side
    ``min(struct)``; consecutive runs are then compared with ``lag`` over a
    window partitioned by source and address.
    """
    from pyspark.sql.window import Window

    c = Tables(spark, base).raw_cards
    df = c.select("source", "run_ts", "page_num", "position", key_text("address").alias("address_key"), parse_price("price_text").alias("price"))
    df = df.where(F.col("address_key") != "")
    first = ops._first_per(df, ["source", "address_key", "run_ts"], ["page_num", "position"], ["price"])
    w = Window.partitionBy("source", "address_key").orderBy("run_ts")
    prev = first.withColumns({"old_price": F.lag("price").over(w), "_seen": F.lag(F.lit(True)).over(w)})
    return prev.where(F.col("_seen") & ~F.col("old_price").eqNullSafe(F.col("price"))).select(
        "source", "address_key", "run_ts", "old_price", F.col("price").alias("new_price")
    )


def duplicates_across_brokers(spark: SparkSession, base: str) -> DataFrame:
    """Homes shown by two or more sources on the same day."""
    c = Tables(spark, base).raw_cards
    df = c.select(
        run_date("run_ts").alias("run_date"),
        key_text("address").alias("address_key"),
        F.coalesce(F.lower(clean_text("city")), F.lit("")).alias("city_key"),
        "source",
    ).where(F.col("address_key") != "")
    # One aggregation: the set of sources per home is built map-side first,
    # and it is bounded by the number of sources however many cards repeat.
    sources = F.array_sort(F.collect_set("source"))
    return (
        df.groupBy("run_date", "address_key", "city_key")
        .agg(sources.alias("sources"))
        .select("run_date", "address_key", "city_key", F.size("sources").cast("bigint").alias("n_sources"), "sources")
        .where(F.col("n_sources") >= 2)
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (as views) stating what each job
# returns; the tests compare the jobs with them.

_ID = "run_ts, source, page_num, position"
_CARDS_WITH_LAYOUT = f"""
    SELECT c.*, coalesce({q.layout('s.site_type')}, 'other') AS layout
    FROM raw_cards c LEFT JOIN site_sources s ON c.source = s.source"""

CLEAN_CARD_TEXT_SQL = f"""
SELECT {_ID}, {q.clean('address')} AS address_clean, {q.clean('city')} AS city_clean FROM raw_cards"""

REPAIR_CARD_TEXT_SQL = f"""
SELECT {_ID}, {q.repair('area_text')} AS area_repaired, {q.repair('price_text')} AS price_repaired FROM raw_cards"""

CARD_PRICES_SQL = f"""
SELECT {_ID}, price_text, {q.price('price_text')} AS price FROM raw_cards"""

CARD_PRICES_CORRECTED_SQL = f"""
SELECT {_ID}, price_text, {q.price_corrected('price_text')} AS price FROM raw_cards"""

CARD_PRICE_TEXT_SQL = f"""
SELECT {_ID}, nullif(trim(regexp_replace({q.collapse('price_text')},
    '(?s)Transparant Meer informatie.*?Meer informatie Sluiten', '', 'g')), '') AS price_clean
FROM raw_cards"""

CARD_CITIES_SQL = f"""
SELECT {_ID}, {q.city('city', 'layout')} AS city FROM ({_CARDS_WITH_LAYOUT})"""

CARD_AREAS_SQL = f"""
SELECT {_ID}, {q.area('area_text', 'layout')} AS area FROM ({_CARDS_WITH_LAYOUT})"""

CARD_QUALIFIED_ADDRESSES_SQL = f"""
SELECT {_ID},
    CASE WHEN regexp_extract(coalesce(link, ''), '/([0-9]+)/', 1) <> ''
         THEN {q.clean('address')} || ' (' || regexp_extract(coalesce(link, ''), '/([0-9]+)/', 1) || ')'
         ELSE {q.clean('address')} END AS address
FROM ({_CARDS_WITH_LAYOUT}) WHERE layout = 'nederwoon'"""

CARD_KEYS_SQL = f"""
SELECT {_ID}, {q.key('address')} AS address_key, {q.key('link')} AS link_key,
    CAST({q.price('price_text')} AS VARCHAR) AS price_key
FROM raw_cards"""

CARD_PRICE_SHOWN_SQL = f"""
SELECT {_ID}, price, {q.format_price('price')} AS price_shown
FROM (SELECT *, {q.price('price_text')} AS price FROM raw_cards)"""

RUN_LOCAL_TIMES_SQL = f"""
SELECT run_ts, strftime({q.local_ts('run_ts')}, '%d-%m-%Y %H:%M') AS local_text, {q.local_date('run_ts')} AS run_date
FROM (SELECT DISTINCT run_ts FROM raw_cards)"""

CARD_DISPLAY_SQL = f"""
SELECT {_ID},
    coalesce({q.clean('address')}, 'N/A') AS address_shown,
    coalesce({q.clean('city')}, 'N/A') AS city_shown,
    coalesce({q.clean('area_text')}, 'N/A') AS area_shown,
    coalesce(link, '#') AS link_shown,
    {q.format_price(q.price('price_text'))} AS price_shown,
    coalesce(source, 'Onbekende makelaar') AS broker_shown
FROM raw_cards"""

CARDS_WITH_REQUIRED_FIELDS_SQL = f"""
SELECT {_ID}, address, link, city, price_text, area_text, status_text, card_ref, summary
FROM raw_cards c JOIN site_sources s USING (source)
WHERE CASE {q.layout('s.site_type')}
    WHEN 'vdbunt' THEN link IS NOT NULL
    WHEN 'vastgoednederland' THEN link IS NOT NULL
    WHEN 'zonnenberg' THEN link IS NOT NULL
    WHEN 'ditters' THEN address IS NOT NULL AND link IS NOT NULL
    WHEN 'nederwoon' THEN address IS NOT NULL AND link IS NOT NULL
    WHEN 'interhouse' THEN address IS NOT NULL AND city IS NOT NULL
    WHEN 'pararius' THEN true
    WHEN 'vbt' THEN true
    ELSE false END"""

CARDS_NOT_RENTED_SQL = f"""
SELECT {_ID}, address, status_text FROM raw_cards
WHERE NOT coalesce(contains(status_text, 'Verhuurd'), false)"""

CARDS_WITHOUT_NAVIGATION_SQL = f"""
SELECT {_ID}, address, link FROM ({_CARDS_WITH_LAYOUT})
WHERE layout = 'zonnenberg' AND link IS NOT NULL AND link <> '' AND NOT contains(link, '/page/')
    AND NOT ends_with(link, '/woningaanbod/huur/') AND NOT coalesce(lower(address) = 'login', false)"""

CARDS_WITHIN_BUDGET_SQL = f"""
SELECT {_ID}, address, price FROM (SELECT *, {q.price('price_text')} AS price FROM raw_cards)
WHERE price IS NULL OR price = 0 OR price <= 1500"""

FIRST_CARD_PER_ADDRESS_SQL = f"""
SELECT {_ID}, address_clean FROM (SELECT *, {q.clean('address')} AS address_clean FROM raw_cards)
QUALIFY row_number() OVER (PARTITION BY run_ts, source, address_clean ORDER BY page_num, position) = 1"""

CARDS_UP_TO_CUTOFF_SQL = f"""
WITH firsts AS (
    SELECT {_ID}, address_clean FROM (
        SELECT *, {q.clean('address')} AS address_clean FROM raw_cards WHERE page_num BETWEEN 1 AND 5)
    QUALIFY row_number() OVER (PARTITION BY run_ts, source, address_clean ORDER BY page_num, position) = 1),
pages AS (SELECT DISTINCT run_ts, source, page_num FROM firsts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_ts, source ORDER BY page_num) AS r FROM pages),
cut AS (SELECT run_ts, source, max(page_num) AS last_page FROM ranked WHERE page_num = r GROUP BY run_ts, source)
SELECT f.run_ts, f.source, f.page_num, f.position, f.address_clean
FROM firsts f JOIN cut USING (run_ts, source) WHERE f.page_num <= cut.last_page"""

CARDS_WITH_BROKER_SQL = f"""
SELECT {_ID}, b.broker_id, b.broker_name
FROM raw_cards c JOIN (SELECT broker_name, min(broker_id) AS broker_id FROM broker_registry GROUP BY broker_name) b
    ON c.source = b.broker_name"""

LISTING_LIFETIMES_SQL = f"""
SELECT b.broker_id, {q.key('address')} AS address_key, {q.key('link')} AS link_key,
    CAST({q.price('price_text')} AS VARCHAR) AS price_key,
    min({q.local_date('run_ts')}) AS first_date, max({q.local_date('run_ts')}) AS last_date,
    count(DISTINCT {q.local_date('run_ts')}) AS days_seen, count(*) AS cards
FROM raw_cards c JOIN (SELECT broker_name, min(broker_id) AS broker_id FROM broker_registry GROUP BY broker_name) b
    ON c.source = b.broker_name
GROUP BY ALL"""

PRICE_CHANGES_SQL = f"""
WITH firsts AS (
    SELECT source, {q.key('address')} AS address_key, run_ts, {q.price('price_text')} AS price
    FROM raw_cards WHERE {q.key('address')} <> ''
    QUALIFY row_number() OVER (PARTITION BY source, address_key, run_ts ORDER BY page_num, position, price) = 1),
lagged AS (
    SELECT *, lag(price) OVER w AS old_price, lag(run_ts) OVER w AS prev_ts
    FROM firsts WINDOW w AS (PARTITION BY source, address_key ORDER BY run_ts))
SELECT source, address_key, run_ts, old_price, price AS new_price
FROM lagged WHERE prev_ts IS NOT NULL AND old_price IS DISTINCT FROM price"""

DUPLICATES_ACROSS_BROKERS_SQL = f"""
SELECT run_date, address_key, city_key, count(DISTINCT source) AS n_sources, list_sort(list(DISTINCT source)) AS sources
FROM (SELECT {q.local_date('run_ts')} AS run_date, {q.key('address')} AS address_key,
        coalesce(lower({q.clean('city')}), '') AS city_key, source FROM raw_cards)
WHERE address_key <> ''
GROUP BY ALL HAVING count(DISTINCT source) >= 2"""

_CARDS_WITH_ROOT = f"""
    SELECT c.*, coalesce({q.layout('s.site_type')}, 'other') AS layout, {q.site_root('s.url')} AS root
    FROM raw_cards c LEFT JOIN site_sources s ON c.source = s.source"""

CARD_LINKS_SQL = f"""
SELECT {_ID}, link, {q.resolve_link('link', 'root')} AS link_abs FROM ({_CARDS_WITH_ROOT})"""

CARD_SYNTHESIZED_LINKS_SQL = f"""
SELECT {_ID},
    CASE WHEN layout = 'ditters' AND (link IS NULL OR link = '')
            THEN root || '/woningaanbod/' || lower({q.clean('city')}) || '-'
                 || replace(lower({q.clean('address')}), ' ', '-') || '/'
         WHEN layout = 'zonnenberg' AND (link IS NULL OR link = '' OR NOT starts_with(link, 'http'))
              AND regexp_matches(coalesce(card_ref, ''), '^post-[0-9]+$') AND root IS NOT NULL
            THEN root || '/woningaanbod/huur/' || regexp_extract(card_ref, '^post-([0-9]+)$', 1) || '/'
         ELSE link END AS link
FROM ({_CARDS_WITH_ROOT})"""
