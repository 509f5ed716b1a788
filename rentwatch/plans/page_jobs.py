"""Named jobs over the source list and captured pages.

Each job takes a SparkSession and a data folder and returns a lazy
DataFrame. Extraction jobs filter pages to their layout before the single
Python step, so each page is parsed once whichever layouts are asked for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.functions.layouts import LAYOUTS, layout_of
from rentwatch.functions.links import resolve_link, site_root
from rentwatch.functions.text import normalize_area, parse_city, parse_price, run_date
from rentwatch.operators import extract as ex
from rentwatch.operators import pages as pg
from rentwatch.operators import reports as rp
from rentwatch.operators.html_dom import Node, select, select_one, text_of
from rentwatch.plans import sql_parts as q
from rentwatch.plans.common import Tables
from rentwatch.sources.tables import broadcast_if_small, job_dir, write_step

CARD_OUT = ["run_ts", "source", "page_num", "position", "address", "link", "city", "price", "area"]


def site_dispatch(spark: SparkSession, base: str) -> DataFrame:
    """Each source's layout and location from its type name; unknown names are errors."""
    return pg.site_dispatch(Tables(spark, base).site_sources)


def page_frontier(spark: SparkSession, base: str, max_pages: int = 5) -> DataFrame:
    """The list-page URLs each enabled source is fetched from."""
    return pg.page_frontier(Tables(spark, base).site_sources, max_pages)


def page_scan(spark: SparkSession, base: str) -> DataFrame:
    """List pages usable for extraction, each distinct page once."""
    t = Tables(spark, base)
    return ex.page_scan(t.captures, t.site_sources)


def captures_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid captured pages (invalid rows go to the quarantine table)."""
    t = Tables(spark, base)
    valid, _quarantine = pg.captures_ingest(t.captures, t.site_sources)
    return valid


def capture_latency(spark: SparkSession, base: str, watermark_s: int = 3600) -> DataFrame:
    """Arrival delay of captured pages per Amsterdam run date and source."""
    return pg.capture_latency(Tables(spark, base).captures, watermark_s)


def run_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Per run and source, whether the list pages form a complete run."""
    return pg.run_manifest(Tables(spark, base).captures)


def source_health(spark: SparkSession, base: str) -> DataFrame:
    """Per run and source, list pages fetched, usable and failed."""
    return pg.source_health(Tables(spark, base).captures)


def last_capture_date(captures: DataFrame):
    """Latest Amsterdam run date among captures (one scalar)."""
    return captures.agg(F.max(run_date("run_ts"))).first()[0]


def source_outages(spark: SparkSession, base: str, as_of=None, days: int = 7) -> DataFrame:
    """Enabled sources without a usable list page for longer than the retention period.

    ``as_of`` defaults to the latest run date in the captures.
    """
    t = Tables(spark, base)
    d = as_of if as_of is not None else last_capture_date(t.captures)
    return pg.source_outages(t.captures, t.site_sources, d, days)


# ------------------------------------------------------------------ extraction


def _layout_cards(spark: SparkSession, base: str, layout: str) -> DataFrame:
    t = Tables(spark, base)
    return ex.extract_cards(t.captures, t.site_sources, [layout]).select(*CARD_OUT)


def extract_vdbunt(spark: SparkSession, base: str) -> DataFrame:
    """Cards of vdbunt-layout list pages."""
    return _layout_cards(spark, base, "vdbunt")


def extract_pararius(spark: SparkSession, base: str) -> DataFrame:
    """Cards of pararius-layout list pages (old and new layouts)."""
    return _layout_cards(spark, base, "pararius")


def extract_zonnenberg(spark: SparkSession, base: str) -> DataFrame:
    """Article cards of zonnenberg-layout pages, navigation removed, one card per address."""
    return _layout_cards(spark, base, "zonnenberg")


def extract_ditters(spark: SparkSession, base: str) -> DataFrame:
    """Cards of ditters-layout pages, with slug links where no href exists."""
    return _layout_cards(spark, base, "ditters")


def extract_interhouse(spark: SparkSession, base: str) -> DataFrame:
    """Cards of interhouse-layout pages, area from label and value pairs."""
    return _layout_cards(spark, base, "interhouse")


def extract_vastgoednederland(spark: SparkSession, base: str) -> DataFrame:
    """Cards of vastgoednederland-layout pages, link kept as written."""
    return _layout_cards(spark, base, "vastgoednederland")


def extract_vbt(spark: SparkSession, base: str) -> DataFrame:
    """Anchor cards of vbt-layout pages, rented cards dropped."""
    return _layout_cards(spark, base, "vbt")


def extract_nederwoon(spark: SparkSession, base: str) -> DataFrame:
    """Cards of nederwoon-layout pages, the link's id appended to the address."""
    return _layout_cards(spark, base, "nederwoon")


def union_sources(spark: SparkSession, base: str) -> DataFrame:
    """Every card of the eight built-in layouts, with the layout name; nothing is deduplicated.

    Each page belongs to exactly one layout, so one extraction pass over all
    eight layouts is the bag union of the eight per-layout jobs.
    """
    t = Tables(spark, base)
    cards = ex.extract_cards(t.captures, t.site_sources, list(LAYOUTS))
    return cards.select("run_ts", "source", "layout", "page_num", "position", "address", "link", "city", "price", "area")


def extract_list_cards(spark: SparkSession, base: str) -> DataFrame:
    """Card rows of every usable list page, each page by its source's layout spec."""
    t = Tables(spark, base)
    return ex.extract_cards(t.captures, t.site_sources)


def extract_details(spark: SparkSession, base: str) -> DataFrame:
    """One five-field record per captured detail page; failed pages keep only their link."""
    t = Tables(spark, base)
    return ex.extract_details(t.captures, t.site_sources).select(
        "run_ts", "source", "layout", "link", "status", "address", "city", "price", "area"
    )


def extract_spec_map(spark: SparkSession, base: str) -> DataFrame:
    """Title and spec-table map of every vbt detail page fetched with status 200."""
    t = Tables(spark, base)
    det = t.captures.where((F.col("status") == 200) & F.col("html").isNotNull())
    return ex.extract_details(det, t.site_sources, ["vbt"]).select("run_ts", "source", F.col("link").alias("url"), "title", "specs")


def find_area(spark: SparkSession, base: str) -> DataFrame:
    """Area as found on pages of the layouts that search candidate texts for a unit.

    List cards of ditters (whole text) and nederwoon (reduced to 'N m²'),
    and detail pages of the layouts with a candidate search (reduced).
    """
    t = Tables(spark, base)
    cards = ex.extract_cards(t.captures, t.site_sources, ["ditters", "nederwoon"]).select(
        "run_ts", "source", "layout", F.lit("list").alias("kind"), "link", "area"
    )
    details = ex.extract_details(t.captures, t.site_sources, ["zonnenberg", "ditters", "interhouse", "nederwoon"]).select(
        "run_ts", "source", "layout", F.lit("detail").alias("kind"), "link", "area"
    )
    return cards.unionByName(details)


def labelled_value(spark: SparkSession, base: str) -> DataFrame:
    """Living area read from label and value pairs (interhouse and vbt cards, interhouse details)."""
    t = Tables(spark, base)
    cards = ex.extract_cards(t.captures, t.site_sources, ["interhouse", "vbt"]).select(
        "run_ts", "source", "layout", F.lit("list").alias("kind"), "link", "area"
    )
    details = ex.extract_details(t.captures, t.site_sources, ["interhouse"]).select(
        "run_ts", "source", "layout", F.lit("detail").alias("kind"), "link", "area"
    )
    return cards.unionByName(details)


# ------------------------------------------------------------------ a user-supplied site


def portal_cards(doc: Node) -> list[dict]:
    """A user's list spec for a portal of figure cards (type name 'huurzone').

    Returns raw fields per card; the shared job cleans them like any layout.
    """
    out = []
    for i, card in enumerate(select(doc, "div.col-12")):
        a = select_one(card, "a.propertyLink")
        fig = None if a is None else select_one(a, "figure.property")
        if fig is None or a.get("href") is None:
            continue
        area = text_of(fig, "div.bottom li")
        out.append({
            "ordinal": i,
            "address": text_of(fig, "span.street"),
            "link": a.get("href"),
            "city": text_of(fig, "span.city"),
            "price": text_of(fig, "span.price"),
            "area": None if area is None else area.replace("icon-meter", "").strip(),
            "keep": True,
        })
    return out


def portal_record(doc: Node) -> dict:
    """A user's detail spec for the same portal: heading as address, nothing else."""
    return {"address": text_of(doc, "h1")}


CUSTOM_SITES = {"huurzone": (portal_cards, portal_record)}


def extract_custom(spark: SparkSession, base: str) -> DataFrame:
    """Cards of sources whose type is handled by a user-supplied spec, through the shared job."""
    t = Tables(spark, base)
    return ex.extract_cards(t.captures, t.site_sources, list(CUSTOM_SITES), CUSTOM_SITES)


# ------------------------------------------------------------------ errors and previews


def quarantine_errors(spark: SparkSession, base: str) -> DataFrame:
    """Errors of a crawl: invalid or failed captures, unknown site types and pages a spec failed on.

    A failed page yields no cards, so paging of its source stops there; other
    pages and sources go on.
    """
    t = Tables(spark, base)
    raw = ex.raw_cards_from_pages(ex.usable_pages(t.captures, t.site_sources), t.site_sources)
    return crawl_errors(t.captures, t.site_sources, raw)


def crawl_errors(captures: DataFrame, sources: DataFrame, raw: DataFrame) -> DataFrame:
    """Errors of captures, of source types and of the pages read into ``raw`` card fields."""
    dispatch = pg.dispatch_errors(pg.site_dispatch(sources))
    return reduce(DataFrame.unionByName, [pg.capture_errors(captures, sources), dispatch, ex.extraction_errors(raw)])


def error_report(spark: SparkSession, base: str) -> DataFrame:
    """Outbox messages listing the errors of each run: one, or numbered parts where there are many.

    The errors are written once, to a new folder under the checkpoint folder,
    and the messages are made from that table and written beside it.
    """
    folder = job_dir(spark, "error-report")
    errors = write_step(quarantine_errors(spark, base), f"{folder}/errors")
    return write_step(rp.error_messages(errors), f"{folder}/error_outbox")


def preview_listings(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """First three cards of each source run, with the status of their captured detail page."""
    t = Tables(spark, base)
    return pg.preview_listings(t.raw_cards, t.captures, t.site_sources, n)


def detail_enrichment(spark: SparkSession, base: str) -> DataFrame:
    """Cards joined to their captured detail page, filling gaps in city, price and area.

    The latest successful detail record per link is used; a card's own value
    wins whenever it has one (a price of 0 counts as missing).
    """
    t = Tables(spark, base)
    src = t.site_sources.select("source", layout_of("site_type").alias("layout"), site_root("url").alias("root"))
    cards = t.raw_cards.join(broadcast_if_small(src), "source", "left").withColumn("layout", F.coalesce("layout", F.lit("other")))
    cards = cards.select(
        "run_ts", "source", "page_num", "position", "address",
        resolve_link(F.col("link"), F.col("root")).alias("link_abs"),
        parse_city("city", "layout").alias("card_city"),
        parse_price("price_text").alias("card_price"),
        normalize_area("area_text", "layout").alias("card_area"),
    )
    det = ex.extract_details(t.captures, t.site_sources).where(F.col("status").between(200, 399))
    latest = det.groupBy("link").agg(
        F.max(F.struct("run_ts", "city", "price", "area")).alias("_d")
    ).select("link", F.col("_d.city").alias("d_city"), F.col("_d.price").alias("d_price"), F.col("_d.area").alias("d_area"))
    j = cards.join(latest, cards["link_abs"] == latest["link"], "left")
    return j.select(
        "run_ts", "source", "page_num", "position", "address", "link_abs",
        F.coalesce("card_city", "d_city").alias("city"),
        F.when(F.col("card_price") > 0, F.col("card_price")).otherwise(F.coalesce("d_price", "card_price")).alias("price"),
        F.coalesce("card_area", "d_area").alias("area"),
        F.col("link").isNotNull().alias("has_detail"),
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (as views); the tests compare the
# jobs with them.

SITE_DISPATCH_SQL = f"""
SELECT source, site_type, {q.layout('site_type')} AS layout,
    CASE lower(site_type) WHEN 'interhouse' THEN 'Utrecht' WHEN 'interhouse-utrecht' THEN 'Utrecht'
        WHEN 'interhouse-amersfoort' THEN 'Amersfoort' WHEN 'nederwoon' THEN 'Amersfoort'
        WHEN 'nederwoon-amersfoort' THEN 'Amersfoort' WHEN 'nederwoon-utrecht' THEN 'Utrecht' END AS location,
    {q.layout('site_type')} IS NULL AS error
FROM site_sources"""

PAGE_FRONTIER_SQL = f"""
WITH s AS (
    SELECT source, url, {q.layout('trim(site_type)')} AS layout FROM site_sources WHERE enabled AND url IS NOT NULL),
p AS (
    SELECT source, url, layout, unnest(range(1, CASE WHEN layout IN ('vdbunt', 'zonnenberg', 'nederwoon') THEN 1 ELSE 5 END + 1)) AS page_num
    FROM s WHERE layout IS NOT NULL)
SELECT source, layout, CAST(page_num AS INTEGER) AS page_num,
    CASE WHEN page_num = 1 THEN url
         WHEN layout = 'pararius' THEN url || CASE WHEN ends_with(url, '/') THEN '' ELSE '/' END || 'page-' || page_num
         WHEN layout = 'ditters' THEN url || '&page=' || page_num
         WHEN layout = 'interhouse' THEN url || '&paging=' || page_num
         WHEN layout = 'vastgoednederland' THEN url || '&p=' || page_num
         WHEN layout = 'vbt' THEN url || '/' || page_num END AS url
FROM p"""

PAGE_SCAN_SQL = """
SELECT DISTINCT c.run_ts, c.source, c.page_num, c.url, c.html
FROM captures c JOIN site_sources s ON c.source = s.source
WHERE c.kind = 'list' AND c.html IS NOT NULL AND c.status BETWEEN 200 AND 399
    AND (lower(trim(s.site_type)) <> 'zonnenberg' OR c.status = 200)"""

CAPTURES_INGEST_SQL = f"""
SELECT DISTINCT run_ts, source, kind, page_num, url, status, html, landed_at FROM captures c
WHERE kind IN ('list', 'detail')
    AND NOT (kind = 'list' AND (page_num IS NULL OR page_num < 1))
    AND NOT (kind = 'detail' AND page_num IS NOT NULL)
    AND status BETWEEN 200 AND 399
    AND html IS NOT NULL AND NOT regexp_matches(html, '^{q.WS}*$')
    AND source IN (SELECT source FROM site_sources)"""

CAPTURE_LATENCY_SQL = f"""
SELECT {q.local_date('run_ts')} AS run_date, source, count(*) AS rows,
    count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(run_ts) > CAST(3600 AS BIGINT) * 1000000) AS late_rows,
    CAST(floor(max(epoch_us(landed_at) - epoch_us(run_ts)) / 1000000) AS BIGINT) AS max_lag_s
FROM (SELECT DISTINCT * FROM captures) GROUP BY ALL"""

RUN_MANIFEST_SQL = """
SELECT run_ts, source, count(DISTINCT page_num) AS n_pages, max(page_num) AS max_page,
    coalesce(min(page_num) = 1 AND count(DISTINCT page_num) = max(page_num), false) AS complete,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed,
    max(landed_at) > run_ts + INTERVAL 1 HOUR AS late
FROM captures WHERE kind = 'list' GROUP BY run_ts, source"""

SOURCE_HEALTH_SQL = """
SELECT run_ts, source, count(DISTINCT page_num) AS pages,
    count(DISTINCT page_num) FILTER (WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL) AS ok_pages,
    count(DISTINCT page_num) - count(DISTINCT page_num) FILTER (WHERE status BETWEEN 200 AND 399 AND html IS NOT NULL) AS failed_pages,
    max(page_num) AS max_page, max(landed_at) AS last_landed
FROM captures WHERE kind = 'list' GROUP BY run_ts, source"""

SOURCE_OUTAGES_SQL = f"""
WITH ok AS (
    SELECT source, max({q.local_date('run_ts')}) AS last_ok FROM captures
    WHERE kind = 'list' AND status BETWEEN 200 AND 399 AND html IS NOT NULL
        AND {q.local_date('run_ts')} <= {q.LAST_CAPTURE_DATE}
    GROUP BY source)
SELECT s.source, ok.last_ok, CAST({q.LAST_CAPTURE_DATE} - ok.last_ok AS INTEGER) AS days_down,
    ok.last_ok IS NULL OR {q.LAST_CAPTURE_DATE} - ok.last_ok > 7 AS at_risk
FROM (SELECT DISTINCT source FROM site_sources WHERE enabled) s LEFT JOIN ok USING (source)"""

PREVIEW_LISTINGS_SQL = f"""
WITH top AS (
    SELECT c.run_ts, c.source, c.page_num, c.position, c.address,
        {q.resolve_link('c.link', q.site_root('s.url'))} AS link_abs
    FROM raw_cards c LEFT JOIN site_sources s ON c.source = s.source
    QUALIFY row_number() OVER (PARTITION BY c.run_ts, c.source
        ORDER BY c.page_num, c.position, c.address NULLS FIRST, c.link NULLS FIRST) <= 3),
latest AS (
    SELECT url, status AS detail_status FROM captures WHERE kind = 'detail'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY landed_at DESC, status DESC) = 1)
SELECT t.run_ts, t.source, t.page_num, t.position, t.address, t.link_abs, l.detail_status
FROM top t LEFT JOIN latest l ON t.link_abs = l.url"""
