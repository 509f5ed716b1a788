"""Named jobs over the stored listing state and one day's sightings.

The day defaults to the first Amsterdam run date in the cards: the stored
state was last written before that day, so it is the next day to merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.functions.text import clean_text
from rentwatch.operators import state as st
from rentwatch.plans import sql_parts as q
from rentwatch.plans.common import Tables, first_run_date

DEFAULT_DAYS = 7
DEFAULT_MAX_PRICE = 1500
DEFAULT_MAX_PAGES = 5


def _as_of(t: Tables, as_of):
    return as_of if as_of is not None else first_run_date(t.raw_cards)


def stale_split(spark: SparkSession, base: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Stored rows marked expired when unseen for more than ``days`` before ``as_of``."""
    t = Tables(spark, base)
    return st.expire_stale(t.stored_property, _as_of(t, as_of), days)


def stored_key_winners(spark: SparkSession, base: str) -> DataFrame:
    """One stored row per broker and listing key; the largest id wins."""
    return st.dedupe_key(Tables(spark, base).stored_property)


def upgraded_listings(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The legacy property table in the listings schema."""
    t = Tables(spark, base)
    return st.schema_upgrade(t.stored_property, _as_of(t, as_of))


def _default_broker(t: Tables) -> int:
    return t.broker_registry.agg(F.min("broker_id")).first()[0]


def broker_state(spark: SparkSession, base: str, broker_id=None, as_of=None) -> DataFrame:
    """One broker's stored rows as the comparison reads them."""
    t = Tables(spark, base)
    b = broker_id if broker_id is not None else _default_broker(t)
    return st.state_scan(t.stored_property, b, _as_of(t, as_of))


def state_without_address(spark: SparkSession, base: str, broker_id=None, address=None) -> DataFrame:
    """Stored rows minus every row of one broker and exact address.

    Without arguments the pair of the lowest stored id with both set is removed.
    """
    t = Tables(spark, base)
    if broker_id is None or address is None:
        row = (
            t.stored_property.where(F.col("broker_id").isNotNull() & F.col("adres").isNotNull())
            .orderBy("property_id")
            .select("broker_id", "adres")
            .first()
        )
        broker_id, address = (row[0], row[1]) if row else (-1, "")
    return st.delete_listings(t.stored_property, broker_id, address)


def integrity_violations(spark: SparkSession, base: str) -> DataFrame:
    """Key, reference and required-value violations of the stored tables."""
    t = Tables(spark, base)
    return st.integrity_check(t.stored_property, t.broker_registry)


def registered_brokers(spark: SparkSession, base: str) -> DataFrame:
    """The broker registry with every new enabled source added."""
    t = Tables(spark, base)
    registry, _errors = st.broker_register(t.site_sources, t.broker_registry)
    return registry


def day_sightings(t: Tables, as_of, max_pages=DEFAULT_MAX_PAGES, max_price=DEFAULT_MAX_PRICE) -> DataFrame:
    return st.prepared_sightings(t.raw_cards, t.broker_registry, t.site_sources, as_of, max_pages, max_price)


def classified_sightings(
    spark: SparkSession, base: str, as_of=None, max_pages=DEFAULT_MAX_PAGES, max_price=DEFAULT_MAX_PRICE
) -> DataFrame:
    """The day's prepared sightings marked new or existing against the stored state."""
    t = Tables(spark, base)
    d = _as_of(t, as_of)
    c = st.classify_listings(day_sightings(t, d, max_pages, max_price), t.stored_property)
    return c.select(
        "broker_id", "address_key", "link_key", "price_key", "run_ts", "page_num", "position",
        clean_text("address").alias("address"), "price", "status",
    )


def refreshed_state(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Stored rows after the day's refresh of last_seen."""
    t = Tables(spark, base)
    d = _as_of(t, as_of)
    return st.refresh_last_seen(t.stored_property, day_sightings(t, d), d).select(
        "property_id", "broker_id", "adres", "last_seen", "refreshed"
    )


def inserted_listings(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The day's new listings as they are appended to the state."""
    t = Tables(spark, base)
    d = _as_of(t, as_of)
    inserted = st.listing_insert(t.stored_property, day_sightings(t, d), t.site_sources, d)
    return inserted.drop("address_key", "link_key", "price_key")


def merged_state(spark: SparkSession, base: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """The day's change feed: every stored and inserted row with its status."""
    t = Tables(spark, base)
    d = _as_of(t, as_of)
    return st.state_merge(t.stored_property, day_sightings(t, d), t.site_sources, d, days).select(
        "listing_id", "broker_id", "address", "price_key", "last_seen", "status"
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (as views); the day defaults to
# the first Amsterdam run date of the cards, as in the jobs.

STALE_SPLIT_SQL = f"""
SELECT property_id, broker_id, adres, last_seen,
    coalesce(last_seen < {q.FIRST_RUN_DATE} - 7, false) AS expired
FROM stored_property"""

STORED_KEY_WINNERS_SQL = f"""
SELECT broker_id, {q.key('adres')} AS address_key, {q.key('hyperlink')} AS link_key,
    {q.strip('price')} AS price_key, max(property_id) AS property_id
FROM stored_property GROUP BY ALL"""

UPGRADED_LISTINGS_SQL = f"""
SELECT property_id AS listing_id, broker_id, adres AS address, hyperlink AS link, 'Onbekend' AS city,
    CASE WHEN regexp_matches({q.strip('price')}, '^[0-9]+$') THEN TRY_CAST({q.strip('price')} AS BIGINT) END AS price,
    size AS area, CAST(NULL AS DATE) AS first_seen, coalesce(last_seen, {q.FIRST_RUN_DATE}) AS last_seen
FROM stored_property"""

BROKER_STATE_SQL = f"""
SELECT property_id, adres, hyperlink, price, size, last_seen, {q.FIRST_RUN_DATE} AS read_date, 'Onbekend' AS city
FROM stored_property WHERE broker_id = (SELECT min(broker_id) FROM broker_registry)"""

STATE_WITHOUT_ADDRESS_SQL = """
WITH target AS (
    SELECT broker_id, adres FROM stored_property WHERE broker_id IS NOT NULL AND adres IS NOT NULL
    ORDER BY property_id LIMIT 1)
SELECT property_id, broker_id, adres FROM stored_property s
WHERE NOT coalesce(s.broker_id = (SELECT broker_id FROM target) AND s.adres = (SELECT adres FROM target), false)"""

INTEGRITY_VIOLATIONS_SQL = """
SELECT 'stored_property' AS tbl, property_id AS row_id, 'missing_broker' AS rule FROM stored_property WHERE broker_id IS NULL
UNION ALL
SELECT 'stored_property', property_id, 'orphan_broker' FROM stored_property
    WHERE broker_id IS NOT NULL AND broker_id NOT IN (SELECT broker_id FROM broker_registry WHERE broker_id IS NOT NULL)
UNION ALL
SELECT 'stored_property', property_id, 'duplicate_id' FROM stored_property
    WHERE property_id IN (SELECT property_id FROM stored_property GROUP BY property_id HAVING count(*) > 1)
UNION ALL
SELECT 'broker_registry', broker_id, 'duplicate_id' FROM broker_registry
    WHERE broker_id IN (SELECT broker_id FROM broker_registry GROUP BY broker_id HAVING count(*) > 1)
UNION ALL
SELECT 'broker_registry', broker_id, 'null_required' FROM broker_registry WHERE broker_name IS NULL OR hyperlink IS NULL"""

CLASSIFIED_SIGHTINGS_SQL = f"""
WITH {q.day_ctes()}
SELECT broker_id, address_key, link_key, price_key, run_ts, page_num, position, {q.clean('address')} AS address,
    price, status
FROM classified"""

REFRESHED_STATE_SQL = f"""
WITH {q.day_ctes()}
SELECT property_id, broker_id, adres, last_seen_after AS last_seen, refreshed FROM refreshed"""

MERGED_STATE_SQL = f"""
WITH {q.day_ctes()}
SELECT property_id AS listing_id, broker_id, adres AS address, price_key, last_seen_after AS last_seen,
    CASE WHEN coalesce(last_seen_after < {q.FIRST_RUN_DATE} - 7, false) THEN 'removed'
         WHEN refreshed THEN 'refreshed' ELSE 'unchanged' END AS status
FROM refreshed
UNION ALL
SELECT {q.stable_id('broker_id', 'address_key', 'link_key', 'price_key')}, broker_id, {q.clean('address')}, price_key,
    {q.FIRST_RUN_DATE}, 'new'
FROM classified WHERE status = 'new'"""

REGISTERED_BROKERS_SQL = f"""
SELECT broker_id, broker_name, hyperlink, false AS created FROM broker_registry
UNION ALL
SELECT {q.stable_id('source')}, source, url, true FROM site_sources
WHERE enabled AND url IS NOT NULL AND source NOT IN (SELECT broker_name FROM broker_registry)"""

INSERTED_LISTINGS_SQL = f"""
WITH {q.day_ctes()}
SELECT {q.stable_id('c.broker_id', 'c.address_key', 'c.link_key', 'c.price_key')} AS listing_id, c.broker_id,
    {q.clean('c.address')} AS address,
    {q.resolve_link('c.link', q.site_root('s.url'))} AS link,
    {q.city('c.city', "coalesce(" + q.layout('s.site_type') + ", 'other')")} AS city,
    c.price,
    {q.area('c.area_text', "coalesce(" + q.layout('s.site_type') + ", 'other')")} AS area,
    {q.FIRST_RUN_DATE} AS first_seen, {q.FIRST_RUN_DATE} AS last_seen
FROM classified c LEFT JOIN site_sources s ON c.source = s.source
WHERE c.status = 'new'"""
