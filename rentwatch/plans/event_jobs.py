"""Named jobs over the listing history: events per day, counts and relistings.

The history runs over every Amsterdam calendar day from the first to the
last run date in the cards, starting from the stored legacy state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.functions.text import run_date
from rentwatch.operators import events as ev
from rentwatch.operators import reports as rp
from rentwatch.operators import state as st
from rentwatch.plans.common import Tables

DEFAULT_DAYS = 7
DEFAULT_MAX_PRICE = 1500
DEFAULT_MAX_PAGES = 5


def run_date_range(cards: DataFrame):
    """First and last Amsterdam run date of a card or capture table (one small action)."""
    r = cards.agg(F.min(run_date("run_ts")), F.max(run_date("run_ts"))).first()
    return r[0], r[1]


def events_from_cards(
    cards: DataFrame,
    brokers: DataFrame,
    sources: DataFrame,
    stored: DataFrame,
    days: int = DEFAULT_DAYS,
    max_pages: int = DEFAULT_MAX_PAGES,
    max_price: int = DEFAULT_MAX_PRICE,
    date_range=None,
) -> DataFrame:
    """Daily new and removed events of a card table against the stored state."""
    first, last = date_range or run_date_range(cards)
    if first is None:
        return cards.sparkSession.createDataFrame([], ev.EVENT_SCHEMA)
    sightings = st.prepared_sightings(cards, brokers, sources, None, max_pages, max_price)
    return ev.listing_events(sightings, stored, first, last, days)


def listing_events(spark: SparkSession, base: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """New and removed listing events of every day in the card history."""
    t = Tables(spark, base)
    return events_from_cards(t.raw_cards, t.broker_registry, t.site_sources, t.stored_property, days)


def daily_new_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per broker and day: listings new and listings removed."""
    return ev.daily_new_counts(listing_events(spark, base))


def relisted_listings(spark: SparkSession, base: str) -> DataFrame:
    """Listings reported new again after they had been removed, with the gap in days."""
    return ev.relisted_listings(listing_events(spark, base))


def listing_state(spark: SparkSession, base: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """The listings held after the last day of the card history, with their last sighting day."""
    t = Tables(spark, base)
    first, last = run_date_range(t.raw_cards)
    sightings = st.prepared_sightings(t.raw_cards, t.broker_registry, t.site_sources, None)
    return ev.final_state(sightings, t.stored_property, first, last, days)


def listing_history(spark: SparkSession, base: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Every period in which a listing was held; ``events.held_on`` gives the state of any past day from it."""
    t = Tables(spark, base)
    first, last = run_date_range(t.raw_cards)
    if first is None:  # no day to run: the stored listings are held all along
        first = last = dt.date.min
    sightings = st.prepared_sightings(t.raw_cards, t.broker_registry, t.site_sources, None)
    return ev.held_periods(ev.replay_groups(sightings, t.stored_property, first, last, days, with_state=True))


DIGEST_FIELDS = ["source", "run_ts", "page_num", "position", "address", "link", "city", "area_text", "price"]


def daily_digests(spark: SparkSession, base: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """One digest message per day of the card history, listing that day's new listings per broker.

    The card fields a digest shows travel through the replay with each new
    listing, so the cards are read and paged once.
    """
    t = Tables(spark, base)
    first, last = run_date_range(t.raw_cards)
    sightings = st.prepared_sightings(t.raw_cards, t.broker_registry, t.site_sources, None)
    history = ev.replay_groups(sightings, t.stored_property, first, last, days, payload=DIGEST_FIELDS)
    return digests_of_history(history, sightings, t.broker_registry, t.site_sources)


def digests_of_history(history: DataFrame, sightings: DataFrame, brokers: DataFrame, sources: DataFrame) -> DataFrame:
    """One digest message per day of a replay that carried DIGEST_FIELDS of ``sightings``."""
    types = {f.name: f.dataType.simpleString() for f in sightings.schema.fields}
    schema = ", ".join(f"{c} {types[c]}" for c in DIGEST_FIELDS)
    new = history.where(F.col("status") == "new").select(
        F.date_from_unix_date(F.col("step").cast("int")).alias("event_date"), "broker_id",
        F.from_json("payload", schema).alias("_p"),
    ).select("event_date", "broker_id", "_p.*", F.lit("new").alias("status"))
    groups = rp.group_by_broker(new, brokers, sources, by=["event_date"])
    return rp.daily_digest_messages(groups)
