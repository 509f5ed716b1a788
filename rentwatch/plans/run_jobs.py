"""Whole runs: captured pages to state, events, digests, summaries and errors, in batch or as a stream.

The batch job extracts every usable list page, prepares the sightings
(paging, price cap, broker lookup, keys) and replays each day against the
stored state; every output derives from that one replay. The streams turn a
stream of cards or captures into the same events; their jobs write into a
fresh folder under the session's checkpoint folder and return the events
they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.operators import events as ev
from rentwatch.operators import extract as ex
from rentwatch.operators import reports as rp
from rentwatch.operators import state as st
from rentwatch.operators.cards import page_cutoff
from rentwatch.plans.common import Tables
from rentwatch.plans.event_jobs import (
    DEFAULT_DAYS,
    DEFAULT_MAX_PAGES,
    DEFAULT_MAX_PRICE,
    DIGEST_FIELDS,
    digests_of_history,
    run_date_range,
)
from rentwatch.plans.page_jobs import crawl_errors
from rentwatch.sources.tables import job_dir, read_stream, write_step
from rentwatch.streaming import listing_stream as ls


def listing_run_batch(spark: SparkSession, base: str, days: int = DEFAULT_DAYS, out_dir: str | None = None) -> DataFrame:
    """Run every day of a captured crawl, write all its outputs, and return its events.

    Pages are parsed once, into ``<out>/card_fields``; cards and errors both
    come from that table. ``<out>`` is a new folder under the checkpoint
    folder unless given. It also gets ``errors``, ``error_outbox`` (a message
    per run with errors) and the tables of ``write_history``. A run that died
    can be repeated with the same folder: finished tables are kept.
    """
    t = Tables(spark, base)
    out = out_dir or job_dir(spark, "listing-run")
    raw = write_step(ex.raw_cards_from_pages(ex.usable_pages(t.captures, t.site_sources), t.site_sources), f"{out}/card_fields")
    errors = write_step(crawl_errors(t.captures, t.site_sources, raw), f"{out}/errors")
    write_step(rp.error_messages(errors), f"{out}/error_outbox")
    cards = write_step(ex.finish_cards(raw), f"{out}/cards")
    return write_history(cards, t.broker_registry, t.site_sources, t.stored_property, out, days)


def write_history(
    cards: DataFrame,
    brokers: DataFrame,
    sources: DataFrame,
    stored: DataFrame,
    out: str,
    days: int = DEFAULT_DAYS,
    max_pages: int = DEFAULT_MAX_PAGES,
    max_price: int = DEFAULT_MAX_PRICE,
) -> DataFrame:
    """Replay all days of raw or extracted cards, write what follows from them, and return the events.

    ``<out>/sightings``  prepared sightings of every day
    ``<out>/history``    the replay: events, and the listings held at the end
    ``<out>/events``     new and removed listings per day (the change feed)
    ``<out>/state``      the listings held after the last day
    ``<out>/outbox``     a digest message per day with new listings
    ``<out>/summary``    counts per day and source, and per day in total
    """
    first, last = run_date_range(cards)
    if first is None:  # no day to run: the stored listings stay as they are
        first = last = dt.date.min
    sightings = st.prepared_sightings(cards, brokers, sources, None, max_pages, max_price)
    if "area_text" not in sightings.columns:
        sightings = sightings.withColumnRenamed("area", "area_text")
    sightings = write_step(sightings, f"{out}/sightings")
    history = write_step(
        ev.replay_groups(sightings, stored, first, last, days, with_state=True, payload=DIGEST_FIELDS), f"{out}/history")
    events = write_step(ev.events_of(history), f"{out}/events")
    write_step(ev.held_listings(history), f"{out}/state")
    write_step(digests_of_history(history, sightings, brokers, sources), f"{out}/outbox")
    counts = ev.daily_new_counts(events)
    write_step(rp.daily_summaries(cards, page_cutoff(cards, max_pages), sightings, counts, brokers), f"{out}/summary")
    return events


def stream_captures(spark: SparkSession, base: str, out: str) -> None:
    """Run the stream over the captures present now, then merge the runs that still wait for pages.

    A later call with the same folder resumes from its checkpoint. See
    ``listing_stream`` for the tables written.
    """
    t = Tables(spark, base)
    captures, state = read_stream(spark, base, "captures"), (t.broker_registry, t.site_sources, t.stored_property, out)
    ls.start_capture_stream(captures, *state).awaitTermination()
    ls.close_capture_stream(t.captures, *state)


def run_ledger(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The whole run as a stream over captures; returns its ledger, one row of counts per run."""
    out = out_dir or job_dir(spark, "run-ledger")
    stream_captures(spark, base, out)
    return ls.read_ledger(spark, out)


def listing_run_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The whole run as a stream over captures; returns the listings that each run brought or removed."""
    out = out_dir or job_dir(spark, "listing-run-stream")
    stream_captures(spark, base, out)
    return ls.read_changes(spark, out)


def card_stream_events(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Listing events over the card table read as a stream; returns the events written."""
    t = Tables(spark, base)
    out = out_dir or job_dir(spark, "card-stream")
    cards = read_stream(spark, base, "raw_cards")
    ls.start_card_stream(cards, t.broker_registry, t.site_sources, t.stored_property, out).awaitTermination()
    return ls.read_events(spark, out)
