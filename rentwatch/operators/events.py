"""Listing events over many days: new, removed and new-again listings.

Running the daily state transition (refresh, insert, expire) once per
calendar day would read and rewrite the whole state every day. Instead the
days are computed together with one shuffle:

* Every interaction of the transition stays inside one group: a key match
  needs equal address keys, and the address-wide refresh needs equal
  address text, and both imply an equal *address group* (the address key
  with inner white space collapsed). So the state and all days' sightings
  are partitioned by (broker_id, address group) and each group is
  replayed on its own.
* A row's expiry day has a closed form (``last_seen + days + 1``), so a
  group needs work only on days it has sightings; days without any are
  skipped, not simulated.
* Sightings are reduced to one row per (broker, day, key) inside that same
  partitioning, so a group's size is bounded by its distinct listing
  versions times the days, not by how many cards repeated them, and the
  replay needs no shuffle of its own.

The per-group replay is a small Python function applied with
``applyInArrow``; everything before it (paging, capping, keys, broker
lookup) is native Spark.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.functions.text import clean_text, lit_date, stable_id
from rentwatch.operators.state import group_key, stored_keys

EVENT_SCHEMA = (
    "event_date DATE, status STRING, broker_id BIGINT, address STRING, price_key STRING, listing_id BIGINT"
)

_EPOCH = dt.date(1970, 1, 1)


def _ordinal(d) -> int:
    d = d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
    return (d - _EPOCH).days


def state_rows(stored: DataFrame) -> DataFrame:
    """Stored rows as replay input (kind 'r'), keyed from their stored text,
    hash-partitioned like the sightings."""
    keyed = stored_keys(stored)
    return keyed.select(
        "broker_id",
        group_key("address_key").alias("group_key"),
        F.lit("r").alias("kind"),
        F.col("property_id").alias("listing_id"),
        F.col("adres").alias("address"),
        "address_key",
        "link_key",
        "price_key",
        F.unix_date("last_seen").cast("bigint").alias("step"),
        F.lit(None).cast("string").alias("payload"),
    ).repartition("broker_id", "group_key")


def sighting_rows(sightings: DataFrame, step: Column, payload: list[str] | None = None) -> DataFrame:
    """Prepared sightings of all steps as replay input (kind 's'); keeps their partitioning.

    ``payload`` names sighting columns carried through the replay (as JSON)
    onto the sighting's 'new' event.
    """
    carried = F.to_json(F.struct(*payload)) if payload else F.lit(None).cast("string")
    return sightings.select(
        "broker_id",
        "group_key",
        F.lit("s").alias("kind"),
        stable_id("broker_id", "address_key", "link_key", "price_key").alias("listing_id"),
        clean_text("address").alias("address"),
        "address_key",
        "link_key",
        "price_key",
        step.alias("step"),
        carried.alias("payload"),
    )


@dataclass(frozen=True)
class Days:
    """Replay steps that are calendar days, as days since 1970."""

    first: int
    last: int

    def date(self, step: int) -> int:
        return step

    def on_or_after(self, day: int) -> int:
        return max(day, self.first)


@dataclass(frozen=True)
class Runs:
    """Replay steps that are crawl runs: their times in microseconds, ascending, and their dates."""

    times: list[int]
    dates: list[int]

    @property
    def last(self) -> int:
        return self.times[-1]

    def date(self, step: int) -> int:
        return self.dates[bisect_left(self.times, step)]

    def on_or_after(self, day: int) -> int:
        at = bisect_left(self.dates, day)
        return self.times[at] if at < len(self.times) else self.last + 1


def _replay(table, steps: Days | Runs, days: int, keep_after: frozenset):
    """Replay one (broker, address group), step by step; returns REPLAY_SCHEMA rows.

    A held row is ``[listing_id, address, key, last_seen, since]``. On each step with
    sightings, in order: rows that fell due before it are removed, on the
    step they were due; keys already held are existing and refresh every
    row sharing a matched row's exact address; other keys are inserted;
    rows now due are removed. Steps without sightings need no work. Rows
    held after a step of ``keep_after`` come out with status 'held'.
    """
    import pyarrow as pa

    cols = table.to_pydict()
    broker, group = cols["broker_id"][0], cols["group_key"][0]
    state, by_step, out = [], {}, []
    for kind, listing, address, *key, step, carried in zip(*(cols[c] for c in (
            "kind", "listing_id", "address", "address_key", "link_key", "price_key", "step", "payload"))):
        if kind == "r":
            state.append([listing, address, tuple(key), step, None])
        elif step <= steps.last:
            by_step.setdefault(step, {}).setdefault(tuple(key), (listing, address, carried))

    def expire(until: int) -> list:
        kept = []
        for row in state:
            due = None if row[3] is None else steps.on_or_after(row[3] + days + 1)
            if due is None or due > until:
                kept.append(row)
            else:
                out.append((due, "removed", *row, None))
        return kept

    for step in sorted(keep_after.union(by_step)):
        state, seen, day = expire(step - 1), by_step.get(step, {}), steps.date(step)
        held = {row[2] for row in state}
        matched = {row[1] for row in state if row[2] in seen and row[1] is not None}
        for row in state:
            if row[1] in matched:
                row[3] = day
        for key, (listing, address, carried) in seen.items():
            if key not in held:
                state.append([listing, address, key, day, day])
                out.append((step, "new", listing, address, key, day, day, carried))
        state = expire(step)
        if step in keep_after:
            out += [(step, "held", *row, None) for row in state]
    state = expire(steps.last)
    step, status, listing, address, keys, last_seen, since, carried = zip(*out) if out else [()] * 8
    address_key, link_key, price_key = zip(*keys) if keys else [()] * 3
    text, day = pa.string(), pa.int32()
    return pa.table({
        "step": pa.array(step, pa.int64()), "status": pa.array(status, text), "broker_id": pa.array([broker] * len(out), pa.int64()),
        "address": pa.array(address, text), "price_key": pa.array(price_key, text), "listing_id": pa.array(listing, pa.int64()),
        "group_key": pa.array([group] * len(out), text), "address_key": pa.array(address_key, text),
        "link_key": pa.array(link_key, text), "last_seen_day": pa.array(last_seen, day), "since_day": pa.array(since, day),
        "payload": pa.array(carried, text)})


REPLAY_SCHEMA = (
    "step BIGINT, status STRING, broker_id BIGINT, address STRING, price_key STRING, listing_id BIGINT, "
    "group_key STRING, address_key STRING, link_key STRING, last_seen_day INT, since_day INT, payload STRING"
)


def replay_steps(
    sightings: DataFrame, stored: DataFrame, steps: Days | Runs, days: int = 7, keep_after: Iterable[int] = (),
    payload: list[str] | None = None,
) -> DataFrame:
    """Everything that happens to the stored listings over the steps: REPLAY_SCHEMA rows.

    Status is 'new', 'removed' or, after each step of ``keep_after``, 'held'.
    ``since_day`` is the day a listing was inserted, NULL for stored ones.
    """
    step = F.unix_micros("run_ts") if isinstance(steps, Runs) else F.unix_date("run_date").cast("bigint")
    rows, kept = state_rows(stored).unionByName(sighting_rows(sightings, step, payload)), frozenset(keep_after)

    def replay(table):
        return _replay(table, steps, days, kept)

    return rows.groupBy("broker_id", "group_key").applyInArrow(replay, REPLAY_SCHEMA)


def replay_groups(
    sightings: DataFrame, stored: DataFrame, first_day, last_day, days: int = 7, with_state: bool = False,
    payload: list[str] | None = None,
) -> DataFrame:
    """The replay of every calendar day; ``with_state`` adds the listings held after ``last_day``."""
    steps = Days(_ordinal(first_day), _ordinal(last_day))
    return replay_steps(sightings, stored, steps, days, [steps.last] if with_state else [], payload)


def events_of(history: DataFrame) -> DataFrame:
    """The new and removed listings of a replay of days."""
    return history.where(F.col("status") != "held").select(
        F.date_from_unix_date(F.col("step").cast("int")).alias("event_date"), "status", "broker_id", "address", "price_key", "listing_id")


def final_state(sightings: DataFrame, stored: DataFrame, first_day, last_day, days: int = 7) -> DataFrame:
    """The listings held after ``last_day``: every row not removed, with its last_seen."""
    return held_listings(replay_groups(sightings, stored, first_day, last_day, days, with_state=True))


def held_listings(history: DataFrame) -> DataFrame:
    """The listings a replay with ``with_state`` still held at its end."""
    return history.where(F.col("status") == "held").select(
        "listing_id", "broker_id", "address", "price_key",
        F.date_from_unix_date("last_seen_day").alias("last_seen"),
    )


def held_periods(history: DataFrame) -> DataFrame:
    """The periods in which a listing was held, from a replay of days ``with_state``.

    ``valid_from`` is NULL for listings stored before the first day, and
    ``valid_to``, the day a listing was removed, for those held at the end.
    """
    removed = F.col("status") == "removed"
    return history.where(F.col("status") != "new").select(
        "listing_id", "broker_id", "address", "price_key",
        F.date_from_unix_date("since_day").alias("valid_from"),
        F.when(removed, F.date_from_unix_date(F.col("step").cast("int"))).alias("valid_to"),
        F.date_from_unix_date("last_seen_day").alias("last_seen"),
    )


def held_on(periods: DataFrame, day) -> DataFrame:
    """The periods of the listings held after ``day``: the stored state as it was then."""
    d = lit_date(day)
    began = F.col("valid_from").isNull() | (F.col("valid_from") <= d)
    return periods.where(began & (F.col("valid_to").isNull() | (F.col("valid_to") > d)))


def listing_events(
    sightings: DataFrame, stored: DataFrame, first_day, last_day, days: int = 7
) -> DataFrame:
    """New and removed events for every day from ``first_day`` to ``last_day``.

    ``sightings`` are prepared sightings of all days (one row per broker,
    run date and key); ``stored`` is the legacy state before the first day.
    Equals applying the daily transition to each calendar day in turn.
    """
    return events_of(replay_groups(sightings, stored, first_day, last_day, days))


def daily_new_counts(events: DataFrame) -> DataFrame:
    """Per event date and broker: how many listings were new and how many removed."""
    return events.groupBy("event_date", "broker_id").agg(
        F.count_if(F.col("status") == "new").alias("n_new"),
        F.count_if(F.col("status") == "removed").alias("n_removed"),
    )


def relisted_listings(events: DataFrame) -> DataFrame:
    """'new' events of keys that had an earlier 'removed' event, with the gap in days.

    The latest earlier removal is found with a running ``max`` over a window
    per key ordered by date; only a removal strictly before the new event's
    date counts.
    """
    from pyspark.sql.window import Window

    from rentwatch.functions.text import key_text

    ev = events.select(
        "event_date", "status", "broker_id",
        key_text("address").alias("address_key"), "price_key",
    )
    w = (
        Window.partitionBy("broker_id", "address_key", "price_key")
        .orderBy("event_date", "status")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    removed_before = F.max(F.when((F.col("status") == "removed"), F.col("event_date"))).over(w)
    df = ev.withColumn("removed_date", removed_before)
    df = df.where((F.col("status") == "new") & F.col("removed_date").isNotNull() & (F.col("removed_date") < F.col("event_date")))
    return df.select(
        "event_date", "broker_id", "address_key", "price_key", "removed_date",
        F.datediff("event_date", "removed_date").cast("int").alias("gap_days"),
    )
