"""Structured Streaming jobs: the listing history from a stream of cards or captured pages.

A micro-batch adds its cards to a log and replays the history from the
earliest day it changes: late cards count in their own run, and a new card
can change which pages of its run count. The replay starts from the
listings held before that day, so the work follows the days that changed,
not the length of the history. Listings are kept after the last day of every
micro-batch and after LATE_DAYS days before it, where most late pages start.

Every table is partitioned by micro-batch and run date and written with
dynamic partition overwrite, so a micro-batch that is repeated after a stop
replaces its own rows. Of each run date the rows of the latest micro-batch
that replayed it count; ``replayed``, written last, has those dates.

``cards``     cards, as they came in
``history``   new, removed and held listings
``replayed``  run dates each micro-batch replayed

For captured pages there are more (see ``merge_pages``), and a source's run
takes part only once its pages are in: when it has as many as a run can
have, or when pages keep arriving WAIT after it started.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentwatch.functions.layouts import SINGLE_PAGE, trimmed_layout
from rentwatch.functions.text import lit_date, run_date
from rentwatch.operators import events as ev
from rentwatch.operators import extract as ex
from rentwatch.operators import reports as rp
from rentwatch.operators import state as st
from rentwatch.operators.cards import page_cutoff
from rentwatch.sources.tables import broadcast_if_small, path_exists

BEGINNING = dt.date(1900, 1, 1)  # before any crawl
LATE_DAYS = 2
WAIT = dt.timedelta(hours=1)
REPLAYED = "keeps BOOLEAN, newest TIMESTAMP, batch_id BIGINT, run_date DATE"
HISTORY = f"{ev.REPLAY_SCHEMA}, batch_id BIGINT, run_date DATE"
PAGES = "run_ts TIMESTAMP, source STRING, page_num INT, page BIGINT, landed_at TIMESTAMP, batch_id BIGINT, run_date DATE"
CARDS = ("run_ts TIMESTAMP, source STRING, layout STRING, page_num INT, position BIGINT, address STRING, link STRING, city STRING, "
         "price BIGINT, area STRING, batch_id BIGINT, run_date DATE")
# What a digest shows of a card.
CARD_SHOWN = ("source STRING, run_ts TIMESTAMP, page_num INT, position BIGINT, address STRING, link STRING, city STRING, "
              "area_text STRING, price BIGINT")
DIGEST_FIELDS = [field.split()[0] for field in CARD_SHOWN.split(", ")]
SIGHTINGS = (f"broker_id BIGINT, group_key STRING, {CARD_SHOWN}, address_key STRING, link_key STRING, price_key STRING, "
             "batch_id BIGINT, run_date DATE")
ERRORS = "run_ts TIMESTAMP, source STRING, url STRING, stage STRING, message STRING, batch_id BIGINT, run_date DATE"
SUMMARY = ("run_ts TIMESTAMP, source STRING, scraped BIGINT, n_new BIGINT, n_existing BIGINT, n_removed BIGINT, "
           "batch_id BIGINT, run_date DATE")
LEDGER = ("run_ts TIMESTAMP, scraped BIGINT, n_new BIGINT, n_existing BIGINT, n_removed BIGINT, n_held BIGINT, subject STRING, "
          "batch_id BIGINT, run_date DATE")


@dataclass(frozen=True)
class Rules:
    """How listings are taken into the state: retention in days, pages per run, highest price."""

    days: int = 7
    max_pages: int = 5
    max_price: int = 1500


class StreamTables:
    """The tables of one stream, as micro-batch ``batch_id`` writes and reads them."""

    def __init__(self, spark: SparkSession, folder: str, batch_id: int):
        self.spark, self.folder, self.batch_id = spark, folder, batch_id

    def write(self, df: DataFrame, name: str) -> None:
        """Write this micro-batch's rows (with run_date), in place of those of an earlier attempt."""
        rows = df.withColumn("batch_id", F.lit(self.batch_id).cast("bigint")).hint("rebalance", "run_date")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "batch_id", "run_date").parquet(f"{self.folder}/{name}")

    def log(self, name: str, schema) -> DataFrame:
        """All rows that this micro-batch and those before it wrote."""
        if not path_exists(self.spark, f"{self.folder}/{name}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").where(F.col("batch_id") <= self.batch_id)

    def own(self, name: str, schema) -> DataFrame:
        """The rows that this micro-batch wrote."""
        return self.log(name, schema).where(F.col("batch_id") == self.batch_id)

    def replayed(self, before: int) -> DataFrame:
        """Per run date, the last micro-batch below ``before`` that replayed it, and whether it kept that day's listings."""
        rows = self.log("replayed", REPLAYED).where(F.col("batch_id") < before)
        return rows.groupBy("run_date").agg(F.max(F.struct("batch_id", "keeps")).alias("_last")).select("run_date", "_last.*")

    def current(self, name: str, schema) -> DataFrame:
        """The rows of each run date that count."""
        latest = self.replayed(self.batch_id + 1).select("run_date", "batch_id")
        return self.log(name, schema).join(broadcast_if_small(latest), ["run_date", "batch_id"], "left_semi")

    def held_before(self, day: dt.date, stored: DataFrame) -> tuple[dt.date, DataFrame]:
        """The listings held after the last day kept before ``day``, and that day; else the stored ones and BEGINNING."""
        kept = self.replayed(self.batch_id).where(F.col("keeps") & (F.col("run_date") < lit_date(day)))
        last = kept.orderBy(F.desc("run_date")).first()
        if last is None:
            return BEGINNING, stored
        held = self.log("history", HISTORY).where(
            (F.col("batch_id") == last["batch_id"]) & (F.col("run_date") == lit_date(last["run_date"])) & (F.col("status") == "held"))
        return last["run_date"], held.select(
            F.col("listing_id").alias("property_id"), "broker_id", F.col("address").alias("adres"), *st.KEY,
            F.date_from_unix_date("last_seen_day").alias("last_seen"))

    def finish(self, dates: list[dt.date], kept: set[dt.date], newest: dt.datetime | None = None) -> None:
        """Make the replay of these run dates count."""
        rows = [(day in kept, newest, day) for day in dates]
        self.write(self.spark.createDataFrame(rows, "keeps BOOLEAN, newest TIMESTAMP, run_date DATE"), "replayed")


def days_to_keep(dates: list[dt.date]) -> set[dt.date]:
    """The last of the dates, and the last that lies LATE_DAYS before it."""
    early = [day for day in dates if day <= dates[-1] - dt.timedelta(days=LATE_DAYS)]
    return {dates[-1], *early[-1:]}


def merge_cards(
    cards: DataFrame, batch_id: int, folder: str, brokers: DataFrame, sources: DataFrame, stored: DataFrame, rules: Rules = Rules()
) -> None:
    """Take one micro-batch of cards into the history of every calendar day."""
    t = StreamTables(cards.sparkSession, folder, batch_id)
    t.write(cards.withColumn("run_date", run_date("run_ts")), "cards")
    schema = f"{_ddl(cards)}, batch_id BIGINT, run_date DATE"
    first = t.own("cards", schema).agg(F.min("run_date")).first()[0]
    if first is None:
        return
    kept, state = t.held_before(first, stored)
    log = t.log("cards", schema).where(F.col("run_date") > lit_date(kept))
    low, last = log.agg(F.min("run_date"), F.max("run_date")).first()
    start = low if kept == BEGINNING else kept + dt.timedelta(days=1)
    dates = [start + dt.timedelta(days=n) for n in range((last - start).days + 1)]
    keep = days_to_keep(dates)
    sightings = st.prepared_sightings(log.select(*cards.columns), brokers, sources, None, rules.max_pages, rules.max_price)
    history = ev.replay_steps(sightings, state, ev.Days(_number(start), _number(last)), rules.days, map(_number, keep))
    t.write(history.withColumn("run_date", F.date_from_unix_date(F.col("step").cast("int"))), "history")
    t.finish(dates, keep)


def _number(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema)


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """The new and removed listings of every day that a card stream has seen so far."""
    return ev.events_of(StreamTables(spark, folder, 1 << 62).current("history", HISTORY))


# ------------------------------------------------------------------ captured pages


def pages_in(sources: DataFrame, max_pages: int, newest: dt.datetime, all_in: bool) -> Column:
    """Whether the pages of a source's run are in: as many as it can have, or others arrived WAIT after it began."""
    single = sources.where(trimmed_layout("site_type").isin(*SINGLE_PAGE)).select("source").distinct()
    enough = F.when(F.col("source").isin([r[0] for r in single.collect()]), 1).otherwise(max_pages)  # one row per source
    return F.lit(all_in) | (F.col("n_pages") >= enough) | (F.col("run_ts") <= F.lit(newest - WAIT))


def read_pages(t: StreamTables, captures: DataFrame, sources: DataFrame) -> None:
    """Log the micro-batch's pages, and the cards and errors of those not seen before.

    Pages are told apart by a hash of all they consist of. The hashes of
    pages delivered again are few and go to the pages, so no markup is moved.
    """
    day, page = run_date("run_ts"), F.xxhash64("run_ts", "source", "kind", "page_num", "url", "status", "html")
    captures = captures.withColumns({"run_date": day, "page": page})
    lists = captures.where(F.col("kind") == "list").select("run_ts", "source", "page_num", "page", "landed_at", "run_date")
    t.write(lists.distinct(), "pages")
    known = t.log("pages", PAGES).where(F.col("batch_id") < t.batch_id).select("page", "run_date")
    again = t.own("pages", PAGES).select("page", "run_date").join(known, ["page", "run_date"], "left_semi").distinct()
    fresh = captures.join(broadcast_if_small(again), ["page", "run_date"], "left_anti")
    raw = ex.raw_cards_from_pages(ex.usable_pages(fresh, sources), sources)
    t.write(raw.withColumn("run_date", day), "card_fields")
    raw = t.own("card_fields", f"{ex.RAW_CARD_SCHEMA}, batch_id BIGINT, run_date DATE").select(*raw.columns)
    cards = ex.finish_cards(raw).where("address is null or address <> ''")
    t.write(cards.withColumn("run_date", day), "cards")
    t.write(ex.run_errors(fresh, sources, raw).withColumn("run_date", day), "errors")


def merge_pages(
    captures: DataFrame, batch_id: int, folder: str, brokers: DataFrame, sources: DataFrame, stored: DataFrame,
    rules: Rules = Rules(), all_in: bool = False,
) -> None:
    """Take one micro-batch of captured pages into the history of every run.

    Besides the tables of all streams there are then ``pages``,
    ``card_fields`` and ``errors`` as they came in, and for each run
    ``ledger`` (its counts), ``summary`` (counts per source), ``outbox`` (the
    digest, where anything is new) and ``error_outbox`` (messages that hold
    all its errors). ``all_in`` says that no more pages are expected.
    """
    t = StreamTables(captures.sparkSession, folder, batch_id)
    read_pages(t, captures, sources)
    before = t.log("replayed", REPLAYED).where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]
    first, newest = t.own("pages", PAGES).agg(F.min("run_date"), F.max("landed_at")).first()
    newest = max(filter(None, [before, newest]), default=None)
    if newest is None:
        return
    runs = t.log("pages", PAGES).groupBy("run_date", "run_ts", "source").agg(
        F.count_distinct("page_num").alias("n_pages"), F.max("batch_id").alias("last_batch")).where(
        pages_in(sources, rules.max_pages, newest, all_in))
    if before is None:
        changed = runs
    else:  # runs that began less than WAIT before the last micro-batch ended may have waited
        waited = before - WAIT
        low = min(first or waited.date(), waited.date() - dt.timedelta(days=1))
        changed = runs.where((F.col("run_date") >= lit_date(low)) & (
            (F.col("last_batch") == batch_id) | (F.col("run_ts") > F.lit(waited))))
    day = changed.agg(F.min("run_date")).first()[0]
    if day is not None:
        kept, state = t.held_before(day, stored)
        replay_runs(t, runs.where(F.col("run_date") > lit_date(kept)), state, brokers, sources, rules, newest)


def replay_runs(
    t: StreamTables, runs: DataFrame, state: DataFrame, brokers: DataFrame, sources: DataFrame, rules: Rules, newest: dt.datetime
) -> None:
    """Replay the given runs (run_ts, source, run_date) in order, starting from ``state``, and write all that follows."""
    times = runs.select("run_date", F.unix_micros("run_ts").alias("step")).distinct().orderBy("step").collect()  # a row per run
    last_run = {r["run_date"]: r["step"] for r in times}
    keep = days_to_keep(list(last_run))
    steps = ev.Runs([r["step"] for r in times], [_number(r["run_date"]) for r in times])
    registry = st.broker_register(sources, brokers)[0].drop("created")
    since = F.col("run_date") >= lit_date(times[0]["run_date"])
    cards = t.log("cards", CARDS).where(since).join(broadcast_if_small(runs.select("run_ts", "source")), ["run_ts", "source"], "left_semi")
    sightings = st.prepared_sightings(
        cards.drop("batch_id", "run_date"), registry, sources, None, rules.max_pages, rules.max_price, per_run=True)
    t.write(sightings.withColumnRenamed("area", "area_text"), "sightings")
    sightings = t.own("sightings", SIGHTINGS)
    day = run_date(F.timestamp_micros("step"))
    history = ev.replay_steps(sightings, state, steps, rules.days, [last_run[d] for d in keep], DIGEST_FIELDS)
    t.write(history.withColumn("run_date", day), "history")
    history = t.own("history", HISTORY).withColumn("run_ts", F.timestamp_micros("step"))

    new = history.where(F.col("status") == "new").withColumn("_p", F.from_json("payload", CARD_SHOWN))
    counted = rp.run_counts(runs, page_cutoff(cards, rules.max_pages), sightings, new.withColumn("source", F.col("_p.source")),
                            history.where(F.col("status") == "removed"))
    t.write(counted.withColumn("run_date", run_date("run_ts")), "summary")
    total = t.own("summary", SUMMARY).where(F.col("source").isNull())
    held = F.lit(state.count()) + F.sum(F.col("n_new") - F.col("n_removed")).over(Window.orderBy("run_ts"))  # a row per run
    t.write(total.select("run_ts", "scraped", "n_new", "n_existing", "n_removed", held.alias("n_held"),
                         F.when(F.col("n_new") > 0, rp.run_subject("run_ts")).alias("subject"), "run_date"), "ledger")
    shown = new.select("run_ts", "broker_id", "status", *[F.col(f"_p.{c}").alias(c) for c in DIGEST_FIELDS if c != "run_ts"])
    messages = rp.run_digests(rp.group_by_broker(shown, registry, sources, by=["run_ts"]))
    t.write(messages.withColumn("run_date", run_date("run_ts")), "outbox")
    errors = t.log("errors", ERRORS).where(since).select(*rp.ERROR).distinct()
    t.write(rp.error_messages(errors).withColumn("run_date", run_date("run_ts")), "error_outbox")
    t.finish(list(last_run), keep, newest)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """One row per run that a stream of captured pages has merged so far."""
    return StreamTables(spark, folder, 1 << 62).current("ledger", LEDGER).drop("batch_id", "run_date")


def read_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The listings new or removed in each run that a stream of captured pages has merged so far."""
    history = StreamTables(spark, folder, 1 << 62).current("history", HISTORY).where(F.col("status") != "held")
    return history.select(F.timestamp_micros("step").alias("run_ts"), "status", "broker_id", "address", "price_key", "listing_id")


# ------------------------------------------------------------------ starting


def _start(stream: DataFrame, each, folder: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", os.path.join(folder, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")).start()


def start_card_stream(
    cards: DataFrame, brokers: DataFrame, sources: DataFrame, stored: DataFrame, folder: str, rules: Rules = Rules(),
    available_now: bool = True,
):
    """Start the listing history over a streaming card DataFrame; returns the query."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_cards(batch, batch_id, folder, brokers, sources, stored, rules)

    return _start(cards, each, folder, available_now)


def start_capture_stream(
    captures: DataFrame, brokers: DataFrame, sources: DataFrame, stored: DataFrame, folder: str, rules: Rules = Rules(),
    available_now: bool = True,
):
    """Start the whole run over a streaming DataFrame of captured pages; returns the query."""

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_pages(batch, 2 * batch_id, folder, brokers, sources, stored, rules)

    return _start(captures, each, folder, available_now)


def close_capture_stream(
    captures: DataFrame, brokers: DataFrame, sources: DataFrame, stored: DataFrame, folder: str, rules: Rules = Rules()
) -> None:
    """Merge the runs that still wait for pages, once no more are expected; ``captures`` only gives the columns.

    Takes the odd number after the last micro-batch, which have even ones, so
    that a stream that goes on later replaces nothing.
    """
    spark = captures.sparkSession
    t = StreamTables(spark, folder, 1 << 62)
    last = t.log("pages", PAGES).agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    number = last + 1 - last % 2
    if t.log("replayed", REPLAYED).where(F.col("batch_id") == number).isEmpty():
        nothing = spark.createDataFrame([], captures.schema)
        merge_pages(nothing, number, folder, brokers, sources, stored, rules, all_in=True)
