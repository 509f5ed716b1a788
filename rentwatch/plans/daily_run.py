"""One day's run with its writes, and the ingest of captured pages.

Parquet has no UPDATE or DELETE, so every run writes new tables:

``<out>/registry/as_of=D``   broker registry with the day's new brokers
``<out>/sightings/as_of=D``  the day's prepared sightings, read by every later step
``<out>/errors/as_of=D``     new sources without a URL, unknown site types
``<out>/state/as_of=D``      the next state, in buckets by broker and address group, so that the
                             next day's merge deals only its sightings; never the folder being read
``<out>/changes/run_date=D`` the change feed (new, refreshed, unchanged, removed)
``<out>/outbox/as_of=D``     the digest message, when anything is new
``<out>/summary/as_of=D``    counts per source and in total

A day's run reads the latest finished state before it (or upgrades the legacy
table when there is none), so days may be skipped. Every output is written
once and nothing is overwritten or deleted: a repeated run keeps what an
earlier attempt finished and goes on from there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.functions.text import run_date
from rentwatch.operators import pages as pg
from rentwatch.operators import reports as rp
from rentwatch.operators import state as st
from rentwatch.operators.cards import page_cutoff
from rentwatch.plans.common import Tables
from rentwatch.sources.tables import is_finished, read_buckets, write_buckets, write_step

STATE_SCHEMA = ("property_id BIGINT, broker_id BIGINT, adres STRING, address_key STRING, link_key STRING, price_key STRING, "
                "last_seen DATE, group_key STRING")


def _day(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def state_path(out_dir: str, as_of) -> str:
    return f"{out_dir}/state/as_of={_day(as_of).isoformat()}"


def _folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Values of the folders ``<prefix><value>`` in a folder that may be missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def load_state(spark: SparkSession, base: str, out_dir: str, as_of) -> DataFrame:
    """The latest finished state before ``as_of``; the legacy table only when there is none."""
    for day in sorted(map(dt.date.fromisoformat, _folders(spark, f"{out_dir}/state", "as_of=")), reverse=True):
        for buckets in _folders(spark, state_path(out_dir, day), "buckets="):
            path = f"{state_path(out_dir, day)}/buckets={buckets}"
            if day < _day(as_of) and is_finished(spark, path):
                return read_buckets(spark, path, STATE_SCHEMA, st.GROUP, int(buckets))
    return st.stored_keys(Tables(spark, base).stored_property).select(*st.STATE_ROW)


def write_state(state: DataFrame, out_dir: str, as_of) -> None:
    """Write the state after a day, in as many buckets as the session has shuffle partitions."""
    buckets = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = state.withColumn("group_key", st.group_key("address_key"))
    write_buckets(grouped, f"{state_path(out_dir, as_of)}/buckets={buckets}", st.GROUP, buckets)


def run_day(
    spark: SparkSession,
    base: str,
    out_dir: str,
    as_of,
    days: int = 7,
    max_pages: int = 5,
    max_price: int = 1500,
    recipients=None,
) -> dict:
    """Run one day: register brokers, merge the day's cards into the state, write every output.

    A run that died halfway can be repeated: it goes on after the last
    finished output. A finished day is refused.
    """
    d = _day(as_of)
    t = Tables(spark, base)
    tag = f"as_of={d.isoformat()}"
    if is_finished(spark, f"{out_dir}/summary/{tag}"):
        raise FileExistsError(f"the run of {d.isoformat()} is finished")

    registry, reg_errors = st.broker_register(t.site_sources, t.broker_registry)
    registry = write_step(registry, f"{out_dir}/registry/{tag}").drop("created")
    write_step(reg_errors.unionByName(pg.dispatch_errors(pg.site_dispatch(t.site_sources))), f"{out_dir}/errors/{tag}")

    state = load_state(spark, base, out_dir, d)
    # The day's sightings feed the merge, the digest and the summary: write
    # them once and read them back, so the cards are read and paged once.
    sightings = write_step(st.prepared_sightings(t.raw_cards, registry, t.site_sources, d, max_pages, max_price),
                           f"{out_dir}/sightings/{tag}")
    classified = st.classify_listings(sightings, state)
    changes = write_step(st.state_merge(state, sightings, t.site_sources, d, days),
                         f"{out_dir}/changes/run_date={d.isoformat()}")
    write_state(st.next_state(changes), out_dir, d)

    groups = rp.group_by_broker(classified, registry, t.site_sources)
    write_step(rp.digest_message(groups, d, recipients=recipients), f"{out_dir}/outbox/{tag}")
    day_cards = t.raw_cards.where(st.day_prefilter(d) & (run_date("run_ts") == F.lit(d)))
    summary = rp.run_summary(day_cards, page_cutoff(day_cards, max_pages), st.day_counts(state, sightings, d, days), registry, d)
    write_step(summary, f"{out_dir}/summary/{tag}")
    return {"as_of": d.isoformat(), "state": state_path(out_dir, d)}


def write_expired(stored: DataFrame, as_of, days: int, out_dir: str) -> None:
    """Split stored rows by age: kept rows become the next state, expired rows removed changes."""
    marked = st.expire_stale(stored, as_of, days)
    tag = f"as_of={_day(as_of).isoformat()}"
    marked.where(~F.col("expired")).drop("expired").write.mode("errorifexists").parquet(f"{out_dir}/kept/{tag}")
    marked.where("expired").drop("expired").withColumn("status", F.lit("removed")).write.mode("errorifexists").parquet(
        f"{out_dir}/removed/{tag}"
    )


def append_listings(inserted: DataFrame, listings_path: str) -> None:
    """Append inserted listing rows to the stored listings table."""
    inserted.write.mode("append").parquet(listings_path)


def ingest(spark: SparkSession, base: str, out_dir: str) -> None:
    """Validate captures: valid distinct pages by run date, invalid rows with their reason."""
    t = Tables(spark, base)
    valid, quarantine = pg.captures_ingest(t.captures, t.site_sources)
    pg.write_ingested(valid, quarantine, out_dir)
