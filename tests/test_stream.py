"""Streams equal their batch jobs, also when resumed, repeated, or given late and split runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentwatch.functions.text import run_date
from rentwatch.operators import reports as rp
from rentwatch.operators import state as st
from rentwatch.operators.cards import page_cutoff
from rentwatch.plans import page_jobs, run_jobs
from rentwatch.plans.common import Tables
from rentwatch.plans.event_jobs import events_from_cards
from rentwatch.sources.tables import SCHEMAS
from rentwatch.streaming import listing_stream as ls
from tests.conftest import bag, folder


def test_card_stream_resumes_and_equals_batch(spark, data_root, tmp_path):
    src = folder(data_root, "sf0.001")
    base = str(tmp_path / "data")
    for t in ("site_sources", "broker_registry", "stored_property"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{base}/{t}.parquet")
    cards = spark.read.parquet(f"{src}/raw_cards.parquet")
    # Two deliveries that both span every run date: the second brings late cards for earlier days.
    half = F.xxhash64("position", "source") % 2 == 0
    cards.where(half).write.parquet(f"{base}/raw_cards.parquet")
    out = str(tmp_path / "out")
    src_t = Tables(spark, src)

    def batch(c):
        return events_from_cards(c, src_t.broker_registry, src_t.site_sources, src_t.stored_property).collect()

    first = run_jobs.card_stream_events(spark, base, out_dir=out).collect()
    assert bag(first) == bag(batch(cards.where(half)))

    cards.where(~half).write.mode("append").parquet(f"{base}/raw_cards.parquet")
    resumed = run_jobs.card_stream_events(spark, base, out_dir=out).collect()
    assert bag(resumed) == bag(batch(cards))
    assert bag(resumed) != bag(first)

    again = run_jobs.card_stream_events(spark, base, out_dir=out).collect()
    assert bag(again) == bag(resumed)


def test_card_stream_in_date_order_then_late_day(spark, data_root, tmp_path):
    src = folder(data_root, "sf0.01")
    base = str(tmp_path / "data")
    for t in ("site_sources", "broker_registry", "stored_property"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{base}/{t}.parquet")
    cards = spark.read.parquet(f"{src}/raw_cards.parquet").withColumn("_d", run_date("run_ts"))
    days = sorted(r[0] for r in cards.select("_d").distinct().collect())
    early, late = days[: len(days) // 2], days[len(days) // 2:]
    held_back = early[1]
    out = str(tmp_path / "out")
    src_t = Tables(spark, src)

    def batch(c):
        return bag(events_from_cards(c.drop("_d"), src_t.broker_registry, src_t.site_sources,
                                     src_t.stored_property).collect())

    def deliver(c):
        c.drop("_d").write.mode("append").parquet(f"{base}/raw_cards.parquet")
        return bag(run_jobs.card_stream_events(spark, base, out_dir=out).collect())

    delivered = cards.where(F.col("_d").isin([d for d in early if d != held_back]))
    assert deliver(delivered) == batch(delivered)
    later = cards.where(F.col("_d").isin(late))
    delivered = delivered.unionByName(later)
    assert deliver(later) == batch(delivered)
    back = cards.where(F.col("_d") == held_back)
    assert deliver(back) == batch(cards)


def test_a_repeated_micro_batch_replaces_its_own_rows(spark, data_root, tmp_path, monkeypatch):
    base = folder(data_root, "sf0.001")
    t = Tables(spark, base)
    cards, out = t.raw_cards, str(tmp_path / "out")
    args = (t.broker_registry, t.site_sources, t.stored_property)
    first = cards.where(F.xxhash64("position", "source") % 2 == 0)
    second = cards.where(F.xxhash64("position", "source") % 2 != 0)
    ls.merge_cards(first, 0, out, *args)

    def crash(*_):
        raise RuntimeError("stopped before the micro-batch was finished")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(ls.StreamTables, "finish", crash)
        ls.merge_cards(second, 1, out, *args)
    assert bag(ls.read_events(spark, out).collect()) == bag(events_from_cards(first, *args).collect())
    for _ in range(2):
        ls.merge_cards(second, 1, out, *args)
        assert bag(ls.read_events(spark, out).collect()) == bag(events_from_cards(cards, *args).collect())


def test_a_late_day_starts_from_the_listings_kept_before_it(spark, data_root, tmp_path):
    base = folder(data_root, "sf0.001")
    t = Tables(spark, base)
    cards, out = t.raw_cards, str(tmp_path / "out")
    args = (t.broker_registry, t.site_sources, t.stored_property)
    days = sorted(r[0] for r in cards.select(run_date("run_ts")).distinct().collect())
    late = F.xxhash64("position", "source") % 2 == 0
    parts = [run_date("run_ts") < days[-3], (run_date("run_ts") == days[-3]) & ~late, run_date("run_ts") > days[-3],
             (run_date("run_ts") == days[-3]) & late]
    for batch_id, part in enumerate(parts):
        ls.merge_cards(cards.where(part), batch_id, out, *args)
    assert bag(ls.read_events(spark, out).collect()) == bag(events_from_cards(cards, *args).collect())
    replayed = spark.read.parquet(f"{out}/replayed").where("batch_id = 3").select(F.min("run_date")).first()[0]
    assert replayed > days[0]


def ledger_run_by_run(spark, base, tmp):
    """Merge each run into the state the run before left, one after the other."""
    t = Tables(spark, base)
    registry = st.broker_register(t.site_sources, t.broker_registry)[0].drop("created")
    cards = page_jobs.union_sources(spark, base).where("address is null or address <> ''")
    cards.write.parquet(f"{tmp}/cards")
    cards, state, rows = spark.read.parquet(f"{tmp}/cards"), t.stored_property, []
    for number, (run, day) in enumerate(t.captures.where("kind = 'list'").select(
            "run_ts", run_date("run_ts")).distinct().orderBy("run_ts").collect()):
        own = cards.where(F.col("run_ts") == F.lit(run))
        changes = st.state_merge(state, st.prepared_sightings(own, registry, t.site_sources), t.site_sources, day, 7)
        seen = st.classify_listings(st.prepared_sightings(own, registry, t.site_sources), state)
        changes.write.parquet(f"{tmp}/{number}")
        changes = spark.read.parquet(f"{tmp}/{number}")
        n = {status: changes.where(changes["status"] == status).count() for status in ("new", "removed")}
        state = st.next_state(changes)
        rows.append((run, page_cutoff(own).count(), n["new"], seen.where("status = 'existing'").count(), n["removed"], state.count()))
    return rows


def test_ledger_equals_merging_run_by_run(spark, data_root, tmp_path):
    base, out = folder(data_root, "sf0.001"), str(tmp_path / "out")
    ledger = run_jobs.run_ledger(spark, base, out_dir=out)
    want = ledger_run_by_run(spark, base, str(tmp_path / "state"))
    assert bag(ledger.drop("subject").collect()) == bag(want)
    assert all((r["subject"] is None) == (r["n_new"] == 0) for r in ledger.collect())
    tables = ls.StreamTables(spark, out, 1 << 62)
    assert tables.current("outbox", "run_ts timestamp, n_new bigint, batch_id bigint, run_date date").groupBy().sum("n_new").first()[0] == sum(
        r[2] for r in want)
    errors = tables.log("errors", ls.ERRORS).select(*rp.ERROR).distinct().count()
    messages = tables.current("error_outbox", "run_ts timestamp, n_errors bigint, batch_id bigint, run_date date")
    assert (messages.groupBy().sum("n_errors").first()[0] or 0) == errors
    changes = run_jobs.listing_run_stream(spark, base, out_dir=out)  # goes on in the same folder, and finds nothing new
    assert changes.where("status = 'new'").count() == sum(r[2] for r in want)
    assert bag(run_jobs.run_ledger(spark, base, out_dir=out).collect()) == bag(ledger.collect())


def made_up_page(*homes):
    """A made-up list page of one portal; a home is its street, which also is its link."""
    card = ('<section class="listing-search-item"><a class="listing-search-item__link--title" href="/{0}">{0} 1</a>'
            '<div class="listing-search-item__price">€ 900 per maand</div></section>')
    return "<html><body>" + "".join(card.format(home) for home in homes) + "</body></html>"


def test_a_run_is_compared_once_its_pages_are_in(spark, tmp_path):
    def page(hour, number, minute, *homes):  # made-up deliveries of one source
        run, url = dt.datetime(2024, 3, 4, hour), f"https://p.example/page-{number}"
        return (run, "Portaal", "list", number, url, 200, made_up_page(*homes), dt.datetime(2024, 3, 4) + dt.timedelta(minutes=minute))

    sources = spark.createDataFrame([("Portaal", "pararius", "https://p.example/", True)], SCHEMAS["site_sources"])
    brokers = spark.createDataFrame([(7, "Portaal", "https://p.example/")], SCHEMAS["broker_registry"])
    stored = spark.createDataFrame([(1, 7, "Kade 1", "/kade", "900", None, dt.date(2024, 3, 1))], SCHEMAS["stored_property"])

    def deliver(batch_id, out, *pages, **how):
        ls.merge_pages(spark.createDataFrame(pages, SCHEMAS["captures"]), batch_id, out, brokers, sources, stored, **how)
        return [tuple(r)[1:6] for r in ls.read_ledger(spark, out).orderBy("run_ts").collect()]

    out = str(tmp_path / "parts")
    three = [page(10, 1, 601, "Laan"), page(10, 2, 602, "Plein"), page(10, 3, 603, "Hof")]
    for batch_id, part in enumerate(three):  # more pages could follow each of them
        assert deliver(2 * batch_id, out, part) == []
    eleven = page(11, 1, 661, "Laan", "Steeg")
    assert deliver(6, out, eleven, three[0]) == [(3, 3, 0, 0, 4)]  # the run of ten has had its hour; one page came again
    assert spark.read.parquet(f"{out}/card_fields").count() == 5
    assert deliver(7, out, all_in=True) == [(3, 3, 0, 0, 4), (2, 1, 1, 0, 5)]
    late = page(10, 4, 780, "Steeg")  # it turns out that ten saw the new home of eleven
    assert deliver(8, out, late) == [(4, 4, 0, 0, 5), (2, 0, 2, 0, 5)]
    assert deliver(0, str(tmp_path / "whole"), late, eleven, *three, all_in=True) == [(4, 4, 0, 0, 5), (2, 0, 2, 0, 5)]
