"""The daily state transition, paging, and the multi-day event replay.

All addresses, brokers and links below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentwatch.operators import cards as ops
from rentwatch.operators import events as ev
from rentwatch.operators import state as st
from rentwatch.operators.events import held_on
from rentwatch.plans import state_jobs as sj
from rentwatch.plans.common import Tables
from rentwatch.plans.event_jobs import events_from_cards, listing_history, listing_state, run_date_range
from rentwatch.sources.tables import SCHEMAS
from tests.conftest import bag, folder

BROKER = "Makelaar Test"
ROOT = "https://b.example"
RUN = dt.datetime(2024, 1, 20, 10, 0)


def write_tables(spark, base, cards, stored):
    spark.createDataFrame([(BROKER, "pararius", ROOT + "/huur/", True)], SCHEMAS["site_sources"]).write.parquet(
        f"{base}/site_sources.parquet")
    spark.createDataFrame([(7, BROKER, ROOT)], SCHEMAS["broker_registry"]).write.parquet(
        f"{base}/broker_registry.parquet")
    spark.createDataFrame(stored, SCHEMAS["stored_property"]).write.parquet(f"{base}/stored_property.parquet")
    spark.createDataFrame(cards, SCHEMAS["raw_cards"]).write.parquet(f"{base}/raw_cards.parquet")


def card(pos, address, price, page=1, run=RUN):
    link = ROOT + "/" + address.lower().replace(" ", "-")
    return (run, BROKER, page, pos, address, link, "Stad", f"€ {price:,}".replace(",", ".") + ",- per maand",
            "80 m²", None, None, None)


def stored_row(pid, address, price, last_seen):
    link = ROOT + "/" + address.lower().replace(" ", "-")
    return (pid, 7, address, link, str(price), "80 m²", last_seen)


D = dt.date


@pytest.fixture()
def transition(spark, tmp_path):
    stored = [
        stored_row(1, "A 1", 1000, D(2024, 1, 19)),
        stored_row(2, "B 2", 1000, D(2024, 1, 19)),
        stored_row(3, "C 3", 900, D(2024, 1, 12)),
        stored_row(4, "C 3", 950, D(2024, 1, 19)),
        stored_row(5, "D 4", 1000, D(2024, 1, 13)),
        stored_row(6, "E 5", 1000, D(2024, 1, 12)),
        stored_row(7, "F 6", 1000, D(2024, 1, 1)),
        stored_row(8, "G 7", 2000, D(2024, 1, 12)),
        stored_row(9, "H 8", 1000, None),
    ]
    cards = [
        card(1, "a 1", 1000), card(2, "B 2", 1100), card(3, "C 3", 950), card(4, "F 6", 1000),
        card(5, "G 7", 2000), card(6, "I 9", 0), card(7, "J 10", 1500), card(8, "K 11", 1600),
        card(9, "K 11", 1400),
    ]
    # 'a 1' keys like the stored 'A 1'; its link is written in lower case like the stored one.
    cards[0] = cards[0][:5] + (ROOT + "/a-1",) + cards[0][6:]
    base = str(tmp_path / "t")
    write_tables(spark, base, cards, stored)
    return base


def test_state_transition_table(spark, transition):
    feed = sj.merged_state(spark, transition, as_of=D(2024, 1, 20), days=7).collect()
    by = {}
    for r in feed:
        by.setdefault(r["status"], []).append((r["address"], r["price_key"], r["last_seen"]))
    assert sorted(a for a, _, _ in by["new"]) == ["B 2", "I 9", "J 10"]
    assert sorted(a for a, _, _ in by["removed"]) == ["E 5", "G 7"]
    refreshed = sorted((a, p) for a, p, _ in by["refreshed"])
    assert refreshed == [("A 1", "1000"), ("C 3", "900"), ("C 3", "950"), ("F 6", "1000")]
    unchanged = {a: seen for a, _, seen in by["unchanged"]}
    assert unchanged == {"B 2": D(2024, 1, 19), "D 4": D(2024, 1, 13), "H 8": None}
    assert len(feed) - len(by["removed"]) == 10


def test_classification_and_rerun(spark, transition):
    c = sj.classified_sightings(spark, transition, as_of=D(2024, 1, 20)).collect()
    status = {r["address"]: r["status"] for r in c}
    assert status == {"a 1": "existing", "B 2": "new", "C 3": "existing", "F 6": "existing",
                      "I 9": "new", "J 10": "new"}
    t = Tables(spark, transition)
    stored = t.stored_property.withColumn("price_key", F.lit(None).cast("string"))
    changes = st.state_merge(stored, sj.day_sightings(t, D(2024, 1, 20)), t.site_sources, D(2024, 1, 20))
    after = st.next_state(changes)
    again = st.state_merge(after, sj.day_sightings(t, D(2024, 1, 20)), t.site_sources, D(2024, 1, 20))
    assert again.where("status = 'new'").count() == 0
    assert again.where("status = 'removed'").count() == 0
    assert again.count() == after.count() == 10


@pytest.mark.parametrize(
    "pages,kept",
    [
        ([["a", "b"], ["b", "c"], ["a", "c"], ["d"]], ["a", "b", "c"]),
        ([["a"], [], ["b"]], ["a"]),
        ([[], ["a"]], []),
        ([["a", "A", "a"]], ["a", "A"]),
        ([[None, None, ""], [""], ["b"]], [None]),
    ],
)
def test_page_cutoff_examples(spark, pages, kept):
    rows, pos = [], 0
    for n, addrs in enumerate(pages, start=1):
        for a in addrs:
            pos += 1
            rows.append((RUN, BROKER, n, pos, a))
    df = spark.createDataFrame(rows, "run_ts timestamp, source string, page_num int, position bigint, address string")
    got = sorted((r["address_clean"] for r in ops.page_cutoff(df, 5).collect()), key=lambda x: (x is None, x or ""))
    assert got == sorted(kept, key=lambda x: (x is None, x or ""))


def test_price_cap_switches(spark):
    df = spark.createDataFrame([(0,), (None,), (1500,), (1501,)], "price bigint")
    assert ops.price_cap(df, 1500).count() == 3
    assert ops.price_cap(df, 1500, cap_enabled=False).count() == 4


def daily_brute_force(spark, base, tmp):
    """Apply the daily merge to every calendar day in turn, writing each state out."""
    t = Tables(spark, base)
    first, last = run_date_range(t.raw_cards)
    state = t.stored_property
    events, held = [], {}
    day = first
    while day <= last:
        sightings = st.prepared_sightings(t.raw_cards, t.broker_registry, t.site_sources, day)
        changes = st.state_merge(state, sightings, t.site_sources, day, 7)
        path = f"{tmp}/state-{day.isoformat()}"
        changes.write.parquet(path)
        changes = spark.read.parquet(path)
        events += [(day, r["status"], r["broker_id"], r["address"], r["price_key"], r["listing_id"])
                   for r in changes.where("status IN ('new', 'removed')").collect()]
        state = st.next_state(changes)
        held[day] = [(r["property_id"], r["broker_id"], r["adres"], r["price_key"], r["last_seen"]) for r in state.collect()]
        day += dt.timedelta(days=1)
    return events, held


def test_event_replay_equals_daily_merge(spark, data_root, tmp_path):
    base = folder(data_root, "sf0.001")
    t = Tables(spark, base)
    fast = events_from_cards(t.raw_cards, t.broker_registry, t.site_sources, t.stored_property).collect()
    slow, held = daily_brute_force(spark, base, str(tmp_path))
    assert bag(fast) == bag(slow)
    assert bag(listing_state(spark, base).collect()) == bag(held[max(held)])
    periods = listing_history(spark, base).cache()
    for day, rows in held.items():
        then = held_on(periods, day).select("listing_id", "broker_id", "address", "price_key")
        assert bag(then.collect()) == bag(r[:4] for r in rows)
    assert bag(held_on(periods, max(held)).select("listing_id", "last_seen").collect()) == bag((r[0], r[4]) for r in held[max(held)])
    assert any(r[1] == "new" for r in slow) and any(r[1] == "removed" for r in slow)


def test_relisted_and_counts(spark):
    rows = [
        (D(2024, 3, 1), "new", 1, "X 1", "900", 11),
        (D(2024, 3, 9), "removed", 1, "X 1", "900", 11),
        (D(2024, 3, 12), "new", 1, " x 1", "900", 11),
        (D(2024, 3, 12), "new", None, "Y 2", "0", 12),
    ]
    events = spark.createDataFrame(rows, ev.EVENT_SCHEMA)
    re = ev.relisted_listings(events).collect()
    assert [(r["address_key"], r["removed_date"], r["gap_days"]) for r in re] == [("x 1", D(2024, 3, 9), 3)]
    counts = {(r["event_date"], r["broker_id"]): (r["n_new"], r["n_removed"]) for r in ev.daily_new_counts(events).collect()}
    assert counts == {(D(2024, 3, 1), 1): (1, 0), (D(2024, 3, 9), 1): (0, 1), (D(2024, 3, 12), 1): (1, 0),
                      (D(2024, 3, 12), None): (1, 0)}


def test_duplicates_across_brokers(spark, tmp_path):
    from rentwatch.plans import card_jobs

    day = dt.datetime(2024, 3, 4, 10, 0)
    rows = [
        (day, "Bron B", 1, 1, "Kade 1", None, "Stad", None, None, None, None, None),
        (day, "Bron A", 1, 1, " kade  1", None, "STAD", None, None, None, None, None),
        (day, "Bron A", 1, 2, "Kade 1", None, "stad", None, None, None, None, None),
        (day + dt.timedelta(days=1), "Bron C", 1, 1, "Kade 1", None, "Stad", None, None, None, None, None),
        (day, "Bron C", 1, 1, "", None, "Stad", None, None, None, None, None),
        (day, "Bron D", 1, 1, "", None, "Stad", None, None, None, None, None),
    ]
    base = str(tmp_path / "d")
    spark.createDataFrame(rows, SCHEMAS["raw_cards"]).write.parquet(f"{base}/raw_cards.parquet")
    got = card_jobs.duplicates_across_brokers(spark, base).collect()
    # ' kade  1' keeps its inner double space, so it is a different home than 'kade 1'
    assert [(r["address_key"], r["city_key"], r["n_sources"], r["sources"]) for r in got] == [
        ("kade 1", "stad", 2, ["Bron A", "Bron B"])]


def test_page_cutoff_starts_at_page_one(spark):
    rows = [(RUN, BROKER, 0, 1, "nul"), (RUN, BROKER, 1, 2, "een"), (RUN, BROKER, 2, 3, "twee")]
    df = spark.createDataFrame(rows, "run_ts timestamp, source string, page_num int, position bigint, address string")
    assert sorted(r["address_clean"] for r in ops.page_cutoff(df, 5).collect()) == ["een", "twee"]


def test_corrected_prices_option(spark, tmp_path):
    cards = [(RUN, BROKER, 1, 1, "Weg 1", ROOT + "/weg-1", "Stad", "€ 1250", None, None, None, None)]
    base = str(tmp_path / "c")
    write_tables(spark, base, cards, [stored_row(1, "Weg 9", 1000, None)])
    t = Tables(spark, base)
    plain = st.prepared_sightings(t.raw_cards, t.broker_registry, t.site_sources, D(2024, 1, 20)).first()
    fixed = st.prepared_sightings(t.raw_cards, t.broker_registry, t.site_sources, D(2024, 1, 20),
                                  corrected_prices=True).first()
    assert (plain["price"], plain["price_key"]) == (125, "125")
    assert (fixed["price"], fixed["price_key"]) == (1250, "1250")
