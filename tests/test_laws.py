"""Idempotence laws and literal cases for sources and stored state.

Source names, hosts and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from rentwatch.operators import pages as pg
from rentwatch.operators import state as st
from rentwatch.plans.common import Tables
from rentwatch.sources.tables import SCHEMAS
from tests.conftest import bag, folder


def test_page_frontier_suffixes(spark):
    sources = spark.createDataFrame(
        [("P", " Pararius ", "https://p.example/huur", True), ("Q", "pararius", "https://q.example/huur/", True),
         ("V", "vdbunt", "https://v.example/", True), ("B", "vbt", "https://b.example/w", True),
         ("X", "onbekend", "https://x.example/", True), ("N", "ditters", None, True),
         ("O", "interhouse-amersfoort", "https://i.example/?a=1", False)],
        SCHEMAS["site_sources"],
    )
    rows = {(r["source"], r["page_num"]): r["url"] for r in pg.page_frontier(sources, 5).collect()}
    assert rows[("P", 2)] == "https://p.example/huur/page-2"
    assert rows[("Q", 3)] == "https://q.example/huur/page-3"
    assert rows[("B", 5)] == "https://b.example/w/5"
    assert rows[("V", 1)] == "https://v.example/" and ("V", 2) not in rows
    assert not any(s in ("X", "N", "O") for s, _ in rows)


def test_site_dispatch_names(spark):
    sources = spark.createDataFrame(
        [("a", "NederWoon", "u", True), ("b", "interhouse", "u", True), ("c", " vbt", "u", True),
         ("d", "", "u", True), ("e", "nederwoon-utrecht", "u", True)],
        SCHEMAS["site_sources"],
    )
    got = {r["source"]: (r["layout"], r["location"], r["error"]) for r in pg.site_dispatch(sources).collect()}
    assert got == {"a": ("nederwoon", "Amersfoort", False), "b": ("interhouse", "Utrecht", False),
                   "c": (None, None, True), "d": (None, None, True), "e": ("nederwoon", "Utrecht", False)}
    assert pg.dispatch_errors(pg.site_dispatch(sources)).count() == 2


def test_broker_register_is_idempotent(spark, data_root):
    t = Tables(spark, folder(data_root, "odd"))
    registry, errors = st.broker_register(t.site_sources, t.broker_registry)
    created = registry.where("created").count()
    again, _ = st.broker_register(t.site_sources, registry.drop("created"))
    assert again.where("created").count() == 0
    assert again.count() == registry.count() == t.broker_registry.count() + created
    assert errors.count() == t.site_sources.where("enabled AND url IS NULL").join(
        t.broker_registry.withColumnRenamed("broker_name", "source"), "source", "left_anti").count()


def test_schema_upgrade_is_idempotent(spark, data_root):
    t = Tables(spark, folder(data_root, "odd"))
    day = dt.date(2024, 3, 4)
    once = st.schema_upgrade(t.stored_property, day)
    twice = st.schema_upgrade(once, day)
    assert bag(once.collect()) == bag(twice.collect())
    assert once.where("last_seen IS NULL").count() == 0


def test_delete_twice_equals_once(spark, data_root):
    t = Tables(spark, folder(data_root, "odd"))
    row = t.stored_property.where("broker_id IS NOT NULL AND adres IS NOT NULL").orderBy("property_id").first()
    once = st.delete_listings(t.stored_property, row["broker_id"], row["adres"])
    remaining = t.stored_property.join(once.select("property_id"), "property_id", "left_semi")
    again = st.delete_listings(remaining, row["broker_id"], row["adres"])
    assert bag(once.collect()) == bag(again.collect())
    assert once.count() < t.stored_property.count()
