"""Plan properties: windows are always partitioned, cleaning stays JVM-side,
and results do not depend on how many shuffle partitions are used."""

from __future__ import annotations

import inspect

import pytest

from rentwatch.plans import card_jobs, event_jobs, page_jobs, report_jobs, state_jobs
from tests.conftest import bag, folder

MODULES = [card_jobs, state_jobs, page_jobs, report_jobs, event_jobs]


def jobs():
    out = []
    for m in MODULES:
        for name, f in inspect.getmembers(m, inspect.isfunction):
            if f.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(f).parameters)
            if params[:2] == ["spark", "base"]:
                out.append(f)
    return out


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", jobs(), ids=lambda f: f.__name__)
def test_every_window_is_partitioned(spark, data_root, job):
    base = folder(data_root, "sf0.001")
    plan = plan_text(job(spark, base))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [], [" not in line, line


CLEANING = [
    card_jobs.clean_card_text, card_jobs.repair_card_text, card_jobs.card_prices, card_jobs.card_prices_corrected,
    card_jobs.card_price_text, card_jobs.card_cities, card_jobs.card_areas, card_jobs.card_links,
    card_jobs.card_synthesized_links, card_jobs.card_qualified_addresses, card_jobs.card_keys,
    card_jobs.card_price_shown, card_jobs.run_local_times, card_jobs.card_display,
]


@pytest.mark.parametrize("job", CLEANING, ids=lambda f: f.__name__)
def test_cleaning_has_no_python(spark, data_root, job):
    plan = plan_text(job(spark, folder(data_root, "sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInArrow" not in plan


@pytest.mark.parametrize(
    "job", [state_jobs.classified_sightings, event_jobs.listing_events, page_jobs.extract_list_cards],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partitioning(spark, data_root, job):
    base = folder(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = bag(job(spark, base).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = bag(job(spark, base).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_broadcast_only_within_bound(spark, data_root):
    from rentwatch.plans.common import Tables
    from rentwatch.sources.tables import broadcast_if_small

    t = Tables(spark, folder(data_root, "sf0.001"))
    small = t.raw_cards.join(broadcast_if_small(t.site_sources), "source")
    assert "BroadcastHashJoin" in plan_text(small)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = t.raw_cards.join(broadcast_if_small(t.site_sources, max_bytes=0), "source")
        assert "BroadcastHashJoin" not in plan_text(big)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_small_inputs(spark):
    from rentwatch.sources.tables import spread

    cores = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one, "id").rdd.getNumPartitions() == cores
    many = spark.range(0, 100, 1, cores + 3)
    assert spread(many, "id").rdd.getNumPartitions() == cores + 3


def test_repeated_pages_are_dropped_without_moving_markup(spark, data_root):
    base = folder(data_root, "sf0.01")
    for job in (page_jobs.page_scan, page_jobs.captures_ingest):
        plan = plan_text(job(spark, base))
        names_only = plan.count("Exchange hashpartitioning(source#")  # the source names are made distinct
        assert "html" in plan and plan.count("Exchange hashpartitioning") == names_only
