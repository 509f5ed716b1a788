"""A day's run writes its tables, and two days chain through the written state."""

from __future__ import annotations

import pytest

from rentwatch.operators import state as st
from rentwatch.plans import daily_run
from rentwatch.plans.common import Tables
from rentwatch.plans.event_jobs import run_date_range
from tests.conftest import bag, folder


def test_two_days_chain_and_never_overwrite(spark, data_root, tmp_path):
    import datetime as dt

    base = folder(data_root, "sf0.001")
    out = str(tmp_path / "out")
    first, _ = run_date_range(Tables(spark, base).raw_cards)
    daily_run.run_day(spark, base, out, first)
    second = first + dt.timedelta(days=1)
    daily_run.run_day(spark, base, out, second)
    changes = spark.read.parquet(f"{out}/changes")
    assert {r[0] for r in changes.select("run_date").distinct().collect()} == {first, second}
    s1 = spark.read.parquet(daily_run.state_path(out, first))
    c2 = spark.read.parquet(f"{out}/changes/run_date={second.isoformat()}")
    s2 = spark.read.parquet(daily_run.state_path(out, second))
    # rows before plus new equal next state plus removed
    n_new = c2.where("status = 'new'").count()
    n_removed = c2.where("status = 'removed'").count()
    assert s1.count() + n_new == s2.count() + n_removed
    assert spark.read.parquet(f"{out}/summary/as_of={first.isoformat()}").where("source IS NULL").count() == 1
    with pytest.raises(Exception):
        daily_run.run_day(spark, base, out, second)


def test_merge_does_not_shuffle_the_stored_state(spark, data_root, tmp_path):
    base, out = folder(data_root, "sf0.001"), str(tmp_path / "out")
    t = Tables(spark, base)
    first, last = run_date_range(t.raw_cards)
    stored = st.stored_keys(t.stored_property).select(*st.STATE_ROW)
    daily_run.write_state(stored, out, first)
    state = daily_run.load_state(spark, base, out, last)
    sightings = st.prepared_sightings(t.raw_cards, t.broker_registry, t.site_sources, last)
    merged = st.state_merge(state, sightings, t.site_sources, last)
    assert bag(merged.collect()) == bag(st.state_merge(stored, sightings, t.site_sources, last).collect())
    lines = merged._jdf.queryExecution().executedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and ".buckets_" in line)
    above, at = [], depth[scan]
    for i in range(scan, -1, -1):
        if depth[i] < at:
            above, at = [*above, lines[i]], depth[i]
    assert any("Window" in line for line in above) and not any("Exchange" in line for line in above)


def test_ingest_partitions_by_run_date(spark, data_root, tmp_path):
    base = folder(data_root, "odd")
    out = str(tmp_path / "ingest")
    daily_run.ingest(spark, base, out)
    pages = spark.read.parquet(f"{out}/pages")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert "run_date" in pages.columns and pages.count() > 0
    assert quarantine.where("reason IS NULL").count() == 0
    total = Tables(spark, base).captures.count()
    assert pages.count() + quarantine.count() <= total


def test_write_paths(spark, data_root, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from rentwatch.operators import state as st
    from rentwatch.plans import report_jobs, state_jobs

    base = folder(data_root, "odd")
    t = Tables(spark, base)
    out = str(tmp_path / "w")
    first, _ = run_date_range(t.raw_cards)

    daily_run.write_expired(t.stored_property, first, 7, out)
    kept = spark.read.parquet(f"{out}/kept/as_of={first.isoformat()}").count()
    removed = spark.read.parquet(f"{out}/removed/as_of={first.isoformat()}")
    assert kept + removed.count() == t.stored_property.count()
    assert removed.where("status <> 'removed'").count() == 0

    upgraded = state_jobs.upgraded_listings(spark, base, first)
    st.write_once(upgraded, f"{out}/listings")
    with pytest.raises(Exception):
        st.write_once(upgraded, f"{out}/listings")
    assert state_jobs.upgraded_listings(spark, base, first).count() == spark.read.parquet(f"{out}/listings").count()

    inserted = state_jobs.inserted_listings(spark, base, first)
    n = inserted.count()
    daily_run.append_listings(inserted, f"{out}/inserted")
    assert spark.read.parquet(f"{out}/inserted").count() == n
    # the state after the day holds the inserted keys, so inserting again adds nothing
    nxt = st.next_state(st.state_merge(t.stored_property, state_jobs.day_sightings(t, first), t.site_sources, first))
    assert st.listing_insert(nxt, state_jobs.day_sightings(t, first), t.site_sources, first).count() == 0

    msg = report_jobs.digest_outbox(spark, base, first)
    report_jobs.write_outbox(msg, out)
    assert spark.read.parquet(f"{out}/outbox").count() == msg.count() <= 1


def test_skipped_day_and_repeated_run_keep_the_state(spark, data_root, tmp_path):
    import datetime as dt

    base, out = folder(data_root, "odd"), str(tmp_path / "skip")
    first, _ = run_date_range(Tables(spark, base).raw_cards)
    third = first + dt.timedelta(days=2)
    daily_run.run_day(spark, base, out, first)
    kept = spark.read.parquet(daily_run.state_path(out, first))
    (tmp_path / "skip" / "registry" / f"as_of={third.isoformat()}").mkdir()  # left by a run that died while writing
    assert daily_run.load_state(spark, base, out, third).count() == kept.count()
    daily_run.run_day(spark, base, out, third)
    feed = spark.read.parquet(f"{out}/changes/run_date={third.isoformat()}")
    assert feed.where("status <> 'new'").count() == kept.count()
