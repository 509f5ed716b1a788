"""A whole run writes every output, and they agree with the jobs that compute one of them."""

from __future__ import annotations

import datetime as dt

from rentwatch.plans import event_jobs, page_jobs, report_jobs, run_jobs
from rentwatch.plans.common import Tables, first_run_date
from rentwatch.sources.tables import SCHEMAS
from tests.conftest import bag, folder


def test_history_of_cards_agrees_with_the_single_jobs(spark, data_root, tmp_path):
    base, out = folder(data_root, "sf0.001"), str(tmp_path / "out")
    t = Tables(spark, base)
    events = run_jobs.write_history(t.raw_cards, t.broker_registry, t.site_sources, t.stored_property, out)
    assert bag(events.collect()) == bag(event_jobs.listing_events(spark, base).collect())
    assert bag(spark.read.parquet(f"{out}/state").collect()) == bag(event_jobs.listing_state(spark, base).collect())
    assert bag(spark.read.parquet(f"{out}/outbox").collect()) == bag(event_jobs.daily_digests(spark, base).collect())
    first = first_run_date(t.raw_cards)
    summary = spark.read.parquet(f"{out}/summary")
    want = report_jobs.run_summary(spark, base)
    assert bag(summary.where(summary["as_of"] == first).select(*want.columns).collect()) == bag(want.collect())


def write_crawl(spark, base, captures):
    # a made-up source with one stored listing
    spark.createDataFrame([("Bron", "vdbunt", "https://v.example/aanbod/", True)], SCHEMAS["site_sources"]).write.parquet(
        f"{base}/site_sources.parquet")
    spark.createDataFrame([(7, "Bron", "https://v.example/")], SCHEMAS["broker_registry"]).write.parquet(
        f"{base}/broker_registry.parquet")
    stored = [(1, 7, "Oude Weg 1", "https://v.example/w/0", "900", None, dt.date(2024, 3, 1))]
    spark.createDataFrame(stored, SCHEMAS["stored_property"]).write.parquet(f"{base}/stored_property.parquet")
    spark.createDataFrame(captures, SCHEMAS["captures"]).write.parquet(f"{base}/captures.parquet")


def test_run_from_captured_pages_writes_all_outputs(spark, data_root, tmp_path):
    base, out = folder(data_root, "sf0.001"), str(tmp_path / "out")
    events = run_jobs.listing_run_batch(spark, base, out_dir=out)
    read = lambda name: spark.read.parquet(f"{out}/{name}")
    new = events.where("status = 'new'").count()
    totals = read("summary").where("source is null").groupBy().sum("n_new", "n_removed").first()
    assert new > 0 and totals[0] == new == read("outbox").groupBy().sum("n_new").first()[0]
    assert totals[1] == events.where("status = 'removed'").count()
    stored = Tables(spark, base).stored_property.count()
    assert read("state").count() == stored + new - totals[1]
    assert bag(read("errors").collect()) == bag(page_jobs.quarantine_errors(spark, base).collect())
    assert read("error_outbox").groupBy().sum("n_errors").first()[0] == read("errors").count()
    # a repeated run keeps what is finished
    assert bag(run_jobs.listing_run_batch(spark, base, out_dir=out).collect()) == bag(events.collect())


def test_crawl_without_cards_keeps_the_stored_listings(spark, tmp_path):
    run = dt.datetime(2024, 3, 20, 10, 0)
    base, out = str(tmp_path / "data"), str(tmp_path / "out")
    write_crawl(spark, base, [(run, "Bron", "list", 1, "https://v.example/aanbod/", 500, None, run)])
    assert run_jobs.listing_run_batch(spark, base, out_dir=out).count() == 0
    assert [r["address"] for r in spark.read.parquet(f"{out}/state").collect()] == ["Oude Weg 1"]
    assert spark.read.parquet(f"{out}/outbox").count() == 0
    assert [r["message"] for r in spark.read.parquet(f"{out}/errors").collect()] == ["failed response"]
