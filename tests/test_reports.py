"""Digest groups, messages and error reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rentwatch.operators import reports as rp
from rentwatch.plans import event_jobs, page_jobs, report_jobs
from rentwatch.plans.common import Tables
from rentwatch.plans.event_jobs import run_date_range
from tests.conftest import folder


def test_daily_digests_agree_with_events_and_first_day(spark, data_root):
    base = folder(data_root, "sf0.01")
    digests = {r["event_date"]: r for r in event_jobs.daily_digests(spark, base).collect()}
    new_per_day = {r[0]: r[1] for r in event_jobs.listing_events(spark, base).where("status = 'new'")
                   .groupBy("event_date").count().collect()}
    assert {d: r["n_new"] for d, r in digests.items()} == new_per_day
    first, _ = run_date_range(Tables(spark, base).raw_cards)
    groups = report_jobs.new_by_broker(spark, base, first).collect()
    assert digests[first]["n_new"] == sum(g["n_new"] for g in groups)
    assert digests[first]["n_brokers"] == len(groups)


def test_digest_escapes_and_orders_brokers(spark):
    # made-up listings with markup in their text, to check escaping
    item = "struct<address:string,city:string,area:string,price:string,link:string>"
    groups = spark.createDataFrame(
        [(2, "Zeta <b>", 1, [("Weg 1 & 2", "Stad", "50 m²", "€ 900 p/m", "https://x.example/?a=1&b=\"2\"")]),
         (1, "Alfa", 1, [("Laan 3", "Dorp", "N/A", "Onbekend", "#")])],
        f"broker_id bigint, broker_name string, n_new bigint, listings array<{item}>",
    )
    msg = rp.digest_message(groups, dt.date(2024, 3, 4)).first()
    body = msg["body_html"]
    assert "Zeta &lt;b&gt;" in body and "Weg 1 &amp; 2" in body and "&quot;2&quot;" in body
    assert body.index("Alfa") < body.index("Zeta")
    assert msg["subject"] == "2 nieuwe huurwoningen - 04-03-2024"
    empty = groups.where(F.lit(False))
    assert rp.digest_message(empty, dt.date(2024, 3, 4)).count() == 0


def test_error_report_one_message_per_run(spark, data_root):
    base = folder(data_root, "odd")
    errors = page_jobs.quarantine_errors(spark, base)
    report = page_jobs.error_report(spark, base).collect()
    runs = errors.select("run_ts").distinct().count()
    assert len(report) == runs
    assert sum(r["n_errors"] for r in report) == errors.count()


def test_many_errors_of_one_run_are_dealt_over_bounded_messages(spark):
    # made-up errors: one source of one run fails on every page
    run = dt.datetime(2024, 3, 4, 10, 0)
    many = spark.range(20_000).select(
        F.lit(run).alias("run_ts"), F.lit("Bron").alias("source"), F.format_string("https://b.example/%d", "id").alias("url"),
        F.lit("capture").alias("stage"), F.lit("failed response <500>").alias("message"))
    again = many.limit(1).crossJoin(spark.range(500)).drop("id")
    other = spark.createDataFrame([(None, "Bron", None, "site_dispatch", "unknown site type: ''")],
                                  "run_ts timestamp, source string, url string, stage string, message string")
    sent = rp.error_messages(many.unionByName(again).unionByName(other), max_chars=50_000).collect()
    parts = [r for r in sent if r["run_ts"]]
    assert sum(r["n_errors"] for r in parts) == 20_500 and len(sent) == len(parts) + 1
    assert len(parts) > 20 and max(len(r["body_html"]) for r in parts) < 100_000
    assert sum(r["body_html"].count("https://b.example/") for r in parts) == 20_000
    assert {r["subject"] for r in parts} == {f"Fouten in de ophaalrun - 04-03-2024 11:00 - deel {n} van {len(parts)}" for n in range(1, len(parts) + 1)}


def test_detail_enrichment_fills_gaps(spark, tmp_path):
    from rentwatch.sources.tables import SCHEMAS

    # made-up source, cards and detail page
    run = dt.datetime(2024, 3, 4, 10, 0)
    base = str(tmp_path / "e")
    spark.createDataFrame([("Bron", "vdbunt", "https://v.example/aanbod/", True)], SCHEMAS["site_sources"]).write.parquet(
        f"{base}/site_sources.parquet")
    detail = ("<html><body><h1 class='street-address'>Kade 1</h1><span class='locality'>Stad</span>"
              "<div class='kenmerk huurprijs'><span class='kenmerkValue'>€ 1.100,-</span></div>"
              "<div class='kenmerk woonoppervlakte'><span class='kenmerkValue'>70 m²</span></div></body></html>")
    caps = [(run, "Bron", "detail", None, "https://v.example/w/1", 200, detail, run),
            (run, "Bron", "detail", None, "https://v.example/w/2", 404, None, run)]
    spark.createDataFrame(caps, SCHEMAS["captures"]).write.parquet(f"{base}/captures.parquet")
    cards = [(run, "Bron", 1, 1, "Kade 1", "/w/1", None, None, None, None, None, None),
             (run, "Bron", 1, 2, "Kade 2", "/w/2", "Dorp", "€ 900", "50 m²", None, None, None),
             (run, "Bron", 1, 3, "Kade 3", "/w/1", "Eigen", "€ 950", "60 m²", None, None, None)]
    spark.createDataFrame(cards, SCHEMAS["raw_cards"]).write.parquet(f"{base}/raw_cards.parquet")
    rows = {r["position"]: r for r in page_jobs.detail_enrichment(spark, base).collect()}
    assert (rows[1]["city"], rows[1]["price"], rows[1]["area"], rows[1]["has_detail"]) == ("Stad", 1100, "70 m²", True)
    assert (rows[2]["city"], rows[2]["price"], rows[2]["area"], rows[2]["has_detail"]) == ("Dorp", 900, "50 m²", False)
    assert (rows[3]["city"], rows[3]["price"], rows[3]["area"]) == ("Eigen", 950, "60 m²")
