"""Tables are read whole, however their path is written."""

from __future__ import annotations

from rentwatch.sources.tables import read_stream, read_table


def test_folder_table_streams_by_uri(spark, data_root, tmp_path):
    cards = read_table(spark, f"{data_root}/sf0.001", "raw_cards").limit(40)
    cards.repartition(3).write.parquet(str(tmp_path / "raw_cards.parquet"))
    stream = read_stream(spark, f"file:{tmp_path}", "raw_cards")
    query = stream.writeStream.format("memory").queryName("cards_by_uri").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("cards_by_uri").count() == 40


def test_text_cut_off_inside_an_entity_is_kept():
    from rentwatch.operators.html_dom import parse

    assert parse("<span>Kade 1 &eacut").text().startswith("Kade 1")


def test_place_after_postcode(spark):
    from pyspark.sql import functions as F

    from rentwatch.operators.extract import CITY_IN_ADDRESS

    rows = spark.createDataFrame([("Kade 1, 4611 AB Bergen op Zoom, Nederland",), ("Kade 2 3511 XY Utrecht",)], "a string")
    assert [r[0] for r in rows.select(F.regexp_extract("a", CITY_IN_ADDRESS, 1)).collect()] == ["Bergen op Zoom", "Utrecht"]


def test_summary_has_a_row_for_a_source_without_kept_cards(spark):
    from rentwatch.operators.reports import run_summary

    day_cards = spark.createDataFrame([("A",), ("B",), ("B",)], "source string")
    counts = spark.createDataFrame([(1, 1, 0, 2)], "broker_id bigint, n_new bigint, n_existing bigint, n_removed bigint")
    brokers = spark.createDataFrame([(1, "B")], "broker_id bigint, broker_name string")
    rows = run_summary(day_cards, day_cards.where("source = 'B'"), counts, brokers, "2024-03-04").collect()
    assert {(r["source"], r["scraped"], r["n_new"]) for r in rows} == {("A", 0, 0), ("B", 2, 1), (None, 2, 1)}
