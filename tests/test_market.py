"""Market figures, letting speed, crawl yield and layout drift on made-up cards and pages."""

from __future__ import annotations

import datetime as dt

import pytest

from rentwatch.plans import market_jobs as mj
from rentwatch.plans import rent_jobs as rj
from rentwatch.sources.tables import SCHEMAS

MONDAY = dt.datetime(2024, 1, 15, 10, 0)


def day(n: int) -> dt.datetime:
    return MONDAY + dt.timedelta(days=n)


def card(n, address, city="Stad", price="€ 1.000,-", area="50 m²", status=None, source="Bron"):
    return (day(n), source, 1, 1, address, None, city, price, area, status, None, None)


def write(spark, base, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{base}/{name}.parquet")


@pytest.fixture()
def base(spark, tmp_path):
    write(spark, tmp_path, "site_sources", [("Bron", "vdbunt", "https://b.example/", True)])
    return str(tmp_path)


def test_market_report(spark, base):
    write(spark, base, "raw_cards", [
        card(0, "Kade 1", price="€ 900,-"), card(1, " KADE  1", price="€ 1.000,-"), card(1, "kade 1", price="€ 1.100,-"),
        card(2, "Kade 1", price=None, city=None), card(0, "Kade 2", price="€ 2.000,-", area="100 m2"),
        card(0, "Kade 3", price="0", area=None), card(0, "Kade 4", status="Verhuurd"), card(0, " "),
        card(7, "Kade 1", city=None, price=None, area=None)])
    rows = {(str(r["week_start"]), r["city"]): tuple(r)[2:] for r in mj.market_report(spark, base).collect()}
    assert rows == {("2024-01-15", "stad"): (3, 1500.0, 75.0, 20.0), ("2024-01-22", None): (1, None, None, None)}


def test_letting_speed(spark, base):
    write(spark, base, "raw_cards", [
        card(0, "Eerste"), card(9, "Eerste"),  # on offer before the first run, so left out
        card(1, "Kort"), card(2, "Kort"), card(2, "kort"),  # gone after 1 day
        card(1, "Lang"), card(4, "Lang"),  # gone after 3 days
        card(1, "Blijft"), card(9, "Blijft"),  # still there at the last run
        card(8, "Nieuw"), card(9, "Nieuw")])  # still there after 1 day
    rows = [tuple(r) for r in mj.letting_speed(spark, base).orderBy("days").collect()]
    assert rows == [("stad", 1, 4, 1, 0.75), ("stad", 3, 2, 1, 0.375), ("stad", 8, 1, 0, 0.375)]


def test_rent_index_follows_the_same_homes(spark, base):
    write(spark, base, "raw_cards", [
        card(0, "Kade 1", price="€ 1.000,-"), card(0, "Kade 2", price="€ 500,-"),
        card(7, "kade 1", price="€ 1.210,-"), card(8, "Kade 2", price="€ 500,-"), card(7, "Duur 3", price="€ 9.000,-"),
        card(21, "Kade 1", price="€ 2.000,-")])  # not seen the week before
    rows = [(r["matched"], r["change"] and round(r["change"], 9), round(r["rent_index"], 6))
            for r in rj.rent_index(spark, base).orderBy("week_start").collect()]
    assert rows == [(0, None, 100.0), (2, 1.1, 110.0), (0, None, 110.0)]


def test_fair_rent_leaves_out_the_home_itself(spark, base):
    write(spark, base, "raw_cards", [
        card(0, "Weg 9"),  # no longer on offer
        *[card(1, f"Kade {n}", price=f"€ {rent},-", area=f"{area} m²") for n, (rent, area) in enumerate(
            [(700, 50), (800, 55), (900, 50), (900, 46), (600, 56), (1000, 100), (1000, 0)])]])
    rows = {r["address"][-1]: (r["n_alike"], r["usual_rent"]) for r in rj.fair_rent(spark, base).collect()}
    assert rows == {"0": (3, 900.0), "1": (3, 700.0), "2": (3, 800.0), "3": (2, 800.0), "4": (1, 800.0), "5": (0, None)}


def page(n, number=1, status=200):
    return (day(n), "Bron", "list", number, "https://b.example/", status, "<html></html>", day(n))


def shown_cards(pages, *_):
    """Stands in for the page reader, whose own tests cover the markup: (day, address, city) of each card."""
    spark = pages.sparkSession
    rows = [(day(n), "Bron", a, c, "/w", 900, "50 m²") for n, a, c in
            [(1, "Kade 1", "Stad"), (2, "kade 1", None), (3, "Kade 1", None), (3, "Kade 2", None)]]
    return spark.createDataFrame(rows, "run_ts timestamp, source string, address string, city string, link string, price bigint, area string")


def test_crawl_yield_and_layout_drift(spark, base, monkeypatch):
    monkeypatch.setattr(mj.ex, "extract_cards", shown_cards)
    write(spark, base, "captures", [page(0), page(1), page(2), page(2), page(3), page(3, number=2), page(4, status=500), page(5)])
    # Day 1 sets the start; of days 2 to 5 only day 3 shows a new home.
    assert [tuple(r) for r in mj.crawl_yield(spark, base).collect()] == [("Bron", 11, 4, 5, 3, 1)]
    drift = {r["run_date"].day - 15: (r["pages"], r["cards"], r["with_city"], r["lost"]) for r in mj.layout_drift(spark, base).collect()}
    assert drift == {0: (1, 0, 0, []), 1: (1, 1, 1, []), 2: (1, 1, 0, ["city"]), 3: (2, 2, 0, ["city"]), 5: (1, 0, 0, ["cards"])}
