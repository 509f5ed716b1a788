"""Named jobs on the rental market and on the crawl itself: rents, letting speed, crawl yield, layout drift.

Each job takes a SparkSession and a data folder and returns a lazy DataFrame.
A home is an address (white space cleaned, lower case) at one source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwatch.functions.layouts import LAYOUTS, layout_of, with_layout
from rentwatch.functions.text import (
    WS_CLASS,
    amsterdam_wall_time,
    clean_text,
    normalize_area,
    parse_city,
    parse_price_corrected,
    run_date,
)
from rentwatch.operators import extract as ex
from rentwatch.operators import pages as pg
from rentwatch.operators.cards import drop_rented
from rentwatch.plans.common import Tables
from rentwatch.sources.tables import broadcast_if_small

AREA = rf"([0-9]+){WS_CLASS}*m[²2]"
FIELDS = ["address", "area", "city", "link", "price"]  # in the order that 'lost' names them


def home_key(address="address") -> Column:
    """Address of a home in lower case; NULL when there is none."""
    return F.lower(clean_text(address))


def home_sightings(cards: DataFrame, sources: DataFrame, price="price_text") -> DataFrame:
    """Cards on offer that have an address: source, home, run_ts, city, rent (read from ``price``) and area, NULL where unknown."""
    df = with_layout(drop_rented(cards), sources, "left").withColumn("layout", F.coalesce("layout", F.lit("other")))
    area = F.regexp_extract(F.coalesce(normalize_area("area_text", "layout"), F.lit("")), AREA, 1).try_cast("bigint")
    return df.select(
        "source", home_key().alias("home"), "run_ts",
        F.nullif(F.lower(parse_city("city", "layout")), F.lit("")).alias("city"),
        F.nullif(parse_price_corrected(price), F.lit(0)).alias("rent"),
        F.nullif(area, F.lit(0)).alias("area"),
    ).where(F.col("home").isNotNull())


def latest_known(sightings: DataFrame, home: list[str], values: list[str], *more: Column) -> DataFrame:
    """Per home, each value as of the latest run that knows it; the smallest where that run shows several."""
    per_run = sightings.groupBy(*home, "run_ts").agg(*[F.min(v).alias(v) for v in values])
    latest = [F.max_by(v, F.when(F.col(v).isNotNull(), F.col("run_ts"))).alias(v) for v in values]
    return per_run.groupBy(*home).agg(*latest, *more)


def market_report(spark: SparkSession, base: str) -> DataFrame:
    """Homes on offer, median rent, median area and median rent per square metre, per week and city."""
    t = Tables(spark, base)
    seen = home_sightings(t.raw_cards, t.site_sources)
    seen = seen.withColumn("week_start", F.trunc(run_date("run_ts"), "week"))
    homes = latest_known(seen, ["week_start", "source", "home"], ["city", "rent", "area"])
    return homes.groupBy("week_start", "city").agg(
        F.count("*").alias("homes"),
        F.median("rent").alias("median_rent"),
        F.median("area").alias("median_area"),
        F.median(F.col("rent") / F.col("area")).alias("median_rent_per_m2"),
    )


def letting_speed(spark: SparkSession, base: str) -> DataFrame:
    """Per city, the share of homes still on offer after each number of days.

    Homes still on offer at their source's last run count as at risk up to
    the days they were seen (a Kaplan-Meier estimate). Homes in their
    source's first run are left out, since they may have been on offer before.
    """
    t = Tables(spark, base)
    runs = t.raw_cards.groupBy("source").agg(F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"))
    homes = latest_known(home_sightings(t.raw_cards, t.site_sources), ["source", "home"], ["city"],
                         F.min("run_ts").alias("first_seen"), F.max("run_ts").alias("last_seen"))
    homes = homes.join(runs, "source").where(F.col("first_seen") > F.col("first_run"))
    days = F.datediff(run_date("last_seen"), run_date("first_seen"))
    counts = homes.groupBy("city", days.alias("days")).agg(
        F.count("*").alias("homes"), F.count_if(F.col("last_run") > F.col("last_seen")).alias("gone"))
    longest_first = Window.partitionBy("city").orderBy(F.desc("days"))
    shortest_first = Window.partitionBy("city").orderBy("days")
    at_risk = counts.withColumn("at_risk", F.sum("homes").over(longest_first))
    return at_risk.select("city", "days", "at_risk", "gone",
                          F.product(1 - F.col("gone") / F.col("at_risk")).over(shortest_first).alias("share_left"))


def crawl_yield(spark: SparkSession, base: str) -> DataFrame:
    """Runs, pages, runs without news and homes first found, per source and Amsterdam hour of day.

    A source's runs up to the first one that shows any home only set the start.
    """
    t = Tables(spark, base)
    cards = ex.extract_cards(t.captures, t.site_sources, list(LAYOUTS)).select("source", "run_ts", home_key().alias("home"))
    first_shown = cards.where(F.col("home").isNotNull()).groupBy("source", "home").agg(F.min("run_ts").alias("run_ts"))
    found = first_shown.groupBy("source", "run_ts").agg(F.count("*").alias("new_homes"))
    runs = t.captures.where(F.col("kind") == "list").groupBy("source", "run_ts").agg(F.count_distinct("page_num").alias("pages"))
    # One row per run by now, so a source's rows are few.
    start = F.min(F.when(F.col("new_homes").isNotNull(), F.col("run_ts"))).over(Window.partitionBy("source"))
    counted = runs.join(found, ["source", "run_ts"], "left").withColumn("start", start).where(F.col("run_ts") > F.col("start"))
    return counted.groupBy("source", F.hour(amsterdam_wall_time("run_ts")).alias("hour")).agg(
        F.count("*").alias("runs"),
        F.sum("pages").alias("pages"),
        F.count_if(F.col("new_homes").isNull()).alias("idle_runs"),
        F.coalesce(F.sum("new_homes"), F.lit(0)).alias("new_homes"),
    )


def layout_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per day and source: pages, cards, cards having each field, and which of these the source has lost.

    Something is lost on a day without it when the source had it on an
    earlier day, as happens when a site changes its markup.
    """
    t = Tables(spark, base)
    known = t.site_sources.where(layout_of("site_type").isNotNull()).select("source")
    pages = ex.usable_pages(t.captures, t.site_sources).join(broadcast_if_small(known), "source", "left_semi")
    # A digest stands for the markup, so that repeated deliveries are found without moving it.
    pages = pages.select("source", "run_ts", "page_num", "url", pg.page_key(pages).alias("digest")).distinct()
    pages = pages.groupBy(run_date("run_ts").alias("run_date"), "source").agg(F.count("*").alias("pages"))

    has = {name: F.coalesce(F.col(name) != (0 if name == "price" else ""), F.lit(False)) for name in FIELDS}
    cards = ex.extract_cards(t.captures, t.site_sources, list(LAYOUTS))
    cards = cards.groupBy(run_date("run_ts").alias("run_date"), "source").agg(
        F.count("*").alias("cards"), *[F.count_if(has[name]).alias(f"with_{name}") for name in FIELDS])
    counts = ["cards", *[f"with_{name}" for name in FIELDS]]
    days = pages.join(cards, ["run_date", "source"], "left").fillna(0, counts)

    earlier = Window.partitionBy("source").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    lost = {c: (F.col(c) == 0) & (F.coalesce(F.max(c).over(earlier), F.lit(0)) > 0) for c in counts}
    names = F.array_compact(F.array(*[F.when(lost[f"with_{name}"], F.lit(name)) for name in FIELDS]))
    nothing = F.array().cast("array<string>")
    return days.select(
        "run_date", "source", "pages", "cards", "with_address", "with_link", "with_city", "with_price", "with_area",
        F.when(lost["cards"], F.array(F.lit("cards"))).when(F.col("cards") == 0, nothing).otherwise(names).alias("lost"),
    )
