"""Named jobs on what rents mean to a tenant: a rent index, fair rents, and where the digest misleads.

Each job takes a SparkSession and a data folder and returns a lazy DataFrame.
Homes are those of the market jobs, but an information banner is taken out of
the price text before it is read. The statements at the end compute the same
in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentwatch.functions.text import clean_price_text, parse_price, parse_price_corrected, run_date
from rentwatch.operators.cards import page_cutoff, rented
from rentwatch.plans import sql_parts as q
from rentwatch.plans.common import Tables
from rentwatch.plans.market_jobs import home_key, home_sightings, latest_known


def rent_index(spark: SparkSession, base: str) -> DataFrame:
    """How rents move per city and week, 100 in the city's first week, following the same homes.

    Only homes whose rent is known in a week and the week before, in the same
    city, count: the index moves by the geometric mean of their changes, so
    homes that come or go don't move it.
    """
    t = Tables(spark, base)
    seen = home_sightings(t.raw_cards, t.site_sources, clean_price_text("price_text"))
    weeks = latest_known(seen.withColumn("week_start", F.trunc(run_date("run_ts"), "week")),
                         ["week_start", "source", "home"], ["city", "rent"])
    home = Window.partitionBy("source", "home").orderBy("week_start")
    before = {c: F.lag(c).over(home) for c in ("week_start", "city", "rent")}
    same = (before["week_start"] == F.date_sub("week_start", 7)) & (before["city"] == F.col("city"))
    moved = weeks.withColumn("moved", F.when(same, F.ln(F.col("rent") / before["rent"])))
    cities = moved.where(F.col("city").isNotNull()).groupBy("week_start", "city").agg(
        F.count("moved").alias("matched"), F.avg("moved").alias("moved"))
    so_far = F.sum(F.coalesce("moved", F.lit(0.0))).over(Window.partitionBy("city").orderBy("week_start"))  # a row per week
    return cities.select("week_start", "city", "matched", F.exp("moved").alias("change"), (100 * F.exp(so_far)).alias("rent_index"))


def alike(a, b):
    """Whether two areas differ by at most a tenth of the smaller."""
    return 10 * F.greatest(a, b) <= 11 * F.least(a, b)


def fair_rent(spark: SparkSession, base: str) -> DataFrame:
    """Each home on offer against the median rent of the other homes of like size in its city.

    Homes are never paired. The rents of a city are counted per area; each
    area gathers the counts of the areas like it, found in neighbouring
    classes of size; and what lies around the middle of these rents gives the
    median without any one of them.
    """
    t = Tables(spark, base)
    homes = latest_known(home_sightings(t.raw_cards, t.site_sources, clean_price_text("price_text")),
                         ["source", "home"], ["city", "rent", "area"], F.max("run_ts").alias("last_seen"))
    last = t.raw_cards.groupBy("source").agg(F.max("run_ts").alias("last_seen"))
    offered = homes.join(last, ["source", "last_seen"]).dropna(subset=["city", "rent", "area"])

    size = F.floor(F.log(1.2, "area"))  # areas that are alike lie at most one class apart
    counts = offered.groupBy("city", "area", "rent").agg(F.count("*").alias("n"))
    areas = counts.select("city", "area").distinct().withColumn("size", size)
    near = counts.select("city", F.col("area").alias("other"), "rent", "n", F.explode(F.array(size - 1, size, size + 1)).alias("size"))
    rents = near.join(areas, ["city", "size"]).where(alike(F.col("area"), F.col("other"))).groupBy("city", "area", "rent").agg(F.sum("n").alias("n"))

    by_area = Window.partitionBy("city", "area")  # a row per rent
    ranked = rents.withColumns({"upto": F.sum("n").over(by_area.orderBy("rent")), "others": F.sum("n").over(by_area) - 1})
    low, high = F.floor((F.col("others") - 1) / 2), F.floor(F.col("others") / 2)
    at = {name: F.min(F.when(F.col("upto") > place, F.col("rent"))).alias(name)
          for name, place in (("low", low), ("after_low", low + 1), ("high", high), ("after_high", high + 1))}
    middle = ranked.groupBy("city", "area").agg(F.max("others").alias("n_alike"), *at.values())
    # Without the home's own rent, all rents from it on move one place down.
    usual = sum(F.when(F.col(name) < F.col("rent"), F.col(name)).otherwise(F.col(f"after_{name}")) for name in ("low", "high")) / 2
    return offered.join(middle, ["city", "area"]).withColumn("usual_rent", F.when(F.col("n_alike") > 0, usual)).select(
        "source", F.col("home").alias("address"), "city", "rent", "area", "n_alike", "usual_rent",
        (F.col("rent") / F.col("usual_rent")).alias("ratio"))


def budget_mistakes(spark: SparkSession, base: str, max_pages: int = 5, max_price: int = 1500) -> DataFrame:
    """Homes that the digest gets wrong for a tenant, with the cause, the rent and the days concerned.

    'dear' homes are reported although they cost more than ``max_price``. The
    others are within budget but never reported: 'page' if paging stopped
    before them, 'misread' if their price was read too high, 'hidden' if only
    dearer cards of the same address came through.
    """
    cards = Tables(spark, base).raw_cards
    kept = page_cutoff(cards, max_pages, carry=["address", "price_text", "status_text"])
    columns = ["source", "run_ts", "address", "price_text", "status_text"]
    both = cards.select(*columns, F.lit(False).alias("kept")).unionByName(kept.select(*columns, F.lit(True).alias("kept")))
    price = clean_price_text("price_text")
    rows = both.select("source", home_key().alias("address"), run_date("run_ts").alias("date"), "kept",
                       parse_price(price).alias("read"), parse_price_corrected(price).alias("rent"),
                       (~rented("status_text")).alias("free")).where(F.col("address").isNotNull())
    reported = F.col("kept") & (F.col("read") <= max_price)
    rows = rows.withColumns({"reported": reported, "dear": reported & (F.col("rent") > max_price),
                             "affordable": F.col("free") & F.col("rent").between(1, max_price)})

    def facts(of: str) -> list:
        return [f(F.when(F.col(of), F.col(c))).alias(f"{of}_{name}")
                for f, c, name in ((F.min, "rent", "rent"), (F.min, "date", "first"), (F.max, "date", "last"))]

    homes = rows.groupBy("source", "address").agg(
        *[F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("kept", "reported", "dear", "affordable")],
        F.coalesce(F.max(F.col("kept") & F.col("affordable")), F.lit(False)).alias("kept_affordable"), *facts("dear"), *facts("affordable"))
    missed = F.when(~F.col("kept"), "page").when(F.col("kept_affordable"), "misread").otherwise("hidden")
    mistake = F.when(F.col("dear"), "dear").when(F.col("affordable") & ~F.col("reported"), missed)
    return homes.withColumn("mistake", mistake).where(F.col("mistake").isNotNull()).select(
        "source", "address", "mistake", F.coalesce("dear_rent", "affordable_rent").alias("rent"),
        F.coalesce("dear_first", "affordable_first").alias("first_date"), F.coalesce("dear_last", "affordable_last").alias("last_date"))


# ---------------------------------------------------------------- reference SQL

_PRICE = f"nullif(trim(regexp_replace({q.collapse('price_text')}, '(?s)Transparant Meer informatie.*?Meer informatie Sluiten', '', 'g')), '')"
_LAYOUT = f"coalesce({q.layout('s.site_type')}, 'other')"
_SEEN = f"""
seen AS (
    SELECT c.source, lower({q.clean('address')}) AS home, run_ts, CAST(date_trunc('week', {q.local_date('run_ts')}) AS DATE) AS week_start,
        nullif(lower({q.city('city', _LAYOUT)}), '') AS city, nullif({q.price_corrected(_PRICE)}, 0) AS rent,
        nullif(TRY_CAST(regexp_extract(coalesce({q.area('area_text', _LAYOUT)}, ''), '([0-9]+){q.WS}*m[²2]', 1) AS BIGINT), 0) AS area
    FROM raw_cards c LEFT JOIN site_sources s ON c.source = s.source
    WHERE NOT coalesce(contains(status_text, 'Verhuurd'), false) AND {q.clean('address')} IS NOT NULL)"""


def _latest(value: str) -> str:
    """The value as of the latest run that knows it, the smallest of several."""
    return f"first({value} ORDER BY run_ts DESC, {value}) FILTER (WHERE {value} IS NOT NULL) AS {value}"


RENT_INDEX_SQL = f"""
WITH {_SEEN},
weeks AS (SELECT week_start, source, home, {_latest('city')}, {_latest('rent')} FROM seen GROUP BY ALL),
moved AS (
    SELECT a.week_start, a.city, ln(a.rent / b.rent) AS moved FROM weeks a LEFT JOIN weeks b
    ON a.source = b.source AND a.home = b.home AND b.week_start = a.week_start - 7 AND a.city = b.city),
cities AS (SELECT week_start, city, count(moved) AS matched, avg(moved) AS moved FROM moved WHERE city IS NOT NULL GROUP BY ALL)
SELECT week_start, city, matched, exp(moved) AS change,
    100 * exp(sum(coalesce(moved, 0)) OVER (PARTITION BY city ORDER BY week_start)) AS rent_index
FROM cities"""

FAIR_RENT_SQL = f"""
WITH {_SEEN},
homes AS (SELECT source, home, {_latest('city')}, {_latest('rent')}, {_latest('area')}, max(run_ts) AS last_seen FROM seen GROUP BY ALL),
offered AS (
    SELECT h.* FROM homes h JOIN (SELECT source, max(run_ts) AS last_run FROM raw_cards GROUP BY source) l
    ON h.source = l.source AND h.last_seen = l.last_run WHERE city IS NOT NULL AND rent IS NOT NULL AND area IS NOT NULL)
SELECT a.source, a.home AS address, a.city, a.rent, a.area, count(b.rent) AS n_alike, median(b.rent) AS usual_rent,
    a.rent / median(b.rent) AS ratio
FROM offered a LEFT JOIN offered b ON a.city = b.city AND (a.source, a.home) <> (b.source, b.home)
    AND 10 * greatest(a.area, b.area) <= 11 * least(a.area, b.area)
GROUP BY a.source, a.home, a.city, a.rent, a.area"""

BUDGET_MISTAKES_SQL = f"""
WITH cards AS (
    SELECT *, {q.clean('address')} AS address_clean, {q.local_date('run_ts')} AS date, {q.price(_PRICE)} AS read,
        {q.price_corrected(_PRICE)} AS rent, NOT coalesce(contains(status_text, 'Verhuurd'), false) AS free
    FROM raw_cards),
firsts AS (
    SELECT * FROM cards WHERE page_num BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY run_ts, source, address_clean ORDER BY page_num, position,
        address NULLS FIRST, price_text NULLS FIRST, status_text NULLS FIRST) = 1),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY run_ts, source ORDER BY page_num) AS place FROM firsts),
rows AS (
    SELECT *, false AS kept FROM cards
    UNION ALL BY NAME SELECT * EXCLUDE (place), true AS kept FROM ranked WHERE page_num = place),
marked AS (
    SELECT *, kept AND read <= 1500 AS reported, kept AND read <= 1500 AND rent > 1500 AS dear, free AND rent BETWEEN 1 AND 1500 AS affordable
    FROM rows WHERE address_clean IS NOT NULL),
homes AS (
    SELECT source, lower(address_clean) AS address,
        CASE WHEN bool_or(dear) THEN 'dear' WHEN NOT bool_or(affordable) OR bool_or(reported) THEN NULL WHEN NOT bool_or(kept) THEN 'page'
            WHEN bool_or(kept AND affordable) THEN 'misread' ELSE 'hidden' END AS mistake,
        bool_or(dear) AS is_dear, list({{'d': dear, 'a': affordable, 'rent': rent, 'date': date}}) AS shown
    FROM marked GROUP BY ALL)
SELECT source, address, mistake, list_min([x.rent FOR x IN told]) AS rent, list_min([x.date FOR x IN told]) AS first_date,
    list_max([x.date FOR x IN told]) AS last_date
FROM (SELECT *, [x FOR x IN shown IF CASE WHEN is_dear THEN x.d ELSE x.a END] AS told FROM homes WHERE mistake IS NOT NULL)"""
