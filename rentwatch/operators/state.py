"""Stored listing state: reading, upgrading, matching, refreshing, inserting, expiring.

The state is the legacy ``stored_property`` table (or its upgraded
``listings`` form). Parquet has no UPDATE or DELETE, so every transition
builds the next state as a new DataFrame and writes it to a new location;
the state being read is never overwritten.

Keys: a sighting is identified within its broker by (address_key,
link_key, price_key). Stored rows carry the same three key columns, taken
from their stored text (legacy rows) or from the sighting that inserted
them (rows this engine wrote), so a listing seen again matches its row.

Partitioning: a day's sightings and the state are both hash-partitioned by
(broker_id, address group); classification, refresh, insert and expiry are
windows inside that one partitioning (``day_rows``), so a day's merge costs
one shuffle of each side and no join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.functions.layouts import layout_of
from rentwatch.functions.links import resolve_link, site_root
from rentwatch.functions.text import (
    clean_text,
    collapse_ws,
    lit_date,
    normalize_area,
    parse_city,
    parse_price,
    parse_price_corrected,
    run_date,
    stable_id,
    strip_ws,
)
from rentwatch.operators.cards import (
    broker_lookup,
    page_cutoff,
    price_cap,
    stored_key_columns,
    with_listing_key,
    _first_per,
)
from rentwatch.sources.tables import broadcast_if_small

KEY = ["address_key", "link_key", "price_key"]
GROUP = ["broker_id", "group_key"]
CARD_FIELDS = ["address", "link", "city", "price_text", "area_text"]


# ---------------------------------------------------------------- simple reads


def expire_stale(stored: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Mark rows whose last_seen is more than ``days`` before ``as_of``.

    A row exactly ``days`` old stays; NULL last_seen stays.
    """
    limit = F.date_sub(lit_date(as_of), days)
    return stored.select(
        "property_id",
        "broker_id",
        "adres",
        "last_seen",
        F.coalesce(F.col("last_seen") < limit, F.lit(False)).alias("expired"),
    )


def dedupe_key(stored: DataFrame) -> DataFrame:
    """One stored row per (broker_id, key): the largest property_id, as the last read wins."""
    return (
        stored.withColumns(stored_key_columns())
        .groupBy("broker_id", *KEY)
        .agg(F.max("property_id").alias("property_id"))
    )


def schema_upgrade(stored: DataFrame, as_of) -> DataFrame:
    """Bring the legacy property table to the listings schema.

    Price text of digits only becomes a number, anything else NULL; city is
    'Onbekend' as legacy rows never stored it; a missing last_seen becomes
    ``as_of``. Already upgraded input passes through unchanged.
    """
    if "listing_id" in stored.columns:
        return stored.select(
            "listing_id", "broker_id", "address", "link", "city", "price", "area", "first_seen",
            F.coalesce("last_seen", lit_date(as_of)).alias("last_seen"),
        )
    p = strip_ws("price")
    cols = stored.columns
    last_seen = F.col("last_seen") if "last_seen" in cols else F.lit(None).cast("date")
    return stored.select(
        F.col("property_id").alias("listing_id"),
        "broker_id",
        F.col("adres").alias("address"),
        F.col("hyperlink").alias("link"),
        F.lit("Onbekend").alias("city"),
        F.when(p.rlike("^[0-9]+$"), p.try_cast("bigint")).alias("price"),
        F.col("size").alias("area"),
        F.lit(None).cast("date").alias("first_seen"),
        F.coalesce(last_seen, lit_date(as_of)).alias("last_seen"),
    )


def write_once(df: DataFrame, path: str) -> None:
    """Write a table to a new location; fails if something is already there."""
    df.write.mode("errorifexists").parquet(path)


def state_scan(stored: DataFrame, broker_id: int, as_of) -> DataFrame:
    """One broker's stored rows, with today's date and the constant legacy city."""
    return stored.where(F.col("broker_id") == F.lit(broker_id)).select(
        "property_id", "adres", "hyperlink", "price", "size", "last_seen",
        lit_date(as_of).alias("read_date"),
        F.lit("Onbekend").alias("city"),
    )


def delete_listings(stored: DataFrame, broker_id: int, address: str) -> DataFrame:
    """Stored rows minus those with the given broker and exact address."""
    hit = (F.col("broker_id") == F.lit(broker_id)) & (F.col("adres") == F.lit(address))
    return stored.where(~F.coalesce(hit, F.lit(False))).select("property_id", "broker_id", "adres")


def integrity_check(stored: DataFrame, brokers: DataFrame) -> DataFrame:
    """Violations of key, reference and required-value rules, one row each."""
    prop = stored.select("property_id", "broker_id")
    missing = prop.where(F.col("broker_id").isNull()).select(
        F.lit("stored_property").alias("tbl"), F.col("property_id").alias("row_id"), F.lit("missing_broker").alias("rule")
    )
    ids = brokers.select("broker_id").distinct()
    orphan = (
        prop.where(F.col("broker_id").isNotNull())
        .join(ids, "broker_id", "left_anti")
        .select(F.lit("stored_property").alias("tbl"), F.col("property_id").alias("row_id"), F.lit("orphan_broker").alias("rule"))
    )

    def dups(df: DataFrame, idcol: str, tbl: str) -> DataFrame:
        counts = df.groupBy(idcol).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        return df.select(idcol).join(counts, idcol).select(
            F.lit(tbl).alias("tbl"), F.col(idcol).alias("row_id"), F.lit("duplicate_id").alias("rule")
        )

    nulls = brokers.where(F.col("broker_name").isNull() | F.col("hyperlink").isNull()).select(
        F.lit("broker_registry").alias("tbl"), F.col("broker_id").alias("row_id"), F.lit("null_required").alias("rule")
    )
    return (
        missing.unionByName(orphan)
        .unionByName(dups(prop, "property_id", "stored_property"))
        .unionByName(dups(brokers, "broker_id", "broker_registry"))
        .unionByName(nulls)
    )


def broker_register(sources: DataFrame, brokers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Register enabled sources that have no broker yet.

    Returns (registry, errors). New brokers get the deterministic id of
    their name; known brokers are never changed; a new source without a URL
    is an error and is not registered.
    """
    names = brokers.select(F.col("broker_name").alias("source")).distinct()
    unknown = sources.where(F.col("enabled")).join(names, "source", "left_anti")
    new = unknown.where(F.col("url").isNotNull()).select(
        stable_id(F.col("source")).alias("broker_id"),
        F.col("source").alias("broker_name"),
        F.col("url").alias("hyperlink"),
        F.lit(True).alias("created"),
    )
    registry = brokers.select("broker_id", "broker_name", "hyperlink", F.lit(False).alias("created")).unionByName(new)
    errors = unknown.where(F.col("url").isNull()).select(
        F.lit(None).cast("timestamp").alias("run_ts"),
        "source",
        F.lit(None).cast("string").alias("url"),
        F.lit("broker_register").alias("stage"),
        F.lit("new source has no URL").alias("message"),
    )
    return registry, errors


# ---------------------------------------------------------------- matching


def group_key(address_key) -> Column:
    """Address group of a key: the address key with inner white space runs collapsed.

    Every interaction of the daily transition stays inside one (broker,
    address group): a key match needs equal address keys, the address-wide
    refresh needs equal address text, and both imply an equal group. So it
    is the one partitioning the state and the sightings need.
    """
    return F.coalesce(collapse_ws(address_key), F.lit(""))


def day_prefilter(as_of) -> Column:
    """A loose UTC range on run_ts around an Amsterdam day, so Parquet can skip row groups."""
    d = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    lo = dt.datetime.combine(d - dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(d + dt.timedelta(days=2), dt.time(), dt.timezone.utc)
    return (F.col("run_ts") >= F.lit(lo)) & (F.col("run_ts") < F.lit(hi))


def prepared_sightings(
    cards: DataFrame,
    brokers: DataFrame,
    sources: DataFrame,
    as_of=None,
    max_pages: int = 5,
    max_price: int = 1500,
    corrected_prices: bool = False,
    per_run: bool = False,
) -> DataFrame:
    """Cards of the day's runs, paged, capped, tagged with their broker and keyed.

    One row per (broker_id, run_date, key): the sighting with the smallest
    (run_ts, page_num, position). With ``as_of`` None every run date is kept
    and ``run_date`` tells the day. The result is hash-partitioned by
    (broker_id, group_key), the partitioning every state step uses, so the
    dedupe and the steps after it share one shuffle. ``corrected_prices``
    reads plain and dot-decimal prices as written ('€ 1250' as 1250) instead
    of by the Dutch rule; it changes prices and therefore keys. ``per_run``
    keeps one row per run (run_ts) instead of one per day.
    """
    df = cards
    if as_of is not None:
        df = df.where(day_prefilter(as_of))
    df = df.withColumn("run_date", run_date("run_ts"))
    if as_of is not None:
        df = df.where(F.col("run_date") == lit_date(as_of))
    fields = [c for c in CARD_FIELDS + ["price", "area"] if c in cards.columns]
    paged = page_cutoff(df, max_pages, carry=fields + ["run_date"])
    if "price_text" in paged.columns:
        reader = parse_price_corrected if corrected_prices else parse_price
        paged = paged.withColumn("price", reader("price_text"))
    priced = price_cap(paged, max_price)
    tagged = broker_lookup(priced, brokers).drop("broker_name")
    keyed = with_listing_key(tagged, corrected=corrected_prices).withColumn("group_key", group_key("address_key"))
    keyed = keyed.repartition("broker_id", "group_key")
    return _first_per(
        keyed,
        ["broker_id", "group_key", "run_date"] + ["run_ts"] * per_run + KEY,
        ["run_ts"] * (not per_run) + ["page_num", "position"],
        ["source"] + [c for c in fields if c != "price"] + ["price"],
    )


def stored_keys(state: DataFrame) -> DataFrame:
    """State rows with their key columns (legacy rows keyed from their stored text)."""
    if "address_key" not in state.columns:
        state = state.withColumns(stored_key_columns())
    return state


STATE_ROW = ["property_id", "broker_id", "adres", "address_key", "link_key", "price_key", "last_seen"]


def day_rows(sightings: DataFrame, state: DataFrame) -> DataFrame:
    """State rows (kind 'r') and the day's sightings (kind 's') in one (broker, group) partitioning.

    Adds, per row: ``_has_s`` (a sighting has this row's key), ``_has_r``
    (a stored row has it) and, for stored rows, ``refreshed`` (some stored
    row with the same exact address was matched). These are windows whose
    keys extend (broker_id, group_key), so no further shuffle is needed.
    """
    from pyspark.sql.window import Window

    if "group_key" in state.columns:  # stored in buckets by group: only the sightings are dealt anew
        r = state.select(*STATE_ROW, "group_key")
    else:
        r = stored_keys(state).select(*STATE_ROW).withColumn("group_key", group_key("address_key")).repartition(*GROUP)
    r = r.withColumn("kind", F.lit("r"))
    s = sightings.drop("group_key").withColumns({"group_key": group_key("address_key"), "kind": F.lit("s")})
    if "group_key" in sightings.columns:
        s = sightings.withColumn("kind", F.lit("s"))
    u = r.unionByName(s, allowMissingColumns=True)
    by_key = Window.partitionBy("broker_id", "group_key", *KEY)
    is_s = (F.col("kind") == "s") & F.col("price_key").isNotNull()
    is_r = (F.col("kind") == "r") & F.col("price_key").isNotNull()
    u = u.withColumns({"_has_s": F.max(is_s).over(by_key), "_has_r": F.max(is_r).over(by_key)})
    matched = (F.col("kind") == "r") & F.col("_has_s") & F.col("price_key").isNotNull()
    by_address = Window.partitionBy("broker_id", "group_key", "adres")
    refreshed = (F.col("kind") == "r") & F.col("adres").isNotNull() & F.max(matched).over(by_address)
    return u.withColumn("refreshed", F.coalesce(refreshed, F.lit(False)))


def classify_listings(sightings: DataFrame, state: DataFrame) -> DataFrame:
    """Mark each prepared sighting 'existing' if its key is stored for its broker, else 'new'."""
    rows = day_rows(sightings, state).where(F.col("kind") == "s")
    status = F.when(F.col("_has_r"), F.lit("existing")).otherwise(F.lit("new"))
    return rows.withColumn("status", status).select(*sightings.columns, "status")


def refresh_last_seen(state: DataFrame, sightings: DataFrame, as_of) -> DataFrame:
    """Stored rows with last_seen set to ``as_of`` where a row of the same broker and exact
    address was matched by one of the day's sightings, whatever its link or price."""
    rows = day_rows(sightings, state).where(F.col("kind") == "r")
    return rows.withColumn(
        "last_seen", F.when(F.col("refreshed"), lit_date(as_of)).otherwise(F.col("last_seen"))
    ).select(*STATE_ROW, "refreshed")


def _new_rows(rows: DataFrame, sources: DataFrame, as_of) -> DataFrame:
    src = sources.select("source", layout_of("site_type").alias("layout"), site_root("url").alias("root"))
    new = rows.join(broadcast_if_small(src), "source", "left")
    d = lit_date(as_of)
    lay = F.coalesce("layout", F.lit("other"))
    area = normalize_area("area_text", lay) if "area_text" in rows.columns else F.col("area")
    city = parse_city("city", lay) if "area_text" in rows.columns else F.col("city")
    return new.select(
        stable_id("broker_id", *KEY).alias("listing_id"),
        "broker_id",
        clean_text("address").alias("address"),
        resolve_link(F.col("link"), F.col("root")).alias("link"),
        city.alias("city"),
        F.col("price"),
        area.alias("area"),
        d.alias("first_seen"),
        d.alias("last_seen"),
        *KEY,
    )


def listing_insert(state: DataFrame, sightings: DataFrame, sources: DataFrame, as_of) -> DataFrame:
    """Rows for the day's sightings whose (broker_id, key) is not stored; a repeat inserts nothing."""
    rows = day_rows(sightings, state).where((F.col("kind") == "s") & ~F.col("_has_r"))
    return _new_rows(rows, sources, as_of)


def state_merge(
    state: DataFrame, sightings: DataFrame, sources: DataFrame, as_of, days: int = 7
) -> DataFrame:
    """One day's transition in order: refresh, insert, expire.

    Returns the change feed: one row per stored row and per inserted row
    with status 'new', 'removed', 'refreshed' or 'unchanged', carrying the
    row's key columns. The next state is every row that is not 'removed'
    (``next_state``). Stored and inserted rows come out of one pass over
    the (broker, group)-partitioned rows.
    """
    d = lit_date(as_of)
    rows = day_rows(sightings, state).where((F.col("kind") == "r") | ~F.col("_has_r"))
    limit = F.date_sub(d, days)
    is_r = F.col("kind") == "r"
    last_seen = F.when(is_r & F.col("refreshed"), d).when(is_r, F.col("last_seen")).otherwise(d)
    status = (
        F.when(~is_r, F.lit("new"))
        .when(F.coalesce(last_seen < limit, F.lit(False)), F.lit("removed"))
        .when(F.col("refreshed"), F.lit("refreshed"))
        .otherwise(F.lit("unchanged"))
    )
    return rows.select(
        F.when(is_r, F.col("property_id")).otherwise(stable_id("broker_id", *KEY)).alias("listing_id"),
        "broker_id",
        F.when(is_r, F.col("adres")).otherwise(clean_text("address")).alias("address"),
        "price_key",
        last_seen.alias("last_seen"),
        status.alias("status"),
        "address_key",
        "link_key",
    )


def day_counts(state: DataFrame, sightings: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Per broker: the day's new and existing sightings and its removed stored rows, in one pass."""
    rows = day_rows(sightings, state)
    is_s = F.col("kind") == "s"
    last_seen = F.when(F.col("refreshed"), lit_date(as_of)).otherwise(F.col("last_seen"))
    expired = (F.col("kind") == "r") & F.coalesce(last_seen < F.date_sub(lit_date(as_of), days), F.lit(False))
    return rows.groupBy("broker_id").agg(
        F.count_if(is_s & ~F.col("_has_r")).alias("n_new"),
        F.count_if(is_s & F.col("_has_r")).alias("n_existing"),
        F.count_if(expired).alias("n_removed"),
    )


def next_state(changes: DataFrame) -> DataFrame:
    """The state after a day: every change-feed row not removed, in the stored-row shape."""
    return changes.where(F.col("status") != "removed").select(
        F.col("listing_id").alias("property_id"),
        "broker_id",
        F.col("address").alias("adres"),
        "address_key",
        "link_key",
        "price_key",
        "last_seen",
    )
