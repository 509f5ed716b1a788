"""Operators over the source list and captured pages.

Sources are few (tens to thousands of rows); captures are large and carry a
whole page of markup per row. Every operator here that only needs counts,
dates or statuses selects its columns before any shuffle, so the ``html``
column is never moved unless a result needs it, and filters sit directly
on the Parquet scan where Spark pushes them down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.functions.layouts import PAGE_SUFFIX, SINGLE_PAGE, layout_of, location_of, trimmed_layout
from rentwatch.functions.links import resolve_link, site_root
from rentwatch.functions.text import WS_CLASS, lit_date, run_date
from rentwatch.sources.tables import broadcast_if_small, checkpoint_root

def ok_status(status="status") -> Column:
    """A response that delivered a page: HTTP status 200 to 399."""
    return F.col(status).between(200, 399)


# ------------------------------------------------------------------ sources


def site_dispatch(sources: DataFrame) -> DataFrame:
    """Each source's layout and search location from its type name.

    The name is matched case-insensitively but not trimmed; an unknown
    name (including '' and names with surrounding spaces) gives layout
    NULL and ``error`` true.
    """
    lay = layout_of("site_type")
    return sources.select(
        "source",
        "site_type",
        lay.alias("layout"),
        location_of("site_type").alias("location"),
        lay.isNull().alias("error"),
    )


def dispatch_errors(dispatched: DataFrame) -> DataFrame:
    """One errors row per source whose type name is unknown."""
    return dispatched.where("error").select(
        F.lit(None).cast("timestamp").alias("run_ts"),
        "source",
        F.lit(None).cast("string").alias("url"),
        F.lit("site_dispatch").alias("stage"),
        F.concat(F.lit("unknown site type: '"), F.coalesce("site_type", F.lit("")), F.lit("'")).alias("message"),
    )


def page_frontier(sources: DataFrame, max_pages: int = 5) -> DataFrame:
    """The list-page URLs a run fetches for every enabled source.

    Single-page layouts get page 1 only, the others pages 1 to
    ``max_pages``; page n > 1 appends the layout's paging suffix to the
    start URL (pararius adds '/' first when the URL lacks one).
    """
    pages = F.when(F.col("layout").isin(*SINGLE_PAGE), F.lit(1)).otherwise(F.lit(max_pages))
    df = sources.where(F.col("enabled") & F.col("url").isNotNull()).select(
        "source", "url", trimmed_layout("site_type").alias("layout")
    ).where(F.col("layout").isNotNull())
    df = df.withColumn("page_num", F.explode(F.sequence(F.lit(1), pages)))
    n = F.col("page_num").cast("string")
    u = F.col("url")
    suffix = F.lit(None).cast("string")
    for layout, pattern in PAGE_SUFFIX.items():
        pre, post = pattern.split("{n}")
        if layout == "pararius":
            piece = F.concat(F.when(u.endswith("/"), F.lit("")).otherwise(F.lit("/")), F.lit(pre), n, F.lit(post))
        else:
            piece = F.concat(F.lit(pre), n, F.lit(post))
        suffix = F.when(F.col("layout") == layout, piece).otherwise(suffix)
    url = F.when(F.col("page_num") == 1, u).otherwise(F.concat(u, suffix))
    return df.select("source", "layout", F.col("page_num").cast("int").alias("page_num"), url.alias("url"))


# ------------------------------------------------------------------ captures


def page_key(df: DataFrame) -> Column:
    """A 256-bit digest of the markup, so whole-row duplicates can be found
    without shuffling the markup itself."""
    return F.sha2(F.coalesce(F.col("html"), F.lit("\u0000")), 256)


CAPTURE_COLS = ["run_ts", "source", "kind", "page_num", "url", "status", "html", "landed_at"]


MAX_REPEATS_SENT = 1_000_000  # places of repeated rows that are sent to every task, about 100 MB


def placed(captures: DataFrame) -> DataFrame:
    """Captures read from files, with the place of each row: its file and its number there."""
    return captures.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))


def without_repeats(pages: DataFrame) -> DataFrame:
    """``placed`` rows of pages with repeats in all other columns removed; the first of each stays.

    Only digests and places are shuffled to find the repeats. These are few,
    so their places go to the pages and the markup stays where it was read;
    beyond MAX_REPEATS_SENT the pages themselves are shuffled.
    """
    columns = [c for c in pages.columns if c != "_place"]
    values = [page_key(pages) if c == "html" else F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns]
    checkpoint_root(pages.sparkSession)
    rows = pages.select(F.sha2(F.concat_ws("\u0001", *values), 256).alias("id"), "_place").checkpoint()
    repeated = rows.groupBy("id").agg(F.min("_place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = rows.join(repeated, "id").where("_place <> first").select("_place").checkpoint()
    sent = F.broadcast(later) if later.count() <= MAX_REPEATS_SENT else later
    return pages.join(sent, "_place", "left_anti").select(*columns)


def capture_problem(sources_known: Column) -> Column:
    """Why a capture row is invalid, or NULL when it is valid (first rule that fails)."""
    kind, page, html = F.col("kind"), F.col("page_num"), F.col("html")
    blank = html.isNull() | html.rlike("^" + WS_CLASS + "*$")
    return (
        F.when(~F.coalesce(kind.isin("list", "detail"), F.lit(False)), F.lit("bad kind"))
        .when((kind == "list") & (page.isNull() | (page < 1)), F.lit("list page without page number"))
        .when((kind == "detail") & page.isNotNull(), F.lit("detail page with page number"))
        .when(~F.coalesce(ok_status(), F.lit(False)), F.lit("failed response"))
        .when(blank, F.lit("no markup"))
        .when(~sources_known, F.lit("unknown source"))
    )


def captures_checked(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """Every capture with a ``reason`` column, NULL for valid rows."""
    names = sources.select("source").distinct().withColumn("_known", F.lit(True))
    df = captures.join(broadcast_if_small(names), "source", "left")
    return df.withColumn("reason", capture_problem(F.coalesce("_known", F.lit(False)))).drop("_known")


def capture_errors(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """One errors row per invalid capture; a failed page delivered twice is one error."""
    return captures_checked(captures, sources).where(F.col("reason").isNotNull()).select(
        "run_ts", "source", "url", F.lit("capture").alias("stage"), F.col("reason").alias("message")).distinct()


def captures_ingest(captures: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantine): distinct valid pages of a file table, and invalid rows with their reason."""
    checked = captures_checked(placed(captures), sources)
    valid = without_repeats(checked.where(F.col("reason").isNull()).select(*CAPTURE_COLS, "_place"))
    quarantine = checked.where(F.col("reason").isNotNull()).select(*CAPTURE_COLS, "reason")
    return valid, quarantine


def write_ingested(valid: DataFrame, quarantine: DataFrame, out_dir: str) -> None:
    """Write valid pages partitioned by Amsterdam run date, and the quarantine table (both once)."""
    (
        valid.withColumn("run_date", run_date("run_ts"))
        .write.mode("errorifexists")
        .partitionBy("run_date")
        .parquet(f"{out_dir}/pages")
    )
    quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")


def capture_latency(captures: DataFrame, watermark_s: int = 3600) -> DataFrame:
    """Arrival delay per Amsterdam run date and source; repeated rows count once."""
    df = captures.select(
        "run_ts", "source", "kind", "page_num", "url", "status", "landed_at", page_key(captures).alias("_h")
    ).distinct()
    lag_us = F.unix_micros("landed_at") - F.unix_micros("run_ts")
    return (
        df.select(run_date("run_ts").alias("run_date"), "source", lag_us.alias("lag_us"))
        .groupBy("run_date", "source")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag_us") > watermark_s * 1_000_000).alias("late_rows"),
            F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_s"),
        )
    )


def run_manifest(captures: DataFrame) -> DataFrame:
    """Per run and source, whether the captured list pages form a complete run.

    Complete means the page numbers are exactly 1 to the largest. Every
    aggregate here ignores repeats, so no dedupe (and no markup) is shuffled.
    """
    lst = captures.where(F.col("kind") == "list").select("run_ts", "source", "page_num", "landed_at")
    agg = lst.groupBy("run_ts", "source").agg(
        F.count_distinct("page_num").alias("n_pages"),
        F.max("page_num").alias("max_page"),
        F.min("page_num").alias("_min"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    complete = F.coalesce((F.col("_min") == 1) & (F.col("n_pages") == F.col("max_page")), F.lit(False))
    late = F.col("last_landed") > F.col("run_ts") + F.expr("INTERVAL 1 HOUR")
    return agg.select(
        "run_ts", "source", "n_pages", "max_page", complete.alias("complete"),
        "first_landed", "last_landed", late.alias("late"),
    )


def source_health(captures: DataFrame) -> DataFrame:
    """Per run and source: list pages fetched, usable, failed; largest page; last arrival."""
    lst = captures.where(F.col("kind") == "list").select(
        "run_ts", "source", "page_num", "landed_at",
        F.coalesce(ok_status() & F.col("html").isNotNull(), F.lit(False)).alias("_ok"),
    )
    agg = lst.groupBy("run_ts", "source").agg(
        F.count_distinct("page_num").alias("pages"),
        F.count_distinct(F.when(F.col("_ok"), F.col("page_num"))).alias("ok_pages"),
        F.max("page_num").alias("max_page"),
        F.max("landed_at").alias("last_landed"),
    )
    return agg.select(
        "run_ts", "source", "pages", "ok_pages",
        (F.col("pages") - F.col("ok_pages")).alias("failed_pages"),
        "max_page", "last_landed",
    )


def source_outages(captures: DataFrame, sources: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Enabled sources without a usable list page for more than ``days`` before ``as_of``."""
    d = lit_date(as_of)
    ok = captures.where(
        (F.col("kind") == "list") & ok_status() & F.col("html").isNotNull()
    ).select("source", run_date("run_ts").alias("run_date")).where(F.col("run_date") <= d)
    last = ok.groupBy("source").agg(F.max("run_date").alias("last_ok"))
    en = sources.where("enabled").select("source").distinct()
    days_down = F.datediff(d, F.col("last_ok"))
    return en.join(last, "source", "left").select(
        "source",
        "last_ok",
        days_down.cast("int").alias("days_down"),
        (F.col("last_ok").isNull() | (days_down > days)).alias("at_risk"),
    )


def latest_detail_status(captures: DataFrame) -> DataFrame:
    """Per detail URL, the status of the latest arrival (ties take the larger status)."""
    det = captures.where(F.col("kind") == "detail").select("url", "landed_at", "status")
    return det.groupBy("url").agg(F.max(F.struct("landed_at", "status")).alias("_m")).select(
        "url", F.col("_m.status").alias("detail_status")
    )


def preview_listings(cards: DataFrame, captures: DataFrame, sources: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` cards of each source run, with the status of their captured detail page.

    The top-n per run is a ranked window; Spark plans it with a window group
    limit, so each task keeps only n candidates per run before the shuffle.
    """
    from pyspark.sql.window import Window

    # Ties on (page_num, position) fall to address and link, so the pick is deterministic.
    w = Window.partitionBy("run_ts", "source").orderBy("page_num", "position", "address", "link")
    top = (
        cards.select("run_ts", "source", "page_num", "position", "address", "link")
        .withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= n)
    )
    roots = sources.select("source", site_root("url").alias("root"))
    top = top.join(broadcast_if_small(roots), "source", "left").withColumn("link_abs", resolve_link(F.col("link"), F.col("root")))
    return top.join(latest_detail_status(captures), top["link_abs"] == F.col("url"), "left").select(
        "run_ts", "source", "page_num", "position", "address", "link_abs", "detail_status"
    )
