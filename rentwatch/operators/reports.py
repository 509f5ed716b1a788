"""Digest and run reports: per-broker groups, totals, run summary, outbox messages.

Everything is built with native expressions: arrays are sorted with
``array_sort`` over structs that lead with their ordering keys, text is
escaped and assembled with ``transform``/``array_join``/``concat``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.functions.layouts import layout_of
from rentwatch.functions.links import resolve_link, site_root
from rentwatch.functions.text import (
    clean_text,
    format_price,
    html_escape,
    lit_date,
    local_run_text,
    normalize_area,
    parse_city,
    run_date,
)
from rentwatch.sources.tables import broadcast_if_small


def digest_fields(new_rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Display fields of new sightings: cleaned text with 'N/A', price text, absolute link or '#'."""
    src = sources.select("source", layout_of("site_type").alias("layout"), site_root("url").alias("root"))
    df = new_rows.join(broadcast_if_small(src), "source", "left")
    lay = F.coalesce("layout", F.lit("other"))
    return df.withColumns(
        {
            "shown_address": F.coalesce(clean_text("address"), F.lit("N/A")),
            "shown_city": F.coalesce(parse_city("city", lay), F.lit("N/A")),
            "shown_area": F.coalesce(normalize_area("area_text", lay), F.lit("N/A")),
            "shown_price": format_price("price"),
            "shown_link": F.coalesce(resolve_link(F.col("link"), F.col("root")), F.lit("#")),
        }
    )


def group_by_broker(classified: DataFrame, brokers: DataFrame, sources: DataFrame, by=()) -> DataFrame:
    """A day's new listings per broker in arrival order, with a count per broker.

    The list is one digest section; its size is that broker's new listings
    of one day. Partial aggregation collects per task before the shuffle.
    ``by`` adds grouping columns in front (such as the event date).
    """
    names = brokers.groupBy("broker_id").agg(F.min("broker_name").alias("broker_name"))
    new = digest_fields(classified.where(F.col("status") == "new"), sources)
    item = F.struct(
        "run_ts", "page_num", "position",
        F.col("shown_address").alias("address"),
        F.col("shown_city").alias("city"),
        F.col("shown_area").alias("area"),
        F.col("shown_price").alias("price"),
        F.col("shown_link").alias("link"),
    )
    grouped = new.groupBy(*by, "broker_id").agg(
        F.count(F.lit(1)).alias("n_new"), F.array_sort(F.collect_list(item)).alias("_items")
    )
    listings = F.transform(
        "_items",
        lambda x: F.struct(
            x["address"].alias("address"), x["city"].alias("city"), x["area"].alias("area"),
            x["price"].alias("price"), x["link"].alias("link"),
        ),
    )
    return grouped.join(broadcast_if_small(names), "broker_id", "left").select(
        *by, "broker_id", "broker_name", "n_new", listings.alias("listings")
    )


def digest_totals(classified: DataFrame, as_of) -> DataFrame:
    """One row: new listings of the day and brokers that have any (zeros when none)."""
    new = classified.where(F.col("status") == "new")
    return new.agg(
        F.count(F.lit(1)).alias("n_new"), F.count_distinct("broker_id").alias("n_brokers")
    ).select(lit_date(as_of).alias("as_of"), "n_new", "n_brokers")


def run_summary(day_cards: DataFrame, scraped: DataFrame, counts: DataFrame, brokers: DataFrame, as_of) -> DataFrame:
    """Per source: scraped (paged, before the cap), new and existing; plus a total row.

    ``day_cards`` are all cards of the day: every source among them has a row,
    also one whose pages are all beyond the cut-off. ``scraped`` are the day's
    paged cards (before the price cap) and
    ``counts`` the day's per-broker new, existing and removed counts. The
    total row has source NULL and the day's removals over all brokers.
    """
    per_source = day_cards.select("source").distinct().join(
        scraped.groupBy("source").agg(F.count(F.lit(1)).alias("scraped")), "source", "left"
    ).select("source", F.coalesce("scraped", F.lit(0)).alias("scraped"))
    ids = brokers.groupBy("broker_name").agg(F.min("broker_id").alias("broker_id"))
    rows = (
        per_source.join(ids, per_source["source"] == ids["broker_name"], "left")
        .join(counts.select("broker_id", "n_new", "n_existing"), "broker_id", "left")
        .select(
            "source",
            "scraped",
            F.coalesce("n_new", F.lit(0)).cast("bigint").alias("n_new"),
            F.coalesce("n_existing", F.lit(0)).cast("bigint").alias("n_existing"),
            F.lit(0).cast("bigint").alias("n_removed"),
        )
    )
    nothing = counts.sparkSession.range(1).select(F.lit(None).cast("string").alias("source"), *_ones())  # a day always has its total
    removed = counts.select(F.lit(None).cast("string").alias("source"), *_ones()[:3], F.coalesce("n_removed", F.lit(0)).alias("n_removed"))
    return with_totals(rows.unionByName(removed).unionByName(nothing)).select(lit_date(as_of).alias("as_of"), "*")


COUNTS = ["scraped", "n_new", "n_existing", "n_removed"]


def _ones(of: str = "") -> list[Column]:
    """The four counts, 1 for ``of`` and 0 for the others."""
    return [F.lit(int(c == of)).cast("bigint").alias(c) for c in COUNTS]


def with_totals(facts: DataFrame, *by: str) -> DataFrame:
    """The four counts summed per source and, with source NULL, over all: one aggregation with two grouping sets.

    Removals belong to no source: facts with source NULL count in the totals only.
    """
    sums = [F.sum(c).alias(c) for c in COUNTS]
    both = facts.groupingSets([[*by, "source"], [*by]], *by, "source").agg(*sums, F.grouping("source").alias("_total"))
    return both.where("_total = 1 or source is not null").select(
        *by, "source", *COUNTS[:3], F.when(F.col("_total") == 1, F.col("n_removed")).alias("n_removed"))


def run_counts(runs: DataFrame, scraped: DataFrame, sightings: DataFrame, new: DataFrame, removed: DataFrame) -> DataFrame:
    """Counts per run and source, and per run in total, from tables with a row (run_ts, source) per thing counted.

    ``sightings`` holds the new ones too; ``removed`` needs no source.
    """
    none = F.lit(None).cast("string").alias("source")
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    facts = [
        runs.select("run_ts", "source", *_ones()),
        scraped.select("run_ts", "source", *_ones("scraped")),
        sightings.select("run_ts", "source", *_ones("n_existing")),
        new.select("run_ts", "source", zero.alias("scraped"), one.alias("n_new"), (-one).alias("n_existing"), zero.alias("n_removed")),
        removed.select("run_ts", none, *_ones("n_removed")),
    ]
    return with_totals(reduce(DataFrame.unionByName, facts), "run_ts")


def daily_summaries(
    cards: DataFrame, scraped: DataFrame, sightings: DataFrame, day_counts: DataFrame, brokers: DataFrame
) -> DataFrame:
    """The run summary of every day of a history, in the columns of ``run_summary``.

    ``cards`` are all cards and ``scraped`` the paged ones; ``sightings`` are
    the prepared ones (one per broker, day and listing key) and
    ``day_counts`` the listings new and removed per event_date and broker. A
    day on which listings only expired has just its total row.
    """
    day = run_date("run_ts").alias("as_of")
    seen = sightings.groupBy(F.col("run_date").alias("as_of"), "broker_id").agg(F.count(F.lit(1)).alias("n_seen"))
    counts = seen.join(day_counts.withColumnRenamed("event_date", "as_of"), ["as_of", "broker_id"], "left")
    ids = brokers.groupBy("broker_name").agg(F.min("broker_id").alias("broker_id"))
    n_new = F.coalesce("n_new", F.lit(0)).cast("bigint")
    rows = (
        cards.select(day, "source").distinct()
        .join(scraped.groupBy(day, "source").agg(F.count(F.lit(1)).alias("scraped")), ["as_of", "source"], "left")
        .join(broadcast_if_small(ids.withColumnRenamed("broker_name", "source")), "source", "left")
        .join(counts.drop("n_removed"), ["as_of", "broker_id"], "left")
        .select(
            "as_of", "source", F.coalesce("scraped", F.lit(0)).cast("bigint").alias("scraped"), n_new.alias("n_new"),
            (F.coalesce("n_seen", F.lit(0)) - n_new).alias("n_existing"), F.lit(0).cast("bigint").alias("n_removed"),
        )
    )
    zero = F.lit(0).cast("bigint")
    removed = day_counts.select(
        F.col("event_date").alias("as_of"), F.lit(None).cast("string").alias("source"),
        zero.alias("scraped"), zero.alias("n_new"), zero.alias("n_existing"), "n_removed",
    )
    return with_totals(rows.unionByName(removed), "as_of")


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), html_escape(c), F.lit("</td>"))


def broker_section(groups: DataFrame) -> DataFrame:
    """One HTML section per broker: heading with the count, then a table of its listings."""

    def row(x):
        return F.concat(
            F.lit("<tr><td><a href=\""), html_escape(x["link"]), F.lit("\">"), html_escape(x["address"]),
            F.lit("</a></td>"), _cell(x["city"]), _cell(x["area"]), _cell(x["price"]), F.lit("</tr>"),
        )

    name = F.coalesce("broker_name", F.lit("Onbekende makelaar"))
    section = F.concat(
        F.lit("<h3>"), html_escape(name), F.lit(" ("), F.col("n_new").cast("string"), F.lit(")</h3>"),
        F.lit("<table><tr><th>Adres</th><th>Plaats</th><th>Oppervlakte</th><th>Prijs</th></tr>"),
        F.array_join(F.transform("listings", row), ""),
        F.lit("</table>"),
    )
    keep = [c for c in groups.columns if c not in ("broker_id", "broker_name", "n_new", "listings")]
    return groups.select(*keep, "broker_id", name.alias("broker_name"), "n_new", section.alias("section"))


def digest_message(groups: DataFrame, as_of, run_ts=None, recipients=None) -> DataFrame:
    """One outbox row with the whole digest; no row when there are no new listings.

    Sections are ordered by broker name. The per-broker sections are the
    unit of work; only their count and text meet in the final aggregate.
    """
    sections = broker_section(groups)
    msg = sections.agg(
        F.sum("n_new").alias("n_new"),
        F.count(F.lit(1)).alias("n_brokers"),
        F.array_sort(F.collect_list(F.struct("broker_name", "broker_id", "section"))).alias("_s"),
    ).where(F.col("n_new") > 0)
    when = local_run_text(F.lit(run_ts)) if run_ts is not None else F.date_format(lit_date(as_of), "dd-MM-yyyy")
    subject = F.concat(F.col("n_new").cast("string"), F.lit(" nieuwe huurwoningen - "), when)
    body = F.concat(
        F.lit("<html><body><p>"), F.col("n_new").cast("string"), F.lit(" nieuwe woningen bij "),
        F.col("n_brokers").cast("string"), F.lit(" makelaars.</p>"),
        F.array_join(F.transform("_s", lambda s: s["section"]), ""),
        F.lit("</body></html>"),
    )
    to = F.lit(", ".join(recipients)) if recipients else F.lit(None).cast("string")
    return msg.select(
        lit_date(as_of).alias("as_of"), to.alias("recipients"), subject.alias("subject"),
        body.alias("body_html"), "n_new", "n_brokers",
    )


def daily_digest_messages(groups: DataFrame) -> DataFrame:
    """One digest message per event date from per-(date, broker) groups, brokers by name."""
    subject = F.concat(F.col("n_new").cast("string"), F.lit(" nieuwe huurwoningen - "), F.date_format("event_date", "dd-MM-yyyy"))
    return _digests(groups, "event_date", subject)


def run_subject(run_ts) -> Column:
    """Subject of a run's digest, with its Amsterdam time."""
    return F.concat(F.lit("Nieuwe Huurwoningen - "), local_run_text(run_ts))


def run_digests(groups: DataFrame) -> DataFrame:
    """One digest message per run from per-(run_ts, broker) groups, brokers by name."""
    return _digests(groups, "run_ts", run_subject("run_ts"))


def _digests(groups: DataFrame, by: str, subject: Column) -> DataFrame:
    """A message is one mail, so all its listings meet in one row."""
    msg = broker_section(groups).groupBy(by).agg(
        F.sum("n_new").alias("n_new"),
        F.count(F.lit(1)).alias("n_brokers"),
        F.array_sort(F.collect_list(F.struct("broker_name", "broker_id", "section"))).alias("_s"),
    )
    body = F.concat(
        F.lit("<html><body><p>"), F.col("n_new").cast("string"), F.lit(" nieuwe woningen bij "),
        F.col("n_brokers").cast("string"), F.lit(" makelaars.</p>"),
        F.array_join(F.transform("_s", lambda x: x["section"]), ""),
        F.lit("</body></html>"),
    )
    return msg.select(by, subject.alias("subject"), body.alias("body_html"), "n_new", "n_brokers")


ERROR = ["run_ts", "source", "url", "stage", "message"]


def error_messages(errors: DataFrame, max_chars: int = 200_000) -> DataFrame:
    """The errors of each run as outbox messages of about ``max_chars`` characters, with a dated subject.

    A run with few errors gets one message. The errors of others are dealt by
    hash over numbered parts, as many as the run's text needs, so that no row
    and no task holds a whole failed source; each part lists its errors in
    order. An error given several times is listed once, with its number.
    """
    said = [F.coalesce(c, F.lit("")) for c in ("stage", "source", "url", "message")]
    times = F.when(F.col("n") > 1, F.concat(F.lit(" | "), F.col("n").cast("string"), F.lit(" keer"))).otherwise("")
    lines = errors.groupBy(*ERROR).agg(F.count(F.lit(1)).alias("n")).withColumn("line", F.concat(F.concat_ws(" | ", *said), times))
    sizes = lines.groupBy(F.col("run_ts").alias("_run")).agg(
        F.ceil(F.sum(F.length("line") + 1) / max_chars).cast("int").alias("parts"))
    dealt = lines.join(broadcast_if_small(sizes), F.col("run_ts").eqNullSafe(F.col("_run"))).withColumn(
        "part", (F.pmod(F.xxhash64(*ERROR), F.col("parts")) + 1).cast("int"))
    grouped = dealt.groupBy("run_ts", "part", "parts").agg(
        F.sum("n").alias("n_errors"), F.array_sort(F.collect_list(F.struct("source", "stage", "url", "line"))).alias("_l"))
    when = F.coalesce(local_run_text("run_ts"), F.lit("zonder run"))
    which = F.when(F.col("parts") > 1, F.concat_ws(" ", F.lit(" - deel"), "part", F.lit("van"), "parts")).otherwise("")
    return grouped.select(
        "run_ts",
        "part",
        F.concat(F.lit("Fouten in de ophaalrun - "), when, which).alias("subject"),
        F.concat(
            F.lit("<html><body><pre>"),
            html_escape(F.array_join(F.transform("_l", lambda x: x["line"]), "\n")),
            F.lit("</pre></body></html>"),
        ).alias("body_html"),
        "n_errors",
    )
