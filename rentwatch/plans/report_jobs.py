"""Named jobs that report on one day: digest groups, totals, run summary, digest message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwatch.functions.text import lit_date, run_date
from rentwatch.operators import reports as rp
from rentwatch.operators import state as st
from rentwatch.operators.cards import page_cutoff
from rentwatch.plans import sql_parts as q
from rentwatch.plans.common import Tables
from rentwatch.plans.state_jobs import DEFAULT_DAYS, DEFAULT_MAX_PAGES, DEFAULT_MAX_PRICE, _as_of, day_sightings


def _classified(t: Tables, as_of, max_pages=DEFAULT_MAX_PAGES, max_price=DEFAULT_MAX_PRICE) -> DataFrame:
    return st.classify_listings(day_sightings(t, as_of, max_pages, max_price), t.stored_property)


def new_by_broker(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """The day's new listings per broker, in arrival order, ready for the digest."""
    t = Tables(spark, base)
    d = _as_of(t, as_of)
    return rp.group_by_broker(_classified(t, d), t.broker_registry, t.site_sources)


def digest_totals(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Number of new listings of the day and of brokers that have any."""
    t = Tables(spark, base)
    d = _as_of(t, as_of)
    return rp.digest_totals(_classified(t, d), d)


def run_summary(spark: SparkSession, base: str, as_of=None, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per source and in total: cards scraped, new and existing listings; removals in total."""
    t = Tables(spark, base)
    d = _as_of(t, as_of)
    day_cards = t.raw_cards.where(st.day_prefilter(d) & (run_date("run_ts") == lit_date(d)))
    scraped = page_cutoff(day_cards, DEFAULT_MAX_PAGES)
    counts = st.day_counts(t.stored_property, day_sightings(t, d), d, days)
    return rp.run_summary(day_cards, scraped, counts, t.broker_registry, d)


def digest_outbox(spark: SparkSession, base: str, as_of=None, recipients=None) -> DataFrame:
    """The day's digest as one escaped HTML outbox message; none when nothing is new."""
    t = Tables(spark, base)
    d = _as_of(t, as_of)
    groups = rp.group_by_broker(_classified(t, d), t.broker_registry, t.site_sources)
    return rp.digest_message(groups, d, recipients=recipients)


def write_outbox(messages: DataFrame, out_dir: str) -> None:
    """Append outbox messages, partitioned by day, for a mailer to send."""
    messages.write.mode("append").partitionBy("as_of").parquet(f"{out_dir}/outbox")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the input tables (as views); the day is the first
# Amsterdam run date of the cards, as in the jobs.

DIGEST_TOTALS_SQL = f"""
WITH {q.day_ctes()}
SELECT {q.FIRST_RUN_DATE} AS as_of, count(*) FILTER (WHERE status = 'new') AS n_new,
    count(DISTINCT broker_id) FILTER (WHERE status = 'new') AS n_brokers
FROM classified"""

RUN_SUMMARY_SQL = f"""
WITH {q.day_ctes()},
ids AS (SELECT broker_name, min(broker_id) AS broker_id FROM broker_registry GROUP BY broker_name),
per_source AS (
    SELECT d.source, count(p.source) AS scraped,
        coalesce(max(c.n_new), 0) AS n_new, coalesce(max(c.n_existing), 0) AS n_existing
    FROM (SELECT DISTINCT source FROM raw_cards WHERE {q.local_date('run_ts')} = {q.FIRST_RUN_DATE}) d
    LEFT JOIN paged p ON p.source = d.source LEFT JOIN ids ON d.source = ids.broker_name
    LEFT JOIN (SELECT broker_id, count(*) FILTER (WHERE status = 'new') AS n_new,
                      count(*) FILTER (WHERE status = 'existing') AS n_existing
               FROM classified GROUP BY broker_id) c ON c.broker_id = ids.broker_id
    GROUP BY d.source)
SELECT {q.FIRST_RUN_DATE} AS as_of, source, scraped, n_new, n_existing, CAST(NULL AS BIGINT) AS n_removed FROM per_source
UNION ALL
SELECT {q.FIRST_RUN_DATE}, NULL, coalesce(sum(scraped), 0), coalesce(sum(n_new), 0), coalesce(sum(n_existing), 0),
    (SELECT count(*) FROM refreshed WHERE coalesce(last_seen_after < {q.FIRST_RUN_DATE} - 7, false))
FROM per_source"""

NEW_BY_BROKER_SQL = f"""
WITH {q.day_ctes()},
shown AS (
    SELECT c.broker_id, c.run_ts, c.page_num, c.position,
        coalesce({q.clean('c.address')}, 'N/A') AS a,
        coalesce({q.city('c.city', "coalesce(" + q.layout('s.site_type') + ", 'other')")}, 'N/A') AS ci,
        coalesce({q.area('c.area_text', "coalesce(" + q.layout('s.site_type') + ", 'other')")}, 'N/A') AS ar,
        {q.format_price('c.price')} AS p,
        coalesce({q.resolve_link('c.link', q.site_root('s.url'))}, '#') AS l
    FROM classified c LEFT JOIN site_sources s ON c.source = s.source
    WHERE c.status = 'new'),
names AS (SELECT broker_id, min(broker_name) AS broker_name FROM broker_registry GROUP BY broker_id)
SELECT g.broker_id, n.broker_name, g.n_new, g.listings FROM (
    SELECT broker_id, count(*) AS n_new,
        list(struct_pack(address := a, city := ci, area := ar, price := p, link := l)
             ORDER BY run_ts, page_num, position, a, ci, ar, p, l) AS listings
    FROM shown GROUP BY broker_id) g
LEFT JOIN names n USING (broker_id)"""
