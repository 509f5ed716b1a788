"""Extraction: captured HTML pages to card rows and detail records.

One job serves every layout. Pages are dispatched to their source's layout
spec inside ``mapInArrow`` (the only place Python touches page rows); the
specs return raw strings, and every cleaning rule runs afterwards as a
native Spark expression chosen by layout. Filters on captures are applied
before the Python step so Parquet pushdown and pruning still apply, and
only the columns the specs need cross into Python. Pages are parsed in the
partitions they are read in; repeated deliveries are dropped afterwards on
the small card rows, so the markup itself is never shuffled.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rentwatch.functions.layouts import layout_of
from rentwatch.functions.links import ditters_slug_link, post_id_link, qualify_address, resolve_link, site_root
from rentwatch.functions.text import (
    clean_price_text,
    clean_text,
    normalize_area,
    parse_city,
    parse_price,
    repair_text,
)
from rentwatch.operators import pages as pg
from rentwatch.operators.cards import navigation, rented
from rentwatch.sources.tables import broadcast_if_small, spread

PAGE_COLS = ["run_ts", "source", "page_num", "url", "layout", "root"]
# A page's identity: where it was fetched from, plus a hash of its markup.
PAGE = ["page_id", "run_ts", "source", "page_num", "url"]

RAW_CARD_SCHEMA = (
    "run_ts timestamp, source string, page_num int, url string, layout string, root string, "
    "page_id bigint, ordinal int, address string, link string, city string, price string, "
    "area string, badge string, card_ref string, slug_city string, keep boolean, error string"
)

RAW_DETAIL_SCHEMA = (
    "run_ts timestamp, source string, url string, layout string, root string, status int, page_id bigint, "
    "ok boolean, address string, city string, price string, area string, title string, "
    "specs array<struct<key:string,value:string>>, locality_meta string, error string"
)


def _sources(sources: DataFrame, custom=None) -> DataFrame:
    """Sources with their layout and site root; ``custom`` type names are their own layout."""
    lay = layout_of("site_type")
    if custom:
        name = F.lower("site_type")
        lay = F.coalesce(lay, F.when(name.isin(*[k.lower() for k in custom]), name))
    return sources.select("source", lay.alias("layout"), site_root("url").alias("root"))


def usable_pages(captures: DataFrame, sources: DataFrame, *carry: str) -> DataFrame:
    """List pages usable for extraction; repeated deliveries are still present.

    Keeps list rows with markup whose status is 200-399 (zonnenberg sources
    need exactly 200); rows of unknown sources are dropped. The filters sit
    on the scan, and the source list is broadcast, so no page is shuffled.
    """
    src = broadcast_if_small(sources.select("source", F.lower(F.trim("site_type")).alias("_lay")))
    ok = (
        (F.col("kind") == "list")
        & F.col("html").isNotNull()
        & F.col("status").between(200, 399)
    )
    return (
        captures.where(ok)
        .join(src, "source")
        .where((F.col("_lay") != "zonnenberg") | (F.col("status") == 200))
        .select("run_ts", "source", "page_num", "url", "html", *carry)
    )


def page_scan(captures: DataFrame, sources: DataFrame) -> DataFrame:
    """List pages of a file table that are usable for extraction, each distinct page once."""
    return pg.without_repeats(usable_pages(pg.placed(captures), sources, "_place"))


def _arrow_schema(ddl: str):
    """Arrow schema of a DDL string, computed on the driver (it needs the session)."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    return to_arrow_schema(_parse_datatype_string(ddl))


# Pages per slice handed to Python objects at a time: rows are whole pages,
# so this bounds the task's memory whatever Arrow batch size the session uses.
PAGES_PER_SLICE = 64


def _slices(batches):
    for batch in batches:
        for off in range(0, batch.num_rows, PAGES_PER_SLICE):
            yield batch.slice(off, PAGES_PER_SLICE)


def _cards_from_batches(batches, schema, specs):
    import pyarrow as pa

    from rentwatch.operators import html_dom, sitespecs

    for batch in _slices(batches):
        rows = []
        for r in batch.to_pylist():
            base = {k: r[k] for k in PAGE_COLS}
            base["page_id"] = r["page_id"]
            spec = specs.get(r["layout"])
            if spec is None:
                continue
            page = []
            try:
                for ordinal, fields, error in sitespecs.read_cards(spec, html_dom.parse(r["html"])):
                    if error is None:
                        page.append({**base, **fields, "ordinal": ordinal, "error": None})
                    else:  # a bad card is skipped and reported; the rest of the page stays
                        page.append({**base, "ordinal": ordinal, "keep": False, "error": "card: " + error})
            except Exception as e:  # a bad page yields no cards, which ends its source's paging
                page = [{**base, "ordinal": -1, "keep": False, "error": f"page: {type(e).__name__}: {e}"}]
            rows.extend(page)
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _list_specs(custom=None) -> dict:
    from rentwatch.operators import sitespecs

    specs = dict(sitespecs.LIST_SPECS)
    for name, (list_spec, _detail) in (custom or {}).items():
        if list_spec is not None:
            specs[name.lower()] = list_spec
    return specs


def raw_cards_from_pages(pages: DataFrame, sources: DataFrame, layouts=None, custom=None) -> DataFrame:
    """Raw card fields of every page, by its source's layout spec (one Python pass).

    ``layouts`` restricts the pages before the Python step; ``custom`` maps
    extra type names to user (list_spec, detail_spec) pairs. The specs are
    shipped inside the task function, so user specs reach the executors.
    """
    df = pages.join(broadcast_if_small(_sources(sources, custom)), "source").where(F.col("layout").isNotNull())
    if layouts is not None:
        df = df.where(F.col("layout").isin(*layouts))
    df = df.withColumn("page_id", F.xxhash64("run_ts", "source", "page_num", "url", "html"))
    df = spread(df, "page_id")
    fn = functools.partial(_cards_from_batches, schema=_arrow_schema(RAW_CARD_SCHEMA), specs=_list_specs(custom))
    return df.select(*PAGE_COLS, "page_id", "html").mapInArrow(fn, RAW_CARD_SCHEMA)


def _absent_or(col: str, expr: Column) -> Column:
    return F.when(F.col(col).isNull(), F.lit(None)).otherwise(expr)


def finish_cards(raw: DataFrame) -> DataFrame:
    """Clean, filter and number raw card fields by layout (native expressions only)."""
    lay = F.col("layout")
    link_abs = resolve_link(F.col("link"), F.col("root"))
    vbt_price = repair_text("price")
    vbt_price = F.regexp_replace(vbt_price, r"^([0-9])", "€ $1")
    price = (
        F.when(lay == "pararius", parse_price(clean_price_text("price")))
        .when(lay == "vbt", _absent_or("price", parse_price(vbt_price)))
        .when(lay.isin("ditters", "interhouse"), _absent_or("price", parse_price(clean_text("price"))))
        .otherwise(parse_price(clean_text("price")))
    )
    zon_link = F.when(
        (F.col("link").isNull() | ~F.col("link").startswith("http")) & post_id_link("card_ref", "root").isNotNull(),
        post_id_link("card_ref", "root"),
    ).otherwise(F.col("link"))
    link = (
        F.when(lay == "zonnenberg", resolve_link(zon_link, F.col("root")))
        .when(lay == "vastgoednederland", F.col("link"))
        .when(
            (lay == "ditters") & F.col("link").isNull(),
            ditters_slug_link("slug_city", "address", "root"),
        )
        .otherwise(link_abs)
    )
    nederwoon_area = F.regexp_extract(F.coalesce("area", F.lit("")), r"([0-9]+)\s*m²", 1)
    area = (
        F.when(lay == "vastgoednederland", F.nullif(F.regexp_replace(clean_text("area"), "^icon-meter *", ""), F.lit("")))
        .when(lay == "vbt", normalize_area("area", F.lit("vbt")))
        .when(lay == "nederwoon", F.when(nederwoon_area != "", F.concat(nederwoon_area, F.lit(" m²"))))
        .when(lay == "interhouse", F.col("area"))
        .otherwise(clean_text("area"))
    )
    address = (
        F.when(lay == "vbt", _absent_or("address", repair_text("address")))
        .when(lay == "nederwoon", qualify_address("address", link_abs))
        .otherwise(clean_text("address"))
    )
    city = (
        F.when(lay == "vbt", _absent_or("city", repair_text("city")))
        .when(lay.isin("pararius", "nederwoon", "zonnenberg"), parse_city("city", lay))
        .otherwise(clean_text("city"))
    )
    # Repeated deliveries of a page share its identity and markup hash: drop
    # their cards here, on small rows, instead of shuffling the markup.
    raw = raw.where(F.col("error").isNull() & F.coalesce("keep", F.lit(True))).repartition("page_id").dropDuplicates(PAGE + ["ordinal"])
    df = raw.select(
        "run_ts", "source", "page_num", "url", "layout", "page_id", "ordinal", "badge",
        address.alias("address"), link.alias("link"), city.alias("city"),
        price.cast("bigint").alias("price"), area.alias("area"),
        (F.col("address").isNotNull() & clean_text("address").isNull()).alias("_blank"),
    )
    a, l, c = (F.col(x).isNotNull() for x in ("address", "link", "city"))
    keep = (
        F.when(lay.isin("ditters", "nederwoon"), a & l)
        .when(lay == "interhouse", a & c)
        .when(lay == "vbt", ~rented("badge"))
        .when(lay == "zonnenberg", ~navigation("link", "address", empty_link=False) & ~F.col("_blank"))
        .otherwise(F.lit(True))
    )
    df = df.where(keep)
    # zonnenberg pages show a home once: first card per exact address.
    first = Window.partitionBy(*PAGE, "address").orderBy("ordinal")
    df = df.withColumn("_n", F.when(lay == "zonnenberg", F.row_number().over(first)).otherwise(F.lit(1)))
    df = df.where(F.col("_n") == 1)
    pos = Window.partitionBy(*PAGE).orderBy("ordinal")
    return df.select(
        "run_ts", "source", "layout", "page_num",
        F.row_number().over(pos).cast("bigint").alias("position"),
        "address", "link", "city", "price", "area",
    )


def extract_cards(captures: DataFrame, sources: DataFrame, layouts=None, custom=None) -> DataFrame:
    """Card rows of every usable list page (or of ``layouts``), with the layout name."""
    return finish_cards(raw_cards_from_pages(usable_pages(captures, sources), sources, layouts, custom))


def extraction_errors(raw: DataFrame) -> DataFrame:
    """Pages and cards a spec failed on, as error rows (a repeated page once)."""
    return raw.where(F.col("error").isNotNull()).dropDuplicates(PAGE + ["ordinal"]).select(
        "run_ts", "source", "url", F.lit("extract").alias("stage"), F.col("error").alias("message")
    )


def run_errors(captures: DataFrame, sources: DataFrame, raw: DataFrame) -> DataFrame:
    """Errors by run: invalid captures, pages of sources of unknown type, and what a spec failed on in ``raw``."""
    unknown = pg.dispatch_errors(pg.site_dispatch(sources)).select("source", "stage", "message")
    unread = captures.select("run_ts", "source", "url").distinct().join(broadcast_if_small(unknown), "source")
    return pg.capture_errors(captures, sources).unionByName(unread).unionByName(extraction_errors(raw))


# ------------------------------------------------------------------ detail pages


def _details_from_batches(batches, schema, specs):
    import pyarrow as pa

    from rentwatch.operators import html_dom, sitespecs

    for batch in _slices(batches):
        rows = []
        for r in batch.to_pylist():
            base = {k: r[k] for k in ("run_ts", "source", "url", "layout", "root", "status", "page_id", "ok")}
            rec = dict.fromkeys(sitespecs.DETAIL_FIELDS)
            err = None
            spec = specs.get(r["layout"])
            if r["ok"] and spec is not None:
                try:
                    rec.update(spec(html_dom.parse(r["html"])))
                except Exception as e:  # the record stays all-missing, keeping its link
                    err = f"{type(e).__name__}: {e}"
            if rec.get("specs") is not None:
                rec["specs"] = [{"key": k, "value": v} for k, v in rec["specs"]]
            rows.append({**base, **rec, "error": err})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _detail_specs(custom=None) -> dict:
    from rentwatch.operators import sitespecs

    specs = dict(sitespecs.DETAIL_SPECS)
    for name, (_list, detail_spec) in (custom or {}).items():
        if detail_spec is not None:
            specs[name.lower()] = detail_spec
    return specs


def raw_details(captures: DataFrame, sources: DataFrame, layouts=None, custom=None) -> DataFrame:
    """Raw fields of every detail capture of a known layout; failed pages keep only their link."""
    det = captures.where(F.col("kind") == "detail").select("run_ts", "source", "url", "status", "html")
    df = det.join(broadcast_if_small(_sources(sources, custom)), "source").where(F.col("layout").isNotNull())
    if layouts is not None:
        df = df.where(F.col("layout").isin(*layouts))
    df = df.withColumn("page_id", F.xxhash64("run_ts", "source", "url", "status", "html"))
    df = spread(df, "page_id")
    df = df.withColumn("ok", F.col("status").between(200, 399) & F.col("html").isNotNull())
    out = df.select("run_ts", "source", "url", "layout", "root", "status", "page_id", "ok", "html").mapInArrow(
        functools.partial(
            _details_from_batches, schema=_arrow_schema(RAW_DETAIL_SCHEMA), specs=_detail_specs(custom)
        ),
        RAW_DETAIL_SCHEMA,
    )
    # A page delivered twice gives the same record; drop the repeat on the small record rows.
    return out.dropDuplicates(["run_ts", "source", "url", "status", "page_id"])


# The place name follows the postcode and ends at a comma, a bracket or the end.
CITY_IN_ADDRESS = r"[0-9]{4} ?[A-Z]{2}[ ,]+([^,(]*[^,( ])"


def finish_details(raw: DataFrame) -> DataFrame:
    """Five cleaned fields per detail page plus the vbt title and spec map."""
    lay = F.col("layout")
    zon_city = F.coalesce(
        F.nullif(parse_city("city", F.lit("zonnenberg")), F.lit("")),
        clean_text("locality_meta"),
        F.nullif(F.regexp_extract(F.coalesce(clean_text("address"), F.lit("")), CITY_IN_ADDRESS, 1), F.lit("")),
    )
    city = (
        F.when(lay.isin("pararius", "nederwoon"), parse_city("city", lay))
        .when(lay == "zonnenberg", zon_city)
        .otherwise(clean_text("city"))
    )
    area = F.when(lay == "pararius", normalize_area("area", lay)).otherwise(clean_text("area"))
    specs = F.col("specs")
    last_wins = F.filter(
        specs,
        lambda e, i: ~F.exists(F.slice(specs, i + 2, F.size(specs) + 1), lambda x: x["key"] == e["key"]),
    )
    return raw.select(
        "run_ts", "source", "layout", F.col("url").alias("link"), "status",
        clean_text("address").alias("address"),
        city.alias("city"),
        F.when(F.col("price").isNull(), F.lit(None)).otherwise(parse_price(clean_text("price"))).cast("bigint").alias("price"),
        area.alias("area"),
        F.col("title"),
        F.when(specs.isNull(), F.create_map().cast("map<string,string>"))
        .otherwise(F.map_from_entries(last_wins))
        .alias("specs"),
        "error",
    )


def extract_details(captures: DataFrame, sources: DataFrame, layouts=None, custom=None) -> DataFrame:
    """One record per captured detail page; a failed page gives an all-missing record with its link."""
    return finish_details(raw_details(captures, sources, layouts, custom))


# ------------------------------------------------------------------ SQL surface

RAW_FIELDS_DDL = (
    "ordinal int, address string, link string, city string, price string, area string, badge string, "
    "card_ref string, slug_city string, keep boolean"
)


def register_sql_functions(spark, custom=None, name: str = "site_cards") -> None:
    """Register ``site_cards(layout, html)``, a table function for SQL.

    It returns the raw card fields the layout's spec finds in a page, for
    use as ``SELECT ... FROM pages p, LATERAL site_cards(p.layout, p.html)``;
    ``custom`` adds user specs by type name, as in ``extract_cards``.
    """
    from pyspark.sql.functions import udtf

    from rentwatch.operators import sitespecs

    specs = _list_specs(custom)
    fields = sitespecs.CARD_FIELDS

    @udtf(returnType=RAW_FIELDS_DDL, useArrow=True)
    class SiteCards:
        def eval(self, layout, html):
            from rentwatch.operators import html_dom

            spec = specs.get(layout)
            if spec is None or html is None:
                return
            for ordinal, card, error in sitespecs.read_cards(spec, html_dom.parse(html)):
                if error is None:
                    yield tuple(ordinal if k == "ordinal" else card.get(k) for k in fields)

    spark.udtf.register(name, SiteCards)
