"""Site layouts: type names, locations and paging rules.

The eight layouts the engine knows, the type names that select them, and how
each pages through its results. These are small constant tables; they are
joined as literal DataFrames so Spark can broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.functions.text import _c

# Type name (lower case) -> (layout, location). Bare 'interhouse' means
# Utrecht and bare 'nederwoon' means Amersfoort.
TYPE_NAMES = {
    "vdbunt": ("vdbunt", None),
    "pararius": ("pararius", None),
    "zonnenberg": ("zonnenberg", None),
    "ditters": ("ditters", None),
    "vastgoednederland": ("vastgoednederland", None),
    "vbt": ("vbt", None),
    "interhouse": ("interhouse", "Utrecht"),
    "interhouse-utrecht": ("interhouse", "Utrecht"),
    "interhouse-amersfoort": ("interhouse", "Amersfoort"),
    "nederwoon": ("nederwoon", "Amersfoort"),
    "nederwoon-amersfoort": ("nederwoon", "Amersfoort"),
    "nederwoon-utrecht": ("nederwoon", "Utrecht"),
}

LAYOUTS = ("vdbunt", "pararius", "zonnenberg", "ditters", "interhouse", "vastgoednederland", "vbt", "nederwoon")

# Layouts that show all results on one page.
SINGLE_PAGE = ("vdbunt", "zonnenberg", "nederwoon")

# What is appended to the start URL for page n > 1 ('{n}' is the number).
PAGE_SUFFIX = {
    "pararius": "page-{n}",
    "ditters": "&page={n}",
    "interhouse": "&paging={n}",
    "vastgoednederland": "&p={n}",
    "vbt": "/{n}",
}


def layout_of(site_type) -> Column:
    """Layout for a type name, case-insensitive and not trimmed; NULL if unknown."""
    name = F.lower(_c(site_type))
    expr = F.lit(None).cast("string")
    for k, (lay, _) in TYPE_NAMES.items():
        expr = F.when(name == k, F.lit(lay)).otherwise(expr)
    return expr


def location_of(site_type) -> Column:
    """Search location implied by a type name (Utrecht, Amersfoort) or NULL."""
    name = F.lower(_c(site_type))
    expr = F.lit(None).cast("string")
    for k, (_, loc) in TYPE_NAMES.items():
        if loc is not None:
            expr = F.when(name == k, F.lit(loc)).otherwise(expr)
    return expr


def trimmed_layout(site_type) -> Column:
    """Layout from a type name after trimming spaces, as the page frontier reads it."""
    return layout_of(F.trim(_c(site_type)))


def with_layout(df: DataFrame, sources: DataFrame, how: str = "left") -> DataFrame:
    """Join rows to their source's layout and URL on the exact source name."""
    s = sources.select(
        "source",
        layout_of("site_type").alias("layout"),
        F.col("url").alias("source_url"),
    )
    return df.join(s, "source", how)
