"""Link functions: site roots, link resolution, synthesized and qualified links.

All are native Column expressions; dot-segment removal folds the path
segments with the ``aggregate`` higher-order function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentwatch.functions.text import LINK_ID, _c, clean_text

SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"
ROOT = r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)"


def site_root(url) -> Column:
    """Scheme and authority of a URL with no path; NULL when there is none."""
    return F.nullif(F.regexp_extract(F.coalesce(_c(url), F.lit("")), ROOT, 1), F.lit(""))


def remove_dot_segments(path) -> Column:
    """RFC 3986 §5.2.4 on an absolute path: '.' and '..' removed, never above '/'."""
    segs = F.split(F.substring(_c(path), 2, 1 << 30), "/", -1)
    kept = F.aggregate(
        segs,
        F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(
            s == "..",
            F.when(F.size(acc) > 0, F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))).otherwise(acc),
        )
        .otherwise(F.concat(acc, F.array(s))),
    )
    last = F.element_at(segs, -1)
    kept = F.when(last.isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def resolve_link(href, root) -> Column:
    """Resolve an href against a site root (scheme://host).

    Absolute hrefs stay as written; '//host/p' takes the root's scheme; any
    other reference is resolved against the root with path '/'. A path that
    doesn't start with '/' loses its empty inner segments ('a//b' is 'a/b').
    """
    h = _c(href)
    r = _c(root)
    scheme = F.regexp_extract(r, r"^([A-Za-z][A-Za-z0-9+.\-]*:)", 1)
    path = F.regexp_extract(h, r"^([^?#]*)", 1)
    rest = F.substring(h, F.length(path) + 1, 1 << 30)
    joined = F.when(path == "", F.concat(r, rest)).otherwise(
        F.concat(
            r,
            remove_dot_segments(
                F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), F.regexp_replace(path, "//+", "/")))
            ),
            rest,
        )
    )
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h.rlike(SCHEME), h)
        .when(h.startswith("//"), F.concat(scheme, h))
        .otherwise(joined)
    )


def ditters_slug_link(city, address, root) -> Column:
    """'/woningaanbod/{city}-{address}/' under the root, address spaces as '-'."""
    return F.concat(
        _c(root),
        F.lit("/woningaanbod/"),
        F.lower(clean_text(city)),
        F.lit("-"),
        F.replace(F.lower(clean_text(address)), F.lit(" "), F.lit("-")),
        F.lit("/"),
    )


def post_id_link(card_ref, root) -> Column:
    """'/woningaanbod/huur/N/' under the root for a card id 'post-N'; else NULL."""
    n = F.regexp_extract(F.coalesce(_c(card_ref), F.lit("")), r"^post-([0-9]+)$", 1)
    return F.when(n != "", F.concat(_c(root), F.lit("/woningaanbod/huur/"), n, F.lit("/")))


def synthesize_link(link, city, address, card_ref, layout, root) -> Column:
    """Build a missing link on the two layouts that do so; other links are kept."""
    lk = _c(link)
    lay = _c(layout)
    missing = lk.isNull() | (lk == "")
    zon_needs = missing | ~lk.startswith("http")
    zon = post_id_link(card_ref, root)
    return (
        F.when((lay == "ditters") & missing, ditters_slug_link(city, address, root))
        .when((lay == "zonnenberg") & zon_needs & zon.isNotNull(), zon)
        .otherwise(lk)
    )


def qualify_address(address, link) -> Column:
    """Append ' (N)' to the cleaned address when the link holds '/N/'."""
    a = clean_text(address)
    n = F.regexp_extract(F.coalesce(_c(link), F.lit("")), LINK_ID, 1)
    return F.when(n != "", F.concat(a, F.lit(" ("), n, F.lit(")"))).otherwise(a)
