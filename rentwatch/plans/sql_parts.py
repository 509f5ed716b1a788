"""DuckDB SQL fragments for the reference queries that check the Spark jobs.

Each function returns SQL text for one rule applied to an expression, the
same rule the Spark functions implement, so the reference queries read
like the jobs they check. DuckDB's regular expressions (RE2) have no
Unicode white space in ``\\s``, so the white space class is spelled out.
"""

from __future__ import annotations

# White space as the cleaning rules define it (see rentwatch.functions.text).
WS = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"

PRICE_DUTCH = r"[0-9]{1,3}(?:[.,][0-9]{3})*(?:[.,][0-9]{2})?"
PRICE_PLAIN = r"[0-9]+(?:[.,][0-9]+)*"
POSTCODE = "[0-9]{4} ?[A-Z]{2} ?"


def collapse(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"


def clean(x: str) -> str:
    return f"nullif({collapse(x)}, '')"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def key(x: str) -> str:
    return f"coalesce(lower({strip(x)}), '')"


def price(x: str) -> str:
    num = f"regexp_extract(coalesce({x}, ''), '{PRICE_DUTCH}', 0)"
    nodots = f"replace({num}, '.', '')"
    whole = (
        f"CASE WHEN regexp_matches({nodots}, '^[0-9]+,[0-9]{{2}}$') "
        f"THEN regexp_replace({nodots}, ',[0-9]{{2}}$', '') ELSE replace({nodots}, ',', '') END"
    )
    return f"(CASE WHEN {num} = '' THEN 0 ELSE TRY_CAST({whole} AS BIGINT) END)"


def price_corrected(x: str) -> str:
    run = f"regexp_extract(coalesce({x}, ''), '{PRICE_PLAIN}', 0)"
    digits = f"regexp_replace(regexp_replace({run}, '[.,][0-9]{{1,2}}$', ''), '[.,]', '', 'g')"
    return f"(CASE WHEN {run} = '' THEN 0 ELSE TRY_CAST({digits} AS BIGINT) END)"


def local_ts(x: str) -> str:
    return f"timezone('Europe/Amsterdam', {x})"


def local_date(x: str) -> str:
    return f"CAST({local_ts(x)} AS DATE)"


def format_price(p: str) -> str:
    return f"(CASE WHEN {p} > 0 THEN '€ ' || replace(format('{{:,}}', {p}), ',', '.') || ' p/m' ELSE 'Onbekend' END)"


def layout(site_type: str) -> str:
    """Layout of a type name, lower-cased but not trimmed; NULL when unknown."""
    n = f"lower({site_type})"
    return (
        f"(CASE WHEN {n} IN ('vdbunt', 'pararius', 'zonnenberg', 'ditters', 'vastgoednederland', 'vbt') THEN {n} "
        f"WHEN {n} IN ('interhouse', 'interhouse-utrecht', 'interhouse-amersfoort') THEN 'interhouse' "
        f"WHEN {n} IN ('nederwoon', 'nederwoon-utrecht', 'nederwoon-amersfoort') THEN 'nederwoon' END)"
    )


def repair(x: str) -> str:
    t = x
    t = f"replace({t}, chr(160), ' ')"
    t = f"replace({t}, 'mÂ²', '')"
    t = f"replace({t}, '€&nbsp;', '€ ')"
    t = f"replace({t}, chr(226) || chr(130) || chr(172) || chr(194), '€')"
    t = f"replace({t}, 'm&sup2;', 'm²')"
    t = f"replace({t}, 'm2', 'm²')"
    return f"coalesce({collapse(t)}, '')"


def city(c: str, lay: str) -> str:
    t = clean(c)
    par = f"regexp_replace({t}, '{POSTCODE}', '', 'g')"
    par = f"trim(CASE WHEN starts_with({par}, '(') THEN {par} ELSE split_part({par}, '(', 1) END)"
    ned = f"nullif(trim(regexp_replace(regexp_replace({t}, '^{POSTCODE}', ''), '[0-9]', '', 'g')), '')"
    zon = f"regexp_replace({t}, '^{POSTCODE}', '')"
    return (
        f"(CASE WHEN {lay} = 'pararius' THEN {par} WHEN {lay} = 'nederwoon' THEN {ned} "
        f"WHEN {lay} = 'zonnenberg' THEN {zon} ELSE {t} END)"
    )


def area(a: str, lay: str) -> str:
    t = collapse(a)
    vbt = repair(a)
    vbt = f"(CASE WHEN {vbt} <> '' AND NOT contains({vbt}, 'm²') THEN {vbt} || ' m²' ELSE {vbt} END)"
    return (
        f"(CASE WHEN {a} IS NULL THEN NULL "
        f"WHEN {lay} = 'vastgoednederland' THEN regexp_replace({t}, '^icon-meter *', '') "
        f"WHEN {lay} = 'vbt' THEN {vbt} "
        f"WHEN {lay} = 'interhouse' THEN replace(replace({t}, '<sup>', ''), '</sup>', '') "
        f"WHEN {lay} = 'pararius' THEN trim(replace({t}, 'Woonoppervlakte', '')) "
        f"ELSE {t} END)"
    )


FIRST_RUN_DATE = f"(SELECT min({local_date('run_ts')}) FROM raw_cards)"
LAST_CAPTURE_DATE = f"(SELECT max({local_date('run_ts')}) FROM captures)"


def stable_id(*cols: str) -> str:
    """First 15 hex digits of the MD5 of the columns joined by U+0001 (NULL as U+0000)."""
    joined = "concat_ws(chr(1), " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), chr(0))" for c in cols) + ")"
    return f"CAST(('0x' || substr(md5({joined}), 1, 15)) AS BIGINT)"


_CARD_ORDER = "page_num, position, address NULLS FIRST, link NULLS FIRST, city NULLS FIRST, " \
              "price_text NULLS FIRST, area_text NULLS FIRST"
_SIGHTING_ORDER = "run_ts, page_num, position, source NULLS FIRST, address NULLS FIRST, link NULLS FIRST, " \
                  "city NULLS FIRST, price_text NULLS FIRST, area_text NULLS FIRST, price NULLS FIRST"


def day_ctes(as_of: str = FIRST_RUN_DATE, max_pages: int = 5, max_price: int = 1500) -> str:
    """CTEs for one day: paged cards (``paged``), prepared sightings (``sightings``),
    stored keys (``stored``) and classified sightings (``classified``)."""
    return f"""
day AS (
    SELECT c.*, {clean('address')} AS address_clean FROM raw_cards c
    WHERE {local_date('run_ts')} = {as_of} AND page_num BETWEEN 1 AND {max_pages}),
firsts AS (
    SELECT * FROM day
    QUALIFY row_number() OVER (PARTITION BY run_ts, source, address_clean ORDER BY {_CARD_ORDER}) = 1),
productive AS (SELECT DISTINCT run_ts, source, page_num FROM firsts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_ts, source ORDER BY page_num) AS r FROM productive),
cut AS (SELECT run_ts, source, max(page_num) AS last_page FROM ranked WHERE page_num = r GROUP BY run_ts, source),
paged AS (SELECT f.* FROM firsts f JOIN cut USING (run_ts, source) WHERE f.page_num <= cut.last_page),
capped AS (
    SELECT * FROM (SELECT *, {price('price_text')} AS price FROM paged)
    WHERE price IS NULL OR price = 0 OR price <= {max_price}),
tagged AS (
    SELECT c.*, b.broker_id FROM capped c
    JOIN (SELECT broker_name, min(broker_id) AS broker_id FROM broker_registry GROUP BY broker_name) b
    ON c.source = b.broker_name),
sightings AS (
    SELECT * FROM (
        SELECT *, {key('address')} AS address_key, {key('link')} AS link_key, CAST(price AS VARCHAR) AS price_key
        FROM tagged)
    QUALIFY row_number() OVER (PARTITION BY broker_id, address_key, link_key, price_key ORDER BY {_SIGHTING_ORDER}) = 1),
stored AS (
    SELECT *, {key('adres')} AS address_key, {key('hyperlink')} AS link_key, {strip('price')} AS price_key
    FROM stored_property),
classified AS (
    SELECT s.*, CASE WHEN EXISTS (
        SELECT 1 FROM stored k WHERE k.broker_id = s.broker_id AND k.address_key = s.address_key
            AND k.link_key = s.link_key AND k.price_key = s.price_key) THEN 'existing' ELSE 'new' END AS status
    FROM sightings s),
matched AS (
    SELECT DISTINCT k.broker_id, k.adres FROM stored k JOIN classified c
        ON k.broker_id = c.broker_id AND k.address_key = c.address_key AND k.link_key = c.link_key
        AND k.price_key = c.price_key
    WHERE c.status = 'existing' AND k.adres IS NOT NULL),
refreshed AS (
    SELECT k.*, (m.adres IS NOT NULL) AS refreshed,
        CASE WHEN m.adres IS NOT NULL THEN {as_of} ELSE k.last_seen END AS last_seen_after
    FROM stored k LEFT JOIN matched m ON k.broker_id = m.broker_id AND k.adres = m.adres)"""


SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def site_root(url: str) -> str:
    return f"nullif(regexp_extract(coalesce({url}, ''), '^([A-Za-z][A-Za-z0-9+.\\-]*://[^/?#]*)', 1), '')"


def resolve_link(h: str, root: str) -> str:
    """An href resolved against a site root (scheme://host), dot segments folded."""
    path = f"regexp_extract({h}, '^([^?#]*)', 1)"
    rest = f"substr({h}, length({path}) + 1)"
    absolute = f"(CASE WHEN starts_with({path}, '/') THEN {path} ELSE '/' || regexp_replace({path}, '//+', '/', 'g') END)"
    segs = f"string_split(substr({absolute}, 2), '/')"
    folded = (
        f"list_reduce({segs}, lambda acc, s: CASE WHEN s = '.' THEN acc "
        f"WHEN s = '..' THEN regexp_replace(acc, '/[^/]*$', '') ELSE acc || '/' || s END, '')"
    )
    fixed = f"(CASE WHEN {segs}[-1] IN ('.', '..') THEN {folded} || '/' ELSE {folded} END)"
    fixed = f"(CASE WHEN {fixed} = '' THEN '/' ELSE {fixed} END)"
    joined = f"(CASE WHEN {path} = '' THEN {root} || {rest} ELSE {root} || {fixed} || {rest} END)"
    scheme = f"regexp_extract({root}, '^([A-Za-z][A-Za-z0-9+.\\-]*:)', 1)"
    return (
        f"(CASE WHEN {h} IS NULL THEN NULL WHEN regexp_matches({h}, '{SCHEME}') THEN {h} "
        f"WHEN starts_with({h}, '//') THEN {scheme} || {h} ELSE {joined} END)"
    )
