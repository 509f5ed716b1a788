"""Which URL lists were in force for a page when it was fetched.

Changes of a list (an entry added or removed on some day) become validity
intervals; each capture is joined to the intervals of its own host, its
parent domains and its URL that hold at the time of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_HOST = 253  # longest name that the domain name system allows


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user and port; '' when it has none."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def page_of(url: Column) -> Column:
    """Host and path of a URL, without scheme, user, port, query, fragment and closing slash."""
    path = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.concat(host_of(url), F.regexp_replace(path, "/+$", ""))


def url_keys(url: Column) -> Column:
    """Everything a list entry can name for a URL: 'domain:' per host suffix of up to MAX_HOST characters, and 'page:'."""
    host = F.rtrim(host_of(url), F.lit("."))
    end = F.regexp_extract(F.right(host, F.lit(MAX_HOST + 1)), r"^[^.]*\.(.*)$", 1)
    labels = F.split(F.when(F.length(host) > MAX_HOST, end).otherwise(host), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.concat(F.lit("domain:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    page = F.concat(F.lit("page:"), page_of(url))
    return F.when(F.length(host) > 0, F.array_append(suffixes, page)).otherwise(F.array().cast("array<string>"))


def entry_key(entry: Column) -> Column:
    """A list entry as url_keys() writes it: its host in lower case, its path as it is."""
    host = F.regexp_extract(entry, "^[^/]*", 0)
    return F.concat(F.lower(host), F.substr(entry, F.length(host) + 1))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, key, valid_from, valid_to) from dated changes; valid_to is null while an entry stands.

    ``changes`` has list_name, entry ('domain:example.org' or
    'page:example.org/path'), action ('add' or 'remove') and changed_at. Of
    changes at the same time, the removal counts. Rows with a null are ignored.
    """
    changes = changes.select("list_name", entry_key(F.col("entry")).alias("key"), "action", "changed_at").na.drop()
    changes = changes.groupBy("list_name", "key", "changed_at").agg(F.max("action").alias("action"))
    later = Window.partitionBy("list_name", "key").orderBy("changed_at")
    dated = changes.withColumn("valid_to", F.lead("changed_at").over(later))
    return dated.where("action = 'add'").select("list_name", "key", F.col("changed_at").alias("valid_from"), "valid_to")


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Per capture, the lists that named it when it was fetched.

    ``captures`` has page_id (unique), url and fetched_at; returns page_id,
    lists (sorted names), entries (how many entries matched) and allowed
    (none did). A capture without a usable URL or fetch time is on no list.
    """
    wanted = captures.select("page_id", "fetched_at", F.explode_outer(url_keys(F.coalesce("url", F.lit("")))).alias("wanted"))
    lists = validity_intervals(changes)
    in_force = ((F.col("wanted") == F.col("key")) & (F.col("valid_from") <= F.col("fetched_at"))
                & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    return wanted.join(lists, in_force, "left").groupBy("page_id").agg(
        F.array_sort(F.collect_set("list_name")).alias("lists"), F.count("list_name").alias("entries"),
        (F.count("list_name") == 0).alias("allowed"))
