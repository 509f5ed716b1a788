"""Temporal URL lists against a plain loop over captures and changes."""

from __future__ import annotations

import datetime as dt
import random

from rentwatch.llm.url_lists import listed_captures

# Made-up hosts and paths.
HOSTS = ["a.example", "b.a.example", "c.b.a.example", "other.example", "xa.example", "A.Example"]
PATHS = ["", "/", "/Foo", "/foo", "/Foo/", "/foo?q=1", "/foo#x"]
START = dt.datetime(2024, 1, 1)


def day(n: int) -> dt.datetime:
    return START + dt.timedelta(days=n)


def names(url: str) -> set[str]:
    """Entries that can name a URL, worked out step by step."""
    host, _, path = url.removeprefix("https://").partition("/")
    labels = host.lower().split(".")
    path = ("/" + path).split("?")[0].split("#")[0].rstrip("/")
    return {"domain:" + ".".join(labels[i:]) for i in range(len(labels))} | {"page:" + host.lower() + path}


def in_force(changes, at) -> set:
    """(list, entry) pairs that stand at a moment; of changes at one moment, a removal counts."""
    standing = {}
    for list_name, entry, action, changed in sorted(changes, key=lambda c: (c[3], c[2])):
        if changed <= at:
            host, slash, path = entry.partition("/")
            standing[list_name, host.lower() + slash + path] = action
    return {key for key, action in standing.items() if action == "add"}


def test_lists_equal_a_plain_loop(spark):
    draw = random.Random(3)
    captures = [(n, "https://" + draw.choice(HOSTS) + draw.choice(PATHS), day(draw.randint(0, 20))) for n in range(300)]
    entries = [f"domain:{h}" for h in HOSTS] + ["page:a.example/Foo", "page:B.a.example/foo", "page:other.example"]
    changes = [(draw.choice(["ads", "bad"]), draw.choice(entries), draw.choice(["add", "remove"]), day(draw.randint(0, 20))) for _ in range(60)]
    odd = [(1000, None, day(3)), (1001, "", day(3)), (1002, "no url", day(3)), (1003, "https://a.example/", None),
           (1004, "https://" + "x." * 400 + "a.example/", day(20))]
    got = {r.page_id: r for r in listed_captures(
        spark.createDataFrame(captures + odd, "page_id bigint, url string, fetched_at timestamp"),
        spark.createDataFrame(changes + [(None, "domain:a.example", "add", day(1))],
                              "list_name string, entry string, action string, changed_at timestamp")).collect()}
    for page_id, url, at in captures + odd[-1:]:
        hits = [(name, entry) for name, entry in in_force(changes, at) if entry in names(url)]
        assert (got[page_id].lists, got[page_id].entries) == (sorted({name for name, _ in hits}), len(hits)), url
    assert all(got[n].allowed and got[n].lists == [] for n in range(1000, 1004))


def test_an_upper_case_path_is_blocked_and_empty_tables_work(spark):
    captures = spark.createDataFrame([(1, "https://x.org/Foo", day(2)), (2, "https://x.org/foo", day(2))],
                                     "page_id bigint, url string, fetched_at timestamp")
    changes = spark.createDataFrame([("bad", "page:X.org/Foo", "add", day(1))],
                                    "list_name string, entry string, action string, changed_at timestamp")
    assert {r.page_id: r.allowed for r in listed_captures(captures, changes).collect()} == {1: False, 2: True}
    assert listed_captures(captures, changes.limit(0)).where("allowed").count() == 2
    assert listed_captures(captures.limit(0), changes).count() == 0
