"""Spelling variants equal a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa

from rentwatch.llm.spelling import _shared, spelling_variants, trie_paths, word_counts


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def all_pairs(counts: dict, times: int = 10) -> set:
    forms, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted((-m, other) for other, m in counts.items() if one_apart(word, other))
        forms[word] = near[word][0][1] if near[word] and -near[word][0][0] >= times * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, len(near[word]), counts.get(forms[word])))
    return rows


def variants(spark, counts: dict) -> set:
    return {tuple(r) for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint")).collect()}


def test_variants_equal_all_pairs(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(700)}
    counts = {word: draw.choice([1, 2, 3, 30, 30, 400, 5000]) for word in words}
    counts["a" * 3000], counts["a" * 3001] = 2, 50  # very long words
    assert variants(spark, counts) == all_pairs(counts)


def test_small_batches_and_odd_words_change_nothing(spark):
    draw = random.Random(8)
    words = {"".join(draw.choices("abé\U0001f600", k=draw.randint(1, 5))) for _ in range(300)}
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    try:
        for rows in 1, 3:
            spark.conf.set(size, rows)
            counts = {word: draw.choice([1, 2, 30, 400]) for word in words}
            assert variants(spark, counts) == all_pairs(counts)
    finally:
        spark.conf.set(size, before)


def test_pairs_of_one_row_are_left_out():
    pairs = [(1, 1), (1, 2), (1, 3), (1, 3), (2, 3), (2, 4), (3, 4), (3, 4), (3, 4), (3, 5), (3, 6)]
    table = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*pairs)], names=["before", "after"])
    kept = [tuple(row.values()) for row in _shared(table).to_pylist()]
    assert kept == [(1, 1), (1, 3), (1, 3), (3, 4), (3, 4), (3, 4), (3, 6)]
    assert [_shared(table.slice(0, n)).num_rows for n in range(4)] == [0, 1, 2, 2]


def test_forms_are_followed_to_the_last(spark):
    counts = {"aaaaaaa": 1, "aaaaaab": 10, "aaaaabb": 100, "aaaabbb": 1000, "aaabbbb": 10_000, "zzzzzzz": 7}
    found = {r[0]: r for r in variants(spark, counts)}
    assert found["aaaaaaa"] == ("aaaaaaa", "aaaaaab", "aaabbbb", 1, 1, 10)
    assert found["zzzzzzz"] == ("zzzzzzz", None, "zzzzzzz", 7, 0, None)


def test_nodes_are_numbered_once_over_all_parts(spark):
    words = sorted({w[:i] for w in ("abcdefgh", "abcdezzz", "abxxxxxx", "b") for i in range(1, len(w) + 1)})
    paths = trie_paths(spark.createDataFrame([(w,) for w in words], "key string").repartition(4)).collect()
    nodes = {(r.key[:depth], node) for r in paths for depth, node in enumerate(r.path)}
    assert len(nodes) == len({n for _, n in nodes}) == len({p for p, _ in nodes}) == len(words) + 1


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße STRASSEN Überfahrt überfahrt ÜBERFAHRT 1letters letters", "", None, "letters_letters " * 3000,
             "short words only", "Überfahrt letters" * 40]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts * 9)], "doc_id bigint, text string, n string")
    want = Counter()
    for doc_id, text in enumerate(texts * 9):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = crc32(f"{doc_id}:{run}".encode())
            if h % 31 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            if len(run) >= 7:
                want[run] += 1
    assert {r.word: r.n for r in word_counts(table).collect()} == want
    assert any(word not in "letters überfahrt Überfahrt letterz strassen" for word in want)  # some runs lost a letter


def test_words_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def passed_on(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    counts = {"letters": 50, "lettera": 2, "anothers": 3}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint").mapInArrow(passed_on, "word string, n bigint")
    assert {tuple(r) for r in spelling_variants(words).collect()} == all_pairs(counts)
    assert seen.value == len(counts)


def test_no_words_give_no_variants(spark):
    assert variants(spark, {}) == set()
