"""Quality scores tell held-out texts apart and are defined for odd ones."""

from __future__ import annotations

import random
from zlib import crc32

from rentwatch.llm.quality import score_quality

WORDS = "the house stands near a quiet street with two rooms and garden view over old town square".split()


def made_up_texts(n: int):
    """Invented sentences; the poor ones have marks stuck to words or repeat one word."""
    draw = random.Random(7)
    for doc_id in range(n):
        words = draw.choices(WORDS, k=draw.randint(5, 60))
        good = doc_id % 3 > 0
        if not good:
            words = [w + "$$$" for w in words] if doc_id % 2 else [w for w in words[:5] for _ in range(9)]
        yield doc_id, " ".join(words), int(good)


def test_held_out_texts_are_told_apart(spark):
    rows = list(made_up_texts(600))
    odd = [(1000, None), (1001, ""), (1002, "garden " * 50_000), (1003, " \n "), (1004, "x" * 100_000)]
    documents = spark.createDataFrame([(i, t, 0.5, 1) for i, t, _ in rows] + [(*o, 0.5, 1) for o in odd],
                                      "doc_id bigint, text string, score double, label int")
    labels = spark.createDataFrame([(i, q, 0, "x") for i, _, q in rows] * 2 + [(1001, None, 1, "x")],
                                   "doc_id bigint, quality int, toxic int, text string")
    got = {r.doc_id: r for r in score_quality(documents, labels).collect()}
    held_out = [(got[i].predicted, q) for i, _, q in rows if crc32(str(i).encode()) % 3 == 1]
    assert sum(p == q for p, q in held_out) >= 0.97 * len(held_out) > 100
    assert all(got[i].held_out == (crc32(str(i).encode()) % 3 == 1) for i in got)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    assert got[1000].score == got[1001].score == got[1003].score
    assert len(got) == len(rows) + len(odd)
    again = {r.doc_id: r.score for r in score_quality(documents.repartition(5), labels).collect()}
    assert again == {i: r.score for i, r in got.items()}


def test_empty_tables(spark):
    documents, labels = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "doc_id bigint, quality int")
    assert score_quality(documents, labels).collect() == []
    unlabelled = spark.createDataFrame([(1, "some text")], documents.schema)
    assert score_quality(unlabelled, labels).first().score == 0.5
