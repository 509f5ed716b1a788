"""Vector codes equal a plain k-means over whole tables, odd rows included."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from rentwatch.llm.vector_codes import nearest_entries, vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, error string"


def plain_codes(rows, parts=8, entries=16, rounds=6):
    """vec_id -> (code, error, label_error), and the digest of the codebooks, by comparing with every entry."""
    kept = sorted((i, v, label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    whole = [[[int(np.floor(4096 * float(np.float32(x)))) for x in part] for part in np.array_split(v, parts)] for _, v, _ in kept]
    books = [[list(vector[p]) for vector in whole[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), number) for number, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for vector in whole:
                members.setdefault(nearest(vector[p], book)[1], []).append(vector[p])
            for number, own in members.items():
                book[number] = [sum(column) // len(own) for column in zip(*own)]
    found = [[nearest(vector[p], books[p]) for p in range(parts)] for vector in whole]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    rows = sorted((i, "".join(f"{n:02x}" for _, n in f), e, by_label[label]) for (i, _, label), f, e in zip(kept, found, errors))
    return rows, sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()


def test_nearest_entry_is_exact_from_any_ball():
    rng = np.random.default_rng(3)
    for spread in (2, 50):  # small numbers give many ties
        parts, entries = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (16, 3))
        distances = np.square(parts[:, None] - entries[None]).sum(axis=2)
        nearest, distance = nearest_entries(parts, entries, rng.integers(0, 16, 500))
        assert (nearest == distances.argmin(axis=1)).all()
        assert (distance == distances.min(axis=1)).all()


@pytest.mark.parametrize("n", [5, 300])
def test_codes_equal_plain_k_means(spark, n):
    rng = np.random.default_rng(n)
    vectors = rng.normal(0, 0.1, (n, 16)).astype(np.float32)
    vectors[n // 2 :: 3] = vectors[1]  # repeated vectors
    rows = [(int(i), v.tolist(), int(i) % 3 or None) for i, v in enumerate(vectors)]
    rows += [(-1, None, 1), (-2, [None] * 16, 1), (-3, [float("nan")] * 16, 2), (-4, [float("inf")] * 16, None)]
    table = spark.createDataFrame([(*r, "an unrelated column") for r in rows], SCHEMA)
    got = vector_codes(table).collect()
    want, digest = plain_codes(rows)
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got) == want
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_rare_labels_get_their_own_totals(spark, monkeypatch):
    from rentwatch.llm import vector_codes as module

    monkeypatch.setattr(module, "HOT_LABELS", 2)
    coded = spark.createDataFrame([(1, 7, "a", 1), (2, 7, "b", 2), (3, None, "c", 4), (4, 8, "d", 8), (5, 7, "e", 16)],
                                  "vec_id bigint, label int, code string, error bigint")
    got = {r.vec_id: r.label_error for r in module.with_label_error(coded).collect()}
    assert got == {1: 19, 2: 19, 3: 4, 4: 8, 5: 19}


def test_empty_table_gives_no_codes(spark):
    assert vector_codes(spark.createDataFrame([], SCHEMA)).collect() == []
