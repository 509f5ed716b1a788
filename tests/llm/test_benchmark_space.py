"""The space in which benchmark passages are looked for, against a plain calculation over every document."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from rentwatch.llm import benchmark_leaks

VOCABULARY = [f"w{n}" for n in range(150)]


def made_up_texts(count: int) -> tuple[list[str], list[str]]:
    """Texts of made-up words, of which early ones and late ones prefer different words, and benchmark items."""
    draw = random.Random(11)
    texts = [" ".join(draw.choices(VOCABULARY[n * 100 // count :][:50] + ["other"], k=draw.randint(0, 90))) for n in range(count)]
    return texts, [" ".join(draw.sample(VOCABULARY, 20)) for _ in range(40)]


def plain_space(texts: list[str], items: list[str], rank: int) -> np.ndarray:
    """Words x rank: two rounds of subspace iteration on one dense table of all passages, benchmark and documents weighing the same."""
    words = sorted({w for item in items for w in item.split()})

    def table(parts):
        return np.array([[w in part for w in words] for part in map(set, parts)], dtype=float)

    weights = np.log1p((1 + len(texts)) / (1 + table(t.split() for t in texts).sum(axis=0)))
    passages = table(t.split()[at : at + 32] for t in texts for at in range(0, len(t.split()), 32))
    passages, own = (rows[rows.any(axis=1)] * weights for rows in (passages, table(i.split() for i in items)))
    passages, own = (rows / np.linalg.norm(rows, axis=1, keepdims=True) for rows in (passages, own))
    block = np.random.default_rng(0).standard_normal((len(words), rank))
    for _ in range(2):
        basis = np.linalg.qr(block)[0]
        block = passages.T @ (passages @ basis) + own.T @ (own @ basis) * len(passages) / len(own)
    return weights[:, None] * np.linalg.qr(block)[0]


def test_space_is_fitted_on_every_document(spark):
    texts, items = made_up_texts(5000)
    documents = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    index = benchmark_leaks.build_index(documents, benchmark, rank=12)
    np.testing.assert_allclose(index.projection, plain_space(texts, items, 12), atol=1e-4)


def test_pipeline_stage_fits_its_space_on_every_document(spark, tmp_path, monkeypatch):
    texts, items = made_up_texts(5000)
    documents = spark.createDataFrame([(n, t) for n, t in enumerate(texts)] + [(5000, items[3])], "doc_id bigint, text string")
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    build, built = benchmark_leaks.build_index, []
    monkeypatch.setattr(benchmark_leaks, "build_index", lambda *given: built.append(build(*given)) or built[-1])
    left = {r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, documents, str(tmp_path)).collect()}
    assert 5000 not in left and len(left) > 4900
    np.testing.assert_allclose(built[0].projection, plain_space([*texts, items[3]], items, 96), atol=1e-3)
