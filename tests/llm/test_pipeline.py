"""Each stage of the corpus pipeline, and the whole of it, on made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as cp

WORDS = "river town old bridge stone water house garden street light winter morning".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_documents() -> dict[int, str | None]:
    """Ordinary texts; toxic ones with a nonsense word; a copy, a benchmark passage and an address; odd texts."""
    draw = random.Random(8)
    texts = {n: " ".join(f"{draw.choice(WORDS)}{draw.randint(0, 99)}" for _ in range(30)) for n in range(400)}
    for n in range(0, 400, 4):
        texts[n] = " ".join(f"{w} gruffle" if i % 7 == 3 else w for i, w in enumerate(texts[n].split()))
    passage = "which of the seven bridges over the river was built first and by whom was it paid for"
    return texts | {500: texts[1], 501: f"{texts[2]} {passage}", 502: "write to me at a.b@c.example today please my friend",
                    503: None, 504: "", 505: " \n ", 506: "word " * 20_000, 999: passage}


@pytest.fixture()
def folder(spark, tmp_path):
    texts = made_up_documents()
    passage = texts.pop(999)
    spark.createDataFrame([(n, t, None, None, len(t or "")) for n, t in texts.items()], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(n, 1, int(n % 4 == 0)) for n in range(400)] + [(7, None, None), (None, 1, 1)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.collect()}

    def left(stage):
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        return {r.doc_id: r for r in out.collect()}

    assert set(left(cp.drop_toxic)) == {n for n in ids if n >= 400 or n % 4}
    assert ids - set(left(cp.drop_near_copies)) == {500, 504, 505}  # texts without words are copies of each other
    assert ids - set(left(cp.drop_benchmark_leaks)) == {501}
    masked = left(cp.mask_private)
    assert set(masked) == ids and masked[503].text is None
    assert masked[502].text == "write to me at [EMAIL] today please my friend" and masked[502].n_chars == len(masked[502].text)
    tokens = cp.encode(spark, docs, folder).collect()
    assert {r.doc_id for r in tokens} == ids and all(r.round_trip for r in tokens)


def test_toxic_words_are_learned_from_every_labelled_text(spark, tmp_path):
    """Made-up texts: most toxic ones share a nonsense word, and each of 20 rarer words marks 30 others."""
    draw = random.Random(5)
    rare = ["".join(draw.choices("bcdfghjklmnpqrstvwxz", k=10)) for _ in range(20)]
    toxic = [word for word in rare for _ in range(30)] + ["gruffle"] * 17_400
    texts = [f"{draw.choice(WORDS)}{chr(97 + n % 26)} {word}" for n, word in enumerate(toxic + ["plain"] * 18_000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(n, int(n < len(toxic))) for n in range(len(texts))], "doc_id bigint, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    left = {r.doc_id for r in cp.drop_toxic(spark, documents, str(tmp_path)).select("doc_id").collect()}
    assert left == set(range(len(toxic), len(texts)))


def test_stages_take_empty_tables(spark, folder):
    nothing = spark.createDataFrame([], SCHEMA)
    assert [stage(spark, nothing, folder).count() for _, stage in cp.STAGES] == [0] * 5


def test_run_applies_all_stages(spark, folder):
    tokens = {r.doc_id: r for r in cp.run(spark, folder).collect()}
    assert set(tokens) == {n for n in range(400) if n % 4} | {502, 503, 506}
    assert tokens[503].n_tokens == 0 and all(r.round_trip for r in tokens.values())
