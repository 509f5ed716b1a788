"""Operators that compare or gather rows, against brute force on small made-up tables."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwatch.llm import columns, components, corpus_score, simhash, token_file, url_lists, vector_groups, words


def smallest_reachable(near: np.ndarray) -> list[int]:
    label = np.arange(len(near))
    while True:
        lower = np.where(near | np.eye(len(near), dtype=bool), label, len(near)).min(axis=1)
        if (lower == label).all():
            return label.tolist()
        label = lower


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(5, 4), (7, 7), (200, 300)]
    rows = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    want = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 120)} | {300: 200}
    assert {r["node"]: r["component"] for r in rows if r["node"] != r["component"]} == want


@pytest.mark.parametrize("spread", [64, 12])
def test_trie_join_equals_all_pairs(spread):
    draw = np.random.default_rng(spread)
    masks = (draw.random((600, 64)) < (0.5 if spread == 64 else 0.05)).astype(np.uint8)
    prints = np.unique(np.packbits(masks, axis=1).view(">u8").astype(np.uint64))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    whole = np.zeros(len(prints), dtype=int)
    links = []
    for quarter in range(4):
        keys = prints << np.uint64(16 * quarter) | (prints >> np.uint64(64 - 16 * quarter) if quarter else np.uint64(0))
        root = simhash.link_within(keys, whole > 0, 0, 4)
        links.append(root)
    joined = np.zeros_like(near)
    for root in links:
        joined[np.arange(len(root)), root] = joined[root, np.arange(len(root))] = True
    assert smallest_reachable(joined) == smallest_reachable(near)


def test_near_duplicate_documents(spark):
    text = " ".join(f"w{i}" for i in range(400))
    texts = [text, text.upper(), text + " more", None, "", " \t", "one two", "ONE  two", " ".join(f"v{i}" for i in range(90))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(documents).collect()}
    assert [rows[i]["component_id"] for i in range(9)] == [0, 0, 0, 3, 3, 3, 6, 6, 8]
    assert rows[3]["fingerprint"] == "0" * 16
    assert simhash.one_of_each(documents).count() == 4
    assert simhash.near_duplicates(documents.limit(0)).count() == 0


@pytest.mark.parametrize("cell_size,block_size", [(4096, 2048), (20, 16)])
def test_near_vectors_equal_all_pairs(spark, cell_size, block_size):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((12, 8))
    vectors = [(centres[i % 12] + draw.standard_normal(8) * 0.25).tolist() for i in range(150)]
    vectors += [vectors[0], vectors[0], [0.0] * 8, None, [math.nan] + [1.0] * 7, [None] + [1.0] * 7, [1.0]]
    labels = [None if i == 5 else i % 2 for i in range(len(vectors))]
    table = spark.createDataFrame([(i, v, k) for i, (v, k) in enumerate(zip(vectors, labels))],
                                  "vec_id bigint, embedding array<double>, label int")
    rows = sorted(vector_groups.near_vectors(table, 0.93, cell_size, block_size).collect())
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors[:152]])
    same = np.array([[a == b and a is not None for b in labels[:152]] for a in labels[:152]])
    near = (unit @ unit.T >= 0.93) & same & ~np.eye(152, dtype=bool)
    assert [r["n_links"] for r in rows] == near.sum(axis=1).tolist() + [0] * 5
    assert [r["component_id"] for r in rows] == smallest_reachable(near) + list(range(152, 157))


def test_token_file_round_trip(spark, tmp_path):
    tokenizer = words.tokenizer_file("byte_bpe_50k.json")
    texts = {9: "last one", 1: None, 4: "don't stop\n" * 50, 2: ""}
    documents = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    token_file.write_token_file(documents, str(tmp_path / "ids"), tokenizer, parts=3)
    rows = sorted(token_file.token_checksums(token_file.read_token_file(spark, str(tmp_path / "ids"))).collect())
    encode, start = words.vocabulary_encoder(tokenizer).encode, 0
    for row, doc_id in zip(rows, sorted(texts)):
        ids = np.array([*encode(texts[doc_id] or ""), 0], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    ids = np.arange(200_000, dtype="<u4") * 7919
    assert (token_file.from_planes(token_file.to_planes(ids)) == ids).all()


def test_lists_in_force_when_a_page_was_fetched(spark):
    changes = spark.createDataFrame([
        ("ads", "domain:bad.example", "add", "2024-01-10"), ("ads", "domain:bad.example", "remove", "2024-02-10"),
        ("ads", "domain:bad.example", "add", "2024-03-10"), ("spam", "page:ok.example/x", "add", "2024-01-01"),
        ("spam", None, "add", "2024-01-01")], "list_name string, entry string, action string, day string")
    changes = changes.withColumn("changed_at", F.to_timestamp("day"))
    captures = spark.createDataFrame([
        (1, "http://www.BAD.example/a", "2024-01-09"), (2, "http://www.bad.example:80/a", "2024-01-10"),
        (3, "https://bad.example", "2024-02-10"), (4, "https://u@bad.example?q", "2024-05-01"), (5, None, "2024-05-01"),
        (6, "https://ok.example/x/?a=1", "2024-05-01"), (7, "https://notbad.example/", "2024-05-01")],
        "page_id bigint, url string, day string").withColumn("fetched_at", F.to_timestamp("day"))
    rows = sorted(url_lists.listed_captures(captures, changes).collect())
    assert [r["lists"] for r in rows] == [[], ["ads"], [], ["ads"], [], ["spam"], []]


def test_texts_like_the_target_score_lower(spark):
    ranks = words.tokenizer_file("byte_bpe_50k.tiktoken")
    texts = [(i, "the cat sat on the mat" if i % 2 else "xq zz 99 %% !!") for i in range(40)] + [(40, None)]
    documents = spark.createDataFrame(texts, "doc_id bigint, text string")
    target = documents.where("doc_id % 4 = 1").select("doc_id")
    rows = {r["doc_id"]: r for r in corpus_score.score_against_target(documents, target, ranks).collect()}
    assert rows[3]["difference"] < rows[2]["difference"] and rows[40]["difference"] is None
    assert corpus_score.score_against_target(documents, target.limit(0), ranks).count() == 41


@pytest.mark.parametrize("most_sent", [1 << 20, 300])
def test_losses_equal_those_of_exact_pair_counts(spark, monkeypatch, most_sent):
    monkeypatch.setattr(corpus_score, "SENT_PAIRS", most_sent, raising=False)
    ranks, draw = words.tokenizer_file("byte_bpe_50k.tiktoken"), np.random.default_rng(5)
    texts = ["of the " * 40 + " ".join(map(str, draw.integers(0, 1000, 300))) for _ in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = corpus_score.score_against_target(documents, documents.where("doc_id < 20").select("doc_id"), ranks).collect()
    start, size = corpus_score.VOCABULARY - 1, corpus_score.VOCABULARY
    ids = [[start, *words.rank_encoding(ranks).encode_ordinary(t)] for t in texts]
    models = []
    for some in (ids[:20], ids):
        models.append((Counter(p for t in some for p in zip(t, t[1:])), Counter(i for t in some for i in t)))
    total = models[0][1].total()
    assert len(rows) == len(texts) and len(models[1][0]) > 8000
    for row in rows:
        text, want = ids[row["doc_id"]], []
        for pairs, tokens in models:
            k = total / tokens.total()
            want.append(-np.mean([math.log((k * pairs[a, b] + 20 * (k * tokens[b] + 1) / (total + size)) / (k * tokens[a] + 20))
                                  for a, b in zip(text, text[1:])]))
        assert row["n_tokens"] == len(text) - 1
        assert [row["target_loss"], row["background_loss"]] == pytest.approx(want, rel=1e-5)


@pytest.mark.parametrize("most_sent", [0, 100])
def test_ids_reach_their_texts_however_many(spark, monkeypatch, most_sent):
    monkeypatch.setattr(columns, "MAX_SENT_IDS", most_sent)
    documents = spark.createDataFrame([(1, "a"), (2, None), (3, ""), (3, "")], "doc_id bigint, text string")
    ids = spark.createDataFrame([(3,), (9,)], "doc_id bigint")
    assert sorted(r[0] for r in columns.join_by_id(documents, ids, "left_anti").collect()) == [1, 2]
    assert columns.join_by_id(documents, ids, "inner").count() == 2
