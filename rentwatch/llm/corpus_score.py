"""How much a text resembles a target corpus: cross-entropy difference of two language models.

A target and a background bigram model are built alike over the same
vocabulary, that of a public tokenizer. A document's score is the difference
of its mean losses per token under the two; the lower, the closer to the
target.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import join_by_id, per_text
from rentwatch.llm.words import rank_encoder

VOCABULARY = 1 << 16  # ids below this; the last one stands for the start of a text
SENT_PAIRS = 1 << 20  # pairs whose losses go to every task, about 25 MB
SMOOTHING = 20.0


def token_pairs(ids: np.ndarray) -> np.ndarray:
    """Each token with the one before it, as one number: previous id times VOCABULARY plus id."""
    return np.concatenate([[VOCABULARY - 1], ids[:-1]]) * VOCABULARY + ids


def token_ids(documents: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids) of every whole text, 2 bytes an id; none for a null text."""

    def setup():
        encoder = rank_encoder(ranks)
        return lambda texts: pa.array([np.frombuffer(encoder.ids(t), dtype="<u4").astype("<u2").tobytes() for t in texts], pa.binary())

    return documents.select("doc_id", per_text(setup, "binary")(F.col("text")).alias("ids"))


def unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, dtype="<u2").astype(np.int64)


NAMES = ["doc_id", "pair", "n", "target_loss", "background_loss"]


def pair_counts(texts: DataFrame) -> DataFrame:
    """(pair, target, background): how often each token pair stands in the wanted texts and in all (ids, wanted).

    Each batch of texts adds up its own pairs first.
    """

    def count(batches):
        for batch in batches:
            rows = zip(batch.column("ids").to_pylist(), batch.column("wanted").to_pylist())
            rows = [(token_pairs(unpacked(ids)), bool(wanted)) for ids, wanted in rows if ids]
            if rows:
                pairs, at = np.unique(np.concatenate([p for p, _ in rows]), return_inverse=True)
                wanted = np.repeat([w for _, w in rows], [len(p) for p, _ in rows])
                sums = np.bincount(at[wanted], minlength=len(pairs)), np.bincount(at, minlength=len(pairs))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (pairs, *sums)], ["pair", "target", "background"])

    counted = texts.select("ids", "wanted").mapInArrow(count, "pair bigint, target bigint, background bigint")
    return counted.groupBy("pair").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


@dataclass
class MatchedModels:
    """Scaled counts and probabilities of tokens in target and background, a row each, and the factors of the scaling.

    With background counts scaled to the target's total, smoothing weighs the
    same in both.
    """

    tokens: np.ndarray
    shares: np.ndarray
    scales: np.ndarray

    def losses(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Loss of each pair, in nats, under each model, given its counts (a row for each model)."""
        before, ids = np.divmod(pairs, VOCABULARY)
        likely = counts * self.scales[:, None] + SMOOTHING * self.shares[:, ids]
        return -np.log(likely / (self.tokens[:, before] + SMOOTHING))


def matched_models(counts: DataFrame) -> MatchedModels:
    """Models from pair counts: a token is counted as the second of a pair, the start of a text as the first."""
    sums = F.sum("target").alias("target"), F.sum("background").alias("background")
    start = VOCABULARY - 1
    rows = counts.groupBy((F.col("pair") % VOCABULARY).alias("id")).agg(*sums).collect()
    rows += counts.where(F.col("pair") >= start * VOCABULARY).agg(F.lit(start), *sums).collect()
    tokens = np.zeros((2, VOCABULARY))
    for token, target, background in rows:
        tokens[:, token] += target or 0, background or 0
    totals = tokens.sum(axis=1)
    scales = (totals[0] or totals[1]) / np.maximum(totals, 1)
    tokens *= scales[:, None]
    return MatchedModels(tokens, (tokens + 1) / (tokens.sum(axis=1, keepdims=True) + VOCABULARY), scales)


def loss_parts(texts: DataFrame, pairs: np.ndarray, losses: np.ndarray) -> DataFrame:
    """(doc_id, pair, n, target_loss, background_loss): what each text's loss is the sum of.

    One row for each text has its number of tokens and the summed losses of
    the given ``pairs`` (sorted); its pair is a negative number made from its
    doc_id, so that a join spreads these rows. Each other pair of the text is a row with its count
    and no losses yet.
    """
    sent = texts.sparkSession.sparkContext.broadcast((pairs, losses))

    def split(batches):
        pairs, losses = sent.value
        for batch in batches:
            packed = batch.column("ids").to_pylist()
            sums, texts_at, others, counts = np.zeros((2, len(packed))), [], [], []
            for row, ids in enumerate(packed):
                found, n = np.unique(token_pairs(unpacked(ids)) if ids else np.zeros(0, np.int64), return_counts=True)
                at = np.searchsorted(pairs, found)
                known = pairs[np.minimum(at, len(pairs) - 1)] == found if len(pairs) else np.zeros(len(found), bool)
                sums[:, row] = losses[:, at[known]] @ n[known]
                others.append(found[~known])
                counts.append(n[~known])
                texts_at.append(np.full(len(others[-1]), row))
            sizes = [len(ids or b"") // 2 for ids in packed]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("own"), pa.array(sizes, pa.int64()), pa.array(sums[0]), pa.array(sums[1])], NAMES)
            for start in range(0, len(packed), 16):
                some = slice(start, start + 16)
                rows = np.concatenate(texts_at[some])
                none = pa.nulls(len(rows), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(np.concatenate(others[some])), pa.array(np.concatenate(counts[some])), none, none], NAMES)

    kind = texts.schema["doc_id"].dataType.simpleString()
    own = (-1 - F.shiftrightunsigned(F.xxhash64("doc_id"), 1)).alias("own")
    return texts.select("doc_id", "ids", own).mapInArrow(split, f"doc_id {kind}, pair bigint, n bigint, target_loss double, background_loss double")


def score_against_target(documents: DataFrame, target_ids: DataFrame, ranks: bytes) -> DataFrame:
    """Score every text by its closeness to the target documents.

    ``documents`` has doc_id (unique) and text, ``target_ids`` the doc_id of
    the documents to resemble. Returns doc_id, n_tokens, target_loss,
    background_loss and difference (target minus background, null for a null
    or empty text). Without any target document the target model is uniform.
    Texts are encoded once; both passes read the stored ids.

    Every token pair is counted exactly. Pairs that make up at least one in
    SENT_PAIRS of all, so SENT_PAIRS of them at most, are sent to the texts;
    the texts' other pairs, none of them frequent, meet their counts in a join.
    """
    wanted = target_ids.select("doc_id").distinct().withColumn("wanted", F.lit(True))
    texts = join_by_id(token_ids(documents, ranks), wanted, "left").checkpoint()
    counts = pair_counts(texts).checkpoint()
    models = matched_models(counts)
    total = counts.agg(F.sum("background")).first()[0] or 0
    frequent = F.col("background") * SENT_PAIRS >= total
    sent = counts.where(frequent).toArrow().sort_by("pair")
    pairs = sent["pair"].to_numpy()
    parts = loss_parts(texts, pairs, models.losses(pairs, np.stack([sent["target"].to_numpy(), sent["background"].to_numpy()])))
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def price(batches):
        for batch in batches:
            pair, target, background = (column.to_numpy() for column in batch.columns)
            losses = shared.value.losses(pair, np.stack([target, background]))
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(losses[0]), pa.array(losses[1])], ["pair", "target", "background"])

    priced = counts.where(~frequent).mapInArrow(price, "pair bigint, target double, background double")
    own = F.col("pair") < 0
    size = F.sum(F.when(own, F.col("n")))
    mean = lambda name: F.sum(F.coalesce(f"{name}_loss", F.col("n") * F.col(name))) / F.when(size > 0, size)
    scored = parts.join(priced, "pair", "left").groupBy("doc_id").agg(
        size.alias("n_tokens"), mean("target").alias("target_loss"), mean("background").alias("background_loss"))
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))
