"""Text quality from supervised subword embeddings.

A word's features are the word itself and its character n-grams, each hashed
to a learned vector. The mean of all feature vectors of a text goes through a
softmax layer. Vectors and layer are trained together by stochastic gradient
descent on a bounded sample of labelled texts. Once trained, a word adds a
fixed amount to the result, so scoring looks each distinct word up once.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import lru_cache
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import per_text
from rentwatch.llm.toxicity import in_training_fold, training_texts

BUCKETS = 1 << 17
SIZE = 8  # components of a feature's vector
GRAMS = (3, 4)
MAX_REMEMBERED = 300_000
REPEAT, TEXT_END = "\t", "\n"  # in no text is white space a word


@lru_cache(MAX_REMEMBERED)
def word_features(word: str) -> list[int]:
    """Hashed features of a word: itself and its character n-grams, both ends marked."""
    marked = f"<{word}>"
    grams = {marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)}
    return [crc32(g.encode()) % BUCKETS for g in (word, *sorted(grams))]


def words_of(text: str) -> list[str]:
    """The words of a text, a mark for each word that repeats the one before, and a mark for the text's end."""
    words = text.split()
    return words + [REPEAT] * sum(map(eq, words, words[1:])) + [TEXT_END]


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and the share of each; all words have the same share, as have the features of a word."""
    found: dict = defaultdict(float)
    for word, n in Counter(words_of(text)).items():
        features = word_features(word)
        for feature in features:
            found[feature] += n / len(features)
    shares = np.fromiter(found.values(), dtype=np.float32, count=len(found))
    return np.fromiter(found.keys(), dtype=np.int32, count=len(found)), shares / shares.sum()


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], epochs: int = 3, rate: float = 0.5) -> np.ndarray:
    """How far each feature speaks for label 1 over label 0, learned one text at a time."""
    draw = np.random.default_rng(1)
    vectors = draw.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    layer = np.zeros((2, SIZE), dtype=np.float32)
    steps = [i for _ in range(epochs) for i in draw.permutation(len(texts))]
    for step, i in enumerate(steps):
        features, shares = texts[i]
        hidden = shares @ vectors[features]
        odds = np.exp(layer @ hidden - (layer @ hidden).max())
        error = (np.arange(2) == labels[i]) - odds / odds.sum()
        error = (error * rate * (1 - step / len(steps))).astype(np.float32)
        vectors[features] += np.outer(shares * len(shares) ** 0.5, error @ layer)
        layer += np.outer(error, hidden)
    return vectors @ (layer[1] - layer[0])


def learn(documents: DataFrame, labels: DataFrame, max_good: int, max_poor: int) -> np.ndarray:
    """train() on labelled texts of the training fold, at most about the given numbers of each label.

    Features are taken where the texts lie; one task then sees the bounded
    sample, in an order that doesn't depend on how the rows arrive.
    """
    schema = "label int, features binary, shares binary"

    def featurise(batches):
        for batch in batches:
            rows = [text_features(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "label": batch.column("label").cast(pa.int32()), "features": pa.array([f.tobytes() for f, _ in rows], pa.binary()),
                "shares": pa.array([s.tobytes() for _, s in rows], pa.binary())})

    def fit(batches):
        rows = sorted(row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("features", "shares", "label"))))
        texts = [(np.frombuffer(f, dtype=np.int32), np.frombuffer(s, dtype=np.float32)) for f, s, _ in rows]
        yield pa.RecordBatch.from_pydict({"weights": [train(texts, [label for _, _, label in rows]).tobytes()]})

    marks = labels.select("doc_id", F.col("quality").alias("toxic"))
    sample = training_texts(documents, marks, max_good, max_poor).withColumnRenamed("toxic", "label")
    found = sample.mapInArrow(featurise, schema).repartition(1).mapInArrow(fit, "weights binary").first()
    return np.frombuffer(found[0], dtype=np.float32) if found else np.zeros(BUCKETS, dtype=np.float32)


def score_quality(documents: DataFrame, labels: DataFrame, max_good: int = 1500, max_poor: int = 1500) -> DataFrame:
    """Add held_out, score (0 to 1, higher is likelier good) and predicted (1 from 0.5 up) to documents.

    Learns from labels (doc_id, quality) of the training fold only, at most
    about ``max_good`` and ``max_poor`` of them; a text's score depends on
    nothing but the text. A null text counts as empty. Without labelled texts
    every score is 0.5. Columns of these names are replaced.
    """
    weights = learn(documents, labels, max_good, max_poor)

    def setup():
        known: dict = {}
        weight = weights.tolist().__getitem__

        def say(words):
            for word in set(words).difference(known):
                features = word_features.__wrapped__(word)
                known[word] = sum(map(weight, features)) / len(features)
            return sum(map(known.__getitem__, words)) / len(words)

        def work(texts):
            if len(known) > MAX_REMEMBERED:
                known.clear()
            sums = np.array([say(words_of(text)) for text in texts], dtype=float)
            return pa.array(1 / (1 + np.exp(-np.clip(sums, -30, 30))))
        return work

    scored = documents.withColumn("score", per_text(setup, "double")(F.col("text")))
    return scored.withColumns({"held_out": ~in_training_fold(F.col("doc_id")),
                               "predicted": (F.col("score") >= 0.5).cast("int")})
