"""Toxicity of texts from a learned lexicon, misspellings and quotation included.

The lexicon holds words that occur almost only in texts labelled toxic. Its
terms form a trie; a Levenshtein automaton walks it along with each word of a
text and accepts words within one edit of a term. What stands around a hit
decides whether it is quoted or meant, and a logistic regression turns the
counts into a score.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import join_by_id, per_text

WORD = re.compile(r"[^\W\d_]+")
EXACT_BELOW = 5  # shorter terms are matched exactly
MAX_REMEMBERED = 300_000
MAX_COUNTED = 100_000  # words a task counts before it passes them on
WINDOW = 40  # characters on each side of a hit
QUOTES = "\"“”„«»‹›"
# Words that report what somebody else said, in the four languages of the corpus.
REPORTING = re.compile(r"\b(said|says|called|wrote|quoted|dit|écrit|sagte|schrieb|dijo|escribió)\b", re.IGNORECASE)


class LexiconAutomaton:
    """Levenshtein automaton over a trie of terms, made deterministic as words need it.

    A state maps trie nodes to the fewest edits that reach them.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict] = [{}]
        self.ends: list[int] = [-1]  # edits allowed where a term ends
        for term in sorted(terms):
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(-1)
                node = self.children[node][letter]
            self.ends[node] = int(len(term) >= EXACT_BELOW)
        self.letters = {letter for node in self.children for letter in node}
        self.states: list[dict] = []
        self.numbers: dict = {}
        self.moves: list[dict] = []
        self.start = self._number({0: 0})
        self.known: dict = {}

    def _number(self, state: dict) -> int:
        for node in list(state):  # a term's letter may be missing from the word
            if state[node] == 0:
                for child in self.children[node].values():
                    state.setdefault(child, 1)
        key = frozenset(state.items())
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(state)
            self.moves.append({})
        return self.numbers[key]

    def _move(self, number: int, letter: str) -> int:
        to: dict = {}
        for node, edits in self.states[number].items():
            child = self.children[node].get(letter)
            if child is not None:
                to[child] = min(to.get(child, 9), edits)
            if edits == 0:
                for other in (node, *self.children[node].values()):  # an extra or another letter
                    to[other] = min(to.get(other, 9), 1)
        return self._number(to) if to else -1

    def match(self, word: str) -> int:
        """0 for a term, 1 for a word one edit away from one, -1 otherwise."""
        if word in self.known:
            return self.known[word]
        at = self.start
        for letter in word:
            letter = letter if letter in self.letters else ""
            to = self.moves[at].get(letter)
            if to is None:
                to = self.moves[at][letter] = self._move(at, letter)
            if to < 0:
                at = -1
                break
            at = to
        found = [edits for node, edits in self.states[at].items() if edits <= self.ends[node]] if at >= 0 else []
        if len(self.known) >= MAX_REMEMBERED:
            self.known.clear()
        self.known[word] = result = min(found, default=-1)
        return result


def text_features(text: str, automaton: LexiconAutomaton, ordinary: frozenset) -> list[int]:
    """Number of terms, misspelled terms and quoted ones in a text."""
    text = text.lower()
    hits = {w: kind for w in set(WORD.findall(text)) if (kind := automaton.match(w)) == 0 or kind == 1 and w not in ordinary}
    counts = [0, 0, 0]
    if hits:
        for word in WORD.finditer(text):
            kind = hits.get(word[0])
            if kind is not None:
                before, after = text[max(0, word.start() - WINDOW) : word.start()], text[word.end() : word.end() + WINDOW]
                marks = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
                counts[2 if marks or REPORTING.search(before) else kind] += 1
    return counts


def in_training_fold(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; the others are held out."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3)) != 1


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels of the training fold (doc_id, toxic)."""
    return labels.where(in_training_fold(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every labelled text of the training fold (text, toxic).

    A label given twice counts once, and a document with both labels counts
    as a text of each.
    """
    found = join_by_id(documents.select("doc_id", "text"), training_labels(labels).distinct(), "inner")
    return found.where("text is not null").select("text", "toxic")


def training_texts(documents: DataFrame, labels: DataFrame, max_toxic: int, max_clean: int) -> DataFrame:
    """Labelled texts of the training fold (text, toxic), at most about the given numbers, drawn by hash.

    The drawn ids are about ``max_toxic + max_clean`` at any size, so they go
    to the documents and no text is moved. A label given twice counts once,
    and a document with both labels counts as a text of each.
    """
    labels = training_labels(labels)
    counts = dict(labels.groupBy("toxic").count().collect())
    share = F.when(F.col("toxic") == 1, max_toxic / max(counts.get(1, 0), 1)).otherwise(max_clean / max(counts.get(0, 0), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    return documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null").select("text", "toxic")


def word_counts(texts: DataFrame) -> DataFrame:
    """Per word: texts of each label that have it, and in how many contexts the toxic ones show it.

    Contexts are told apart by the word before, as one of 63; copies of one
    text thus count once. The row of the empty word counts all texts.
    """

    def rows(table: dict) -> pa.RecordBatch:
        columns = list(zip(*table.values())) or [(), (), ()]
        return pa.RecordBatch.from_pydict({
            "word": pa.array(table.keys(), pa.string()),
            **{name: pa.array(c, pa.int64()) for name, c in zip(("clean", "toxic", "contexts"), columns)}})

    def count(batches):
        table: dict = {}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = WORD.findall(text.lower())
                for word, before in dict(zip(["", *words], ["", "", *words])).items():
                    entry = table.setdefault(word, [0, 0, 0])
                    entry[toxic] += 1
                    entry[2] |= toxic << crc32(before.encode()) % 63
                if len(table) >= MAX_COUNTED:
                    yield rows(table)
                    table = {}
        yield rows(table)

    counted = texts.mapInArrow(count, "word string, clean bigint, toxic bigint, contexts bigint")
    return counted.groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                                       F.bit_count(F.bit_or("contexts")).alias("contexts"))


def learn(documents: DataFrame, labels: DataFrame):
    """(automaton terms, ordinary words near a term, weights) from all labelled texts of the training fold.

    A word is a term if chance would hardly put it into toxic texts only,
    over as many contexts, for any of the words seen. Terms and the words near
    them are few beside all words, so they fit in every task.
    """
    texts = labelled_texts(documents, labels)
    counted = word_counts(texts).checkpoint()
    sizes = counted.where("word = ''").first()
    if not sizes or not sizes["toxic"] or not sizes["clean"]:
        return [], frozenset(), np.array([-3.0, 0, 0, 0])
    words = counted.where("word <> ''")
    chance = sizes["toxic"] / (sizes["toxic"] + sizes["clean"])
    times = F.least("toxic", "contexts")
    evidence = times * float(-np.log(chance))
    terms = [r[0] for r in words.where((evidence > F.lit(np.log(2.0 * max(words.count(), 1))))
                                       & (F.col("clean") * 20 <= F.col("toxic")) & (F.length("word") > 2))
             .select("word").collect()]
    automaton = LexiconAutomaton(terms)
    near = per_text(lambda: lambda batch: pa.array([automaton.match(w) for w in batch], pa.int32()), "int")
    ordinary = frozenset(r[0] for r in words.where("clean > 0").where(near("word") == 1).select("word").collect())
    counts = per_text(lambda: lambda batch: pa.array([text_features(t, automaton, ordinary) for t in batch], pa.list_(pa.int32())), "array<int>")
    rows = texts.select("toxic", counts("text").alias("x")).groupBy("toxic", "x").count().collect()
    x = np.log1p(np.array([r["x"] for r in rows], dtype=float).reshape(-1, 3))
    y, n = np.array([r["toxic"] for r in rows], dtype=float), np.array([r["count"] for r in rows], dtype=float)
    return terms, ordinary, logistic_weights(np.hstack([np.ones((len(x), 1)), x]), y, n)


def logistic_weights(x: np.ndarray, y: np.ndarray, n: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Weights of a lightly penalised logistic regression with row counts ``n``, by Newton's method."""
    weights, keep = np.zeros(x.shape[1]), np.eye(x.shape[1]) * penalty
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (n * (y - p)) - keep @ weights
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + keep, slope)
        weights += np.clip(step, -3, 3)
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add held_out, score (0 to 1, higher is likelier toxic) and predicted (1 from 0.7 up) to documents.

    Learns from labels (doc_id, toxic) of the training fold only; a text's
    score depends on nothing but the text. Null and empty texts score as
    texts without any hit. Columns of these names are replaced.
    """
    terms, ordinary, weights = learn(documents, labels)

    def setup():
        automaton = LexiconAutomaton(terms)

        def work(texts):
            x = np.log1p(np.array([text_features(t, automaton, ordinary) for t in texts], dtype=float).reshape(-1, 3))
            return pa.array(1 / (1 + np.exp(-np.clip(weights[0] + x @ weights[1:], -30, 30))))
        return work

    scored = documents.withColumn("score", per_text(setup, "double")(F.col("text")))
    return scored.withColumns({"held_out": ~in_training_fold(F.col("doc_id")),
                               "predicted": (F.col("score") >= 0.7).cast("int")})
