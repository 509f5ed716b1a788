"""Benchmark passages inside documents, paraphrases included, by latent semantic retrieval.

Documents are read as overlapping windows of words. Windows and benchmark
items become TF-IDF vectors over the benchmark's words and are projected on
the leading singular vectors, found by a distributed randomised SVD. Each
item whose cosine with a window is high enough is then checked: the longest
common subsequence of words must cover most of the item, and its answer, where
the benchmark has one, must stand in the text. Word-for-word copies are looked
up by the item's rarest word, so they are found whatever stands around them,
and need no answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import per_text
from rentwatch.llm.components import ready_for_checkpoints

STEP = 16  # words; a window is two steps
BLOCK_WORDS = 200_000
DENSE = 64  # passages multiplied at a time
CELLS = 500_000  # counts of a group of items, 8 bytes each
NOT_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode().translate(NOT_LETTERS).split()


@dataclass
class PassageIndex:
    """What a task needs to search: vocabulary, projection and items; its size follows the benchmark's.

    ``rarest`` has (item number, place in the item) for the rarest word of each
    item; the items that hold word i are ``holders[holders_from[i]:holders_from[i + 1]]``.
    """

    ids: dict
    projection: np.ndarray
    items: list
    vectors: np.ndarray
    rarest: dict
    holders: np.ndarray
    holders_from: np.ndarray

    def __post_init__(self):
        self.places = [word_places(words) for _, words, _ in self.items]

    def item_vectors(self, texts: list[list[bytes]]) -> np.ndarray:
        rows = np.zeros((len(texts), self.projection.shape[1]), dtype=np.float32)
        for row, words in zip(rows, texts):
            row += self.projection[[self.ids[w] for w in set(words) if w in self.ids]].sum(axis=0)
        return unit(rows)

    def likely_windows(self, words: list[list[bytes]], overlap: float) -> tuple[np.ndarray, ...]:
        """Windows near which an item may stand: document number, first word and unit vector of each; and the pairs.

        A pair (window number, item number) says that enough distinct words
        of the item are near for an overlap of ``overlap``. Windows without
        any item need no vector.
        """
        size, lengths = len(self.ids), np.array([len(text) for text in words])
        first = np.concatenate([[0], np.cumsum(lengths // STEP + 2)])  # one empty step after each document
        ids = np.fromiter(map(self.ids.get, chain.from_iterable(words), repeat(-1)), np.int64, lengths.sum())
        place = np.arange(len(ids)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        step = np.repeat(first[:-1], lengths) + place // STEP
        held = np.sort((step * size + ids)[ids >= 0])
        where, ids = np.divmod(held[np.diff(held, prepend=-1) > 0], size)  # a word repeated in a step counts once
        least = np.array([len(set(item)) - (1 - overlap) * len(item) for _, item, _ in self.items])
        rows, items = map(np.concatenate, zip(*self.words_near(where, ids, int(first[-1]), np.floor(least).astype(np.int64))))
        inside = ~np.isin(rows, first[1:] - 1)
        rows, window = np.unique(rows[inside], return_inverse=True)

        needed = np.zeros(int(first[-1]) + 1, dtype=bool)
        needed[rows] = needed[rows + 1] = True
        where, ids = where[needed[where]], ids[needed[where]]
        steps, starts = np.unique(where, return_index=True)
        sums = np.zeros((len(steps) + 1, self.projection.shape[1]), dtype=np.float32)  # the last row stands for steps without words
        if len(steps):
            sums[:-1] = np.add.reduceat(self.projection[ids], starts, axis=0)
        slot = np.full(len(needed), len(steps))
        slot[steps] = np.arange(len(steps))
        text = np.searchsorted(first, rows, side="right") - 1
        return text, (rows - first[text]) * STEP, unit(sums[slot[rows]] + sums[slot[rows + 1]]), window, items[inside]

    def words_near(self, where: np.ndarray, ids: np.ndarray, steps: int, least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of windows and items of which some stretch that ``covered`` reads there holds at least ``least`` distinct words.

        A word of an item counts for a stretch of steps where it stands in the
        stretch for the first time: from the step after its last place on.
        Items are taken in groups, so that memory doesn't grow with their number.
        """
        order = np.argsort(ids, kind="stable")
        again = np.nonzero(ids[order[1:]] == ids[order[:-1]])[0]
        last = np.full(len(ids), -1 << 30)
        last[order[again + 1]] = where[order[again]]

        sizes = np.array([len(item) for _, item, _ in self.items])
        reach, span = sizes // STEP + 1, (sizes + sizes // 4) // STEP + 2  # in steps
        pad = int(max(reach.max(), span.max()))
        rows, words = steps + 2 * pad + 4, np.arange(len(self.holders_from) - 1)
        held_by = np.repeat(words, np.diff(self.holders_from)) * len(sizes) + self.holders  # ascending
        for low in range(0, len(sizes), group := max(1, CELLS // rows)):
            high = min(low + group, len(sizes))
            begin, end = (np.searchsorted(held_by, words * len(sizes) + edge) for edge in (low, high))
            count = (end - begin)[ids]
            item = self.holders[np.arange(count.sum()) + np.repeat(begin[ids] - np.cumsum(count) + count, count)]
            stop = np.repeat(where, count) + 1
            start = np.maximum(np.repeat(last, count) + 1, stop - span[item])
            place, cells = (item - low) * rows + pad, (high - low) * rows
            held = np.cumsum(np.bincount(place + start, minlength=cells) - np.bincount(place + stop, minlength=cells))
            enough = held.reshape(-1, rows) >= least[low:high, None]  # column k: the stretch from step k - pad on
            for before in set(reach[low:high].tolist()):
                some = low + np.nonzero(reach[low:high] == before)[0]
                part = enough[some - low]
                near = part[:, pad - before : pad - before + steps].copy()
                for k in range(pad - before + 1, pad + before + 3):
                    near |= part[:, k : k + steps]
                found, window = np.nonzero(near)
                yield window, some[found]


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def passages_of(documents: DataFrame, ids: dict) -> DataFrame:
    """All documents as passages of 2 * STEP words, of which those in ``ids`` are kept.

    A row holds a group of whole texts, as 4-byte integers: the ids of the
    words, and how many of them each text and each passage has.
    """
    def number(words: list[list[bytes]]) -> pa.RecordBatch:
        lengths = np.array([len(text) for text in words])
        parts = lengths // (2 * STEP) + 1
        at = np.fromiter(map(ids.get, chain.from_iterable(words), repeat(-1)), np.int32, lengths.sum())
        place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        passage, known = np.repeat(np.cumsum(parts) - parts, lengths) + place // (2 * STEP), at >= 0
        sizes = np.bincount(passage[known])
        columns = {"words": at[known], "texts": np.bincount(np.repeat(np.arange(len(words)), lengths)[known], minlength=len(words)),
                   "passages": sizes[sizes > 0]}
        return pa.RecordBatch.from_pydict({name: pa.array([column.astype(np.int32).tobytes()]) for name, column in columns.items()})

    def group(batches):
        for batch in batches:
            words, size = [], 0
            for text in batch.column("text").to_pylist():
                words.append(words_of(text or ""))
                size += len(words[-1])
                if size >= BLOCK_WORDS:
                    yield number(words)
                    words, size = [], 0
            if words:
                yield number(words)

    return documents.select("text").mapInArrow(group, "words binary, texts binary, passages binary")


def integers(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The rows of a batch of ``passages_of``."""
    for row in zip(*(column.to_pylist() for column in batch.columns)):
        yield [np.frombuffer(column, np.int32) for column in row]


def document_frequencies(passages: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Number of documents and of passages, and how many documents hold each of ``size`` words; counted over all of them."""
    def count(batches):
        counts = np.zeros(size + 2, dtype=np.int64)
        for words, texts, parts in chain.from_iterable(map(integers, batches)):
            for held in np.split(words, np.cumsum(texts[:-1])):
                counts[held] += 1  # once for a word that stands there more than once
            counts[size:] += len(texts), len(parts)
        word = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_pydict({"word": word, "n": counts[word]})

    rows = passages.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(size + 2, dtype=np.int64)
    for word, n in rows:
        counts[word] = n
    return int(counts[size]), int(counts[size + 1]), counts[:size]


def word_weights(total: int, counts: np.ndarray) -> np.ndarray:
    """Weight of words that so many of all documents hold: falls with the count, and is above zero for all."""
    return np.log1p((1 + total) / (1 + counts))


def add_products(total: np.ndarray, basis: np.ndarray, squares: np.ndarray, words: np.ndarray, sizes: np.ndarray) -> None:
    """Add to ``total`` the product of a group of passages, scaled to unit length, with their own product with ``basis``.

    A few passages at a time become a dense table of the words that they hold.
    """
    ends, slot = np.cumsum(sizes), np.zeros(len(total), dtype=np.int64)
    for low in range(0, len(sizes), DENSE):
        part = sizes[low : low + DENSE]
        at = words[ends[low] - sizes[low] : ends[low + len(part) - 1]]
        held = np.zeros(len(total), dtype=bool)
        held[at] = True
        held = np.nonzero(held)[0]
        slot[held] = np.arange(len(held))
        table = np.zeros((len(part), len(held)), dtype=np.float32)
        table[np.repeat(np.arange(len(part)), part), slot[at]] = 1
        total[held] += table.T @ (table @ basis[held] / (table @ squares[held])[:, None])


def singular_vectors(passages: DataFrame, weights: np.ndarray, items: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors (words x rank) of the TF-IDF rows, by randomised subspace iteration.

    ``passages`` is a table of ``passages_of``; each round multiplies the matrix and
    its transpose by a thin block inside the tasks and adds up the products.
    ``items`` are TF-IDF rows of the benchmark itself, so that its own
    directions are in the space.
    """
    block = np.random.default_rng(0).standard_normal((len(weights), rank))
    squares = (weights**2).astype(np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(block)

        def multiply(batches, weighted=(weights[:, None] * basis).astype(np.float32)):
            total = np.zeros_like(weighted)
            for words, _, sizes in chain.from_iterable(map(integers, batches)):
                add_products(total, weighted, squares, words, sizes)
            group = np.arange(0, len(total), 64)
            yield pa.RecordBatch.from_pydict({"start": group, "product": [total[g : g + 64].tobytes() for g in group]})

        def add(table: pa.Table) -> pa.Table:
            total = sum(np.frombuffer(p, np.float32).astype(np.float64) for p in table["product"].to_pylist())
            return pa.table({"start": table["start"][:1], "product": [total.tobytes()]})

        ddl = "start bigint, product binary"
        rows = passages.mapInArrow(multiply, ddl).groupBy("start").applyInArrow(add, ddl).collect()
        block = items.T @ (items @ basis)
        for start, product in rows:
            block[start : start + 64] += weights[start : start + 64, None] * np.frombuffer(product).reshape(-1, basis.shape[1])
    return np.linalg.qr(block)[0]


def build_index(documents: DataFrame, benchmark: DataFrame, rank: int = 96) -> PassageIndex:
    """Fit the latent space for a benchmark (item_id, text, optional answer).

    Word frequencies are counted over all documents. The more documents hold a
    word, the less it weighs, but even a word of every document keeps some
    weight: a passage that most documents hold has no other words. The
    singular vectors are fitted on the whole benchmark and on every passage of
    all documents, and both weigh the same, so that the benchmark's own
    directions stay in the space however many documents there are. The index
    grows with the benchmark only.
    """
    ready_for_checkpoints(documents.sparkSession)
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.where("text is not null").select("item_id", "text", answer.alias("answer")).collect()
    items = [(r["item_id"], words_of(r["text"]), words_of(r["answer"] or "")) for r in rows]
    items = [item for item in items if item[1]]
    vocabulary = sorted({w for _, words, _ in items for w in words})
    ids = {w: i for i, w in enumerate(vocabulary)}
    passages = passages_of(documents, ids).checkpoint()
    total, parts, counts = document_frequencies(passages, len(ids))
    weights = word_weights(total, counts)
    table = np.zeros((len(items), len(ids)))
    rarest: dict = {}
    for number, (_, words, _) in enumerate(items):
        at = [ids[w] for w in words]
        table[number, at] = weights[at]
        place = int(np.argmin(counts[at]))
        rarest.setdefault(words[place], []).append((number, place))
    word, holders = np.nonzero(table.T)
    holders_from = np.searchsorted(word, np.arange(len(ids) + 1))
    table = unit(table)

    own = table * np.sqrt(max(parts, 1) / max(len(items), 1))
    basis = np.zeros((0, 1)) if not ids else singular_vectors(passages, weights, own, min(rank, len(ids)))
    projection = (weights[:, None] * basis).astype(np.float32)
    index = PassageIndex(ids, projection, items, np.zeros((0, projection.shape[1])), rarest, holders, holders_from)
    index.vectors = index.item_vectors([words for _, words, _ in items])
    return index


def word_places(item: list[bytes]) -> dict:
    """Where each word stands in an item, as the bits of an integer."""
    places: dict = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_length(places: dict, size: int, text: list[bytes]) -> int:
    """Length of the longest common subsequence of an item of ``size`` words and a text, a row of the table per integer."""
    full = row = (1 << size) - 1
    for at in filter(None, map(places.get, text)):
        hits = row & at
        row = (row + hits | row - hits) & full
    return size - row.bit_count()


def covered(places: dict, size: int, words: list[bytes], start: int, least: float) -> float:
    """Largest share of an item that one stretch of about its length near ``start`` holds in order; 0 if below ``least``."""
    low, high = max(0, start - size), min(len(words), start + 2 * STEP + size)
    long = size + size // 4 + 1
    if common_length(places, size, words[low : high + long]) / size < least:  # no stretch holds more than all of them
        return 0.0
    starts = range(low, max(low + 1, high - size // 2), max(1, size // 4))
    share = max(common_length(places, size, words[at : at + long]) for at in starts) / size
    return share if share >= least else 0.0


def copies(index: PassageIndex, words: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
    """(document number, item number, first word) of the first word-for-word copy of each item in each word list."""
    for t, text in enumerate(words):
        seen = set()
        for i in [i for i, word in enumerate(text) if word in index.rarest]:
            for item, place in index.rarest[text[i]]:
                wanted, at = index.items[item][1], i - place
                if item not in seen and at >= 0 and text[at : at + len(wanted)] == wanted:
                    seen.add(item)
                    yield t, item, at


def answered(answer: list[bytes], words: list[bytes]) -> bool:
    """Whether the answer, if there is one, stands in the text."""
    return not answer or b" %s " % b" ".join(answer) in b" %s " % b" ".join(words)


def search(index: PassageIndex, texts: list[str], cosine: float, overlap: float) -> list[list[dict]]:
    """Items found in each text, with the cosine and the share of the item's words in order."""
    found: list[dict] = [{} for _ in texts]
    words, first = [], 0
    for number, text in enumerate(texts, 1):
        words.append(words_of(text))
        if number == len(texts) or sum(map(len, words[-64:])) * len(words) > 64 * BLOCK_WORDS or len(words[-1]) > BLOCK_WORDS:
            search_block(index, words, found[first:number], cosine, overlap)
            words, first = [], number
    return [sorted(hits.values(), key=lambda hit: hit["item_id"]) for hits in found]


def search_block(index: PassageIndex, words: list[list[bytes]], found: list[dict], cosine: float, overlap: float) -> None:
    """Add the items found in each word list to its entry of ``found``."""
    if not len(index.items) or not len(index.ids):
        return
    text, start, vectors, window, item = index.likely_windows(words, overlap)
    for t, number, at in copies(index, words):
        low, high = np.searchsorted(text, [t, t + 1])
        low, high = low + np.searchsorted(start[low:high], [at - STEP, at + len(index.items[number][1])])
        item_id, near = index.items[number][0], vectors[low:high] @ index.vectors[number]
        found[t][item_id] = {"item_id": item_id, "cosine": float(near.max(initial=0.0)), "overlap": 1.0}
    near = np.einsum("ij,ij->i", vectors[window], index.vectors[item])
    close = np.nonzero(near >= cosine)[0]
    for window, item, near in zip(window[close].tolist(), item[close].tolist(), near[close].tolist()):
        t, (item_id, wanted, answer) = text[window], index.items[item]
        known = found[t].get(item_id, {"overlap": 0.0})["overlap"]
        share = covered(index.places[item], len(wanted), words[t], int(start[window]), overlap) if known < 1 else 0.0
        if share > known and answered(answer, words[t]):
            found[t][item_id] = {"item_id": item_id, "cosine": near, "overlap": share}


LEAKS = "array<struct<item_id: bigint, cosine: double, overlap: double>>"


def with_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.4, overlap: float = 0.6) -> DataFrame:
    """Add leaks: the benchmark items that each whole text holds, an empty list when there are none.

    A null or empty text holds none. Items without words are never found. A
    column named leaks is replaced; all others are kept.
    """
    index = build_index(documents, benchmark)
    shared = documents.sparkSession.sparkContext.broadcast(index)
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()), ("overlap", pa.float64())]))
    find = per_text(lambda: lambda texts: pa.array(search(shared.value, texts, cosine, overlap), kind), LEAKS)
    return documents.withColumn("leaks", find(F.col("text")))
