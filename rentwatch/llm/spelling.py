"""Spelling variants: words one letter apart, and the common form each rare one stands for.

The words form a trie by their beginnings and another by their endings. A
word with a gap at some letter is then a pair of integers: the trie node of
what stands before the gap and that of what follows. Words that differ in one
letter share such a pair with the letter skipped; a word with one letter less
has the same pair with nothing in the gap. Equal pairs therefore give exactly
the near words, and a pair is shared by no more words than there are letters.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import groupby
from operator import eq, itemgetter
from os.path import commonprefix
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import use_small_batches
from rentwatch.llm.components import ready_for_checkpoints

COUNTED_AT_ONCE = 500_000
WHOLE, SKIPPED, REPEATED = 0, 1, 2  # what a gap stands for: nothing, a letter, a letter equal to the one before


def word_counts(documents: DataFrame, min_letters: int = 7, slip_every: int = 31) -> DataFrame:
    """word and n: how often each word of at least ``min_letters`` letters stands in the texts.

    Words are whole runs of letters with A to Z in lower case. One letter is
    dropped from every run whose checksum with its doc_id ``slip_every``
    divides, which plants a known share of misspellings. Null texts have no
    words.
    """

    long_runs = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def count(batches):
        found: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                start = crc32(f"{doc_id}:".encode())
                lower = (text.as_py() or "").encode().lower().decode()  # as bytes, only A to Z change
                for run, n in Counter(long_runs.findall(lower)).items():
                    h = crc32(run.encode(), start)
                    if h % slip_every == 0:
                        at = h % len(run)
                        run = run[:at] + run[at + 1 :]
                    if len(run) >= min_letters:
                        found[run] += n
                if len(found) >= COUNTED_AT_ONCE:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    use_small_batches(documents.sparkSession)
    counted = documents.select("doc_id", "text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})


def trie_paths(words: DataFrame) -> DataFrame:
    """Add path: the numbers of the trie nodes that a distinct ``key`` passes, from the root to its end.

    Keys are sorted over the whole table. Each task numbers the nodes of its
    own part; those that its first key shares with the part before, and only
    they, then take over that part's numbers. A later key ends in a node of
    a higher number.
    """
    columns = words.columns

    def number(batches):
        last, path, nodes = "", [0], 1
        for batch in batches:
            paths = []
            for key in batch.column("key").to_pylist():
                shared = len(commonprefix((last, key)))
                path = path[: shared + 1] + list(range(nodes, nodes + len(key) - shared))
                last, nodes = key, nodes + len(key) - shared
                paths.append(path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.int64()))], names=[*batch.schema.names, "path"])

    ready_for_checkpoints(words.sparkSession)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema)
    ordered = words.repartitionByRange("key").sortWithinPartitions("key").withColumn("part", F.spark_partition_id())
    local = ordered.mapInArrow(number, f"{kept}, part int, path array<bigint>").checkpoint()
    borders = local.groupBy("part").agg(F.min("key"), F.max(F.struct("key", "path"))).orderBy("part")
    starts, before, taken, last = [], 0, [], None
    for part, first, (end, path) in borders.collect():  # one row per part
        shared = [] if last is None else taken[: len(commonprefix((last, first))) + 1]
        starts.append((part, before, shared))
        taken = [shared[node] if node < len(shared) else before + node for node in path]
        before, last = before + path[-1] + 1, end
    offsets = words.sparkSession.createDataFrame(starts, "part int, before bigint, shared array<bigint>")
    whole = F.transform("path", lambda node: F.coalesce(F.get("shared", node.cast("int")), F.col("before") + node))
    return local.join(F.broadcast(offsets), "part").select(*columns, whole.alias("path"))


def _gaps(batches):
    """Every pair of trie nodes around a gap in a word: each letter skipped, and between all letters."""
    names = ["before", "after", "kind", "id", "n"]
    for batch in batches:
        before, after = (batch.column(c).flatten().to_numpy() for c in ("path", "ending"))
        nodes = pc.list_value_length(batch.column("path")).to_numpy()  # of each word, one more than it has letters
        last = nodes.cumsum() - 1
        first = last - nodes + 1
        ids, counts = before[last].repeat(nodes), batch.column("n").to_numpy().repeat(nodes)
        letters = "".join(word + " " for word in batch.column("word").to_pylist())
        kinds = np.where(np.fromiter(map(eq, letters, " " + letters), bool, len(letters)), REPEATED, SKIPPED)
        skipped = [np.delete(before, last), np.delete(after, first), *(np.delete(c, last) for c in (kinds, ids, counts))]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in skipped], names=names)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (before, after, np.full(len(before), WHOLE), ids, counts)], names=names)


def _shared(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of a batch, sorted by pair, whose pair a row next to them has too; most pairs have one row only.

    The first and last row stay, as the batches around may hold their pairs.
    """
    before, after = (batch.column(c).to_numpy() for c in ("before", "after"))
    same = (before[1:] == before[:-1]) & (after[1:] == after[:-1])
    kept = np.ones(batch.num_rows, dtype=bool)
    kept[1:-1] = same[:-1] | same[1:]
    return batch.filter(pa.array(kept))


def _near(batches):
    """For each word of a pair: how many near words the pair shows, and the commonest of them.

    Rows come sorted by pair, and of one pair the commonest word first. A
    repeated letter is skipped once only, at its first place, when words of
    different lengths are compared; these would else meet twice.
    """
    rows = (row for batch in map(_shared, batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
    out: list = []
    for _, group in groupby(rows, itemgetter(0, 1)):
        members = [row[2:] for row in group]
        if len(members) > 1:
            letters = [m for m in members if m[0] != WHOLE]
            for m in letters:
                if len(letters) > 1:
                    out.append((m[1], len(letters) - 1, *(letters[1] if m is letters[0] else letters[0])[1:]))
            once = [m for m in letters if m[0] == SKIPPED]
            for whole in members:
                if whole[0] == WHOLE and once:
                    out.append((whole[1], len(once), *once[0][1:]))
                    out += [(m[1], 1, *whole[1:]) for m in once]
        if len(out) >= 10_000:
            yield _near_batch(out)
            out = []
    yield _near_batch(out)


def _near_batch(rows: list) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "n_near", "near_id", "near_n"])


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of a dictionary with word (distinct, not null, not empty) and n.

    Two words are near if one inserted, deleted or replaced letter turns one
    into the other; n_near counts a word's near words. ``form`` is the
    commonest near word (the first in code-point order on a tie) if it is at
    least ``times`` as common as the word, else null, and ``root`` is where
    following forms ends. An empty dictionary gives an empty result.
    """
    ready_for_checkpoints(words.sparkSession)
    words = words.select("word", "n").checkpoint()  # counting words reads every text; both tries start from the result
    forward = trie_paths(words.select("word", "n", F.col("word").alias("key"))).drop("key")
    backward = trie_paths(words.select("word", F.reverse("word").alias("key"))).select("word", F.reverse("path").alias("ending"))
    numbered = forward.join(backward, "word").checkpoint()
    gaps = numbered.mapInArrow(_gaps, "before bigint, after bigint, kind bigint, id bigint, n bigint")
    # Many pairs share a node, so a hash of both tells rows apart with fewer comparisons of whole rows.
    order = [F.xxhash64("before", "after"), "before", "after", F.desc("n"), "id"]
    pairs = gaps.repartition("before", "after").sortWithinPartitions(*order)
    found = pairs.mapInArrow(_near, "id bigint, n_near bigint, near_id bigint, near_n bigint")
    near = found.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max(F.struct("near_n", (-F.col("near_id")).alias("rank"))).alias("best"))
    named = numbered.select(F.element_at("path", -1).alias("id"), "word", "n")
    rated = named.join(near, "id", "left").checkpoint()
    forms = rated.where(F.col("best.near_n") >= times * F.col("n")).select("id", (-F.col("best.rank")).alias("form_id"), "best.near_n")
    targets = named.select(F.col("id").alias("to"), F.col("word").alias("to_word"))
    linked = follow(forms.select("id", "form_id")).join(forms, "id")
    spelled = linked.join(targets, F.col("form_id") == F.col("to")).withColumnRenamed("to_word", "form").drop("to").join(
        targets, F.col("root_id") == F.col("to")).select("id", "form", F.col("to_word").alias("root"), F.col("near_n").alias("form_n"))
    return rated.join(spelled, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def follow(forms: DataFrame) -> DataFrame:
    """id and root_id: where the links from id to form_id, at most one per id and never in a circle, end.

    Each round doubles the distance followed.
    """
    reached = forms.select("id", F.col("form_id").alias("root_id"), F.lit(True).alias("moved")).checkpoint()
    while not reached.where("moved").isEmpty():
        further = reached.select(F.col("id").alias("at"), F.col("root_id").alias("next"))
        reached = reached.join(further, F.col("root_id") == F.col("at"), "left").select(
            "id", F.coalesce("next", "root_id").alias("root_id"), F.col("next").isNotNull().alias("moved")).checkpoint()
    return reached.select("id", "root_id")
