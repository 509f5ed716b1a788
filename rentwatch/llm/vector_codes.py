"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are fitted by ball k-means over integer components, so results are
exact and the same on every run. An entry's ball holds the parts that were
nearest to it at the start. By the triangle inequality another entry can only
win a part if it lies within twice the part's distance to its own entry: the
ball's radius names the neighbour entries, parts in the stable core have none
to compare with, and parts in the rings around it only the closest few.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.components import ready_for_checkpoints
from rentwatch.sources.tables import job_dir

SCALE = 4096
LARGEST = 1 << 26  # of a scaled component: squared distances then stay exact
BLOCK_ROWS = 8192
HOT_LABELS = 10_000


def nearest_entries(parts: np.ndarray, entries: np.ndarray, balls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(nearest entry, squared distance) of every part; the lower entry wins a tie.

    ``balls`` is the entry whose ball each part is in. It may be any entry:
    a good guess only saves comparisons.
    """
    distance = np.square(parts - entries[balls]).sum(axis=1)
    nearest, gaps = balls.copy(), np.square(entries[:, None] - entries[None]).sum(axis=2)
    reach = 4 * distance  # squares: twice the distance
    for ball in np.unique(balls):
        members = np.flatnonzero(balls == ball)
        order = np.argsort(gaps[ball], kind="stable")
        neighbours = order[(order != ball) & (gaps[ball][order] <= reach[members].max())]
        ring = np.searchsorted(gaps[ball][neighbours], reach[members], side="right")
        for place, entry in enumerate(neighbours):
            rows = members[ring > place]
            found = np.square(parts[rows] - entries[entry]).sum(axis=1)
            wins = (found < distance[rows]) | (found == distance[rows]) & (entry < nearest[rows])
            distance[rows[wins]], nearest[rows[wins]] = found[wins], entry
    return nearest, distance


def assign(vectors: np.ndarray, codebooks: np.ndarray, balls: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and squared distances, one column per part position, of whole vectors."""
    parts = vectors.reshape(len(vectors), len(codebooks), -1)
    found = [nearest_entries(parts[:, p], codebooks[p], balls[:, p].astype(np.int64)) for p in range(len(codebooks))]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The batches joined into tables of about BLOCK_ROWS rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= BLOCK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _unpack(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    """A binary column of equally long packed rows as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def _scaled(rows: list) -> np.ndarray:
    scaled = np.floor(np.array(rows, dtype=np.float64) * SCALE)
    if scaled.size and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"a vector component lies beyond {LARGEST // SCALE}, too large to be coded exactly")
    return scaled.astype(np.int64)


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every usable vector.

    Takes vec_id, embedding and label. Vectors that are null or empty, hold null or
    non-finite components, or differ in length from that of the smallest
    vec_id are left out; repeated rows are coded each for itself. ``code``
    has two hex digits per part, ``error`` is the squared distance to the
    coded vector and ``label_error`` its sum over the label, null labels
    together. A codebook starts from the vectors of the smallest vec_ids; with
    fewer vectors than ``entries`` it is as much shorter. An empty table gives
    an empty result. A length that ``parts`` doesn't divide, or a component
    beyond 16,384, is an error.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    usable = vectors.select("vec_id", "label", "embedding").where(finite & (F.size("embedding") > 0))
    seeds = _scaled_seeds(usable, entries)
    if seeds.size and seeds.shape[1] % parts:
        raise ValueError(f"vectors of {seeds.shape[1]} components don't divide into {parts} parts")
    codebooks = seeds.reshape(len(seeds), parts, seeds.shape[1] // parts).transpose(1, 0, 2)
    usable = usable.where(F.size("embedding") == seeds.shape[1])

    def prepare(batches):
        for block in _blocks(batches):
            whole = _scaled(block["embedding"].to_pylist())
            codes, _ = assign(whole, codebooks, np.zeros((len(whole), parts), dtype=np.uint8))
            yield from pa.table({
                "vec_id": block["vec_id"], "label": block["label"],
                "whole": pa.array([row.tobytes() for row in whole.astype("<i4")], pa.binary()),
                "balls": pa.array([row.tobytes() for row in codes.astype(np.uint8)], pa.binary())}).to_batches()

    label = vectors.schema["label"].dataType.simpleString()
    path = job_dir(spark, "vector-codes")
    usable.mapInArrow(prepare, f"vec_id bigint, label {label}, whole binary, balls binary").write.parquet(path)
    prepared = spark.read.schema(f"vec_id bigint, label {label}, whole binary, balls binary").parquet(path)
    for _ in range(rounds if seeds.size else 0):
        codebooks = next_codebooks(prepared, codebooks)
    text = ",".join(map(str, codebooks.reshape(-1).tolist()))
    coded = with_label_error(_coded(prepared, codebooks, label))
    return coded.withColumn("codebooks_sha256", F.lit(sha256(text.encode()).hexdigest()))


def _scaled_seeds(usable: DataFrame, entries: int) -> np.ndarray:
    """The vectors of the smallest vec_ids, as long as the first of them."""
    first = usable.orderBy("vec_id", "embedding").select("embedding").first()
    if first is None:
        return np.zeros((0, 0), dtype=np.int64)
    alike = usable.where(F.size("embedding") == len(first[0]))
    return _scaled([r[0] for r in alike.orderBy("vec_id", "embedding").select("embedding").limit(entries).collect()])


def next_codebooks(prepared: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floored mean of its parts; unused ones stay.

    A task sends one row per used entry, so what is shuffled doesn't depend
    on the number of vectors.
    """
    parts, entries, width = codebooks.shape

    def sums(batches):
        total, count = np.zeros(codebooks.shape, dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
        for block in _blocks(batches):
            whole = _unpack(block["whole"], "<i4").astype(np.int64)
            codes, _ = assign(whole, codebooks, _unpack(block["balls"], "u1"))
            for p, part in enumerate(whole.reshape(len(whole), parts, width).transpose(1, 0, 2)):
                np.add.at(total[p], codes[:, p], part)
                count[p] += np.bincount(codes[:, p], minlength=entries)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()), "n": count[part, entry],
            "total": pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))})

    found = prepared.select("whole", "balls").mapInArrow(sums, "part int, entry int, n bigint, total array<bigint>")
    grouped = found.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(width)))
    updated = codebooks.copy()
    for part, entry, n, *total in grouped.collect():  # at most one row per entry
        updated[part, entry] = [t // n for t in total]
    return updated


def _coded(prepared: DataFrame, codebooks: np.ndarray, label: str) -> DataFrame:
    def code(batches):
        for block in _blocks(batches):
            codes, distances = assign(_unpack(block["whole"], "<i4").astype(np.int64), codebooks, _unpack(block["balls"], "u1"))
            yield from pa.table({
                "vec_id": block["vec_id"], "label": block["label"],
                "code": [row.tobytes().hex() for row in codes.astype(np.uint8)], "error": distances.sum(axis=1)}).to_batches()

    return prepared.mapInArrow(code, f"vec_id bigint, label {label}, code string, error bigint")


def with_label_error(coded: DataFrame) -> DataFrame:
    """Add label_error, the sum of error over all rows of a label.

    Totals of labels with at least a HOT_LABELS-th of the rows, of which
    there can be no more than HOT_LABELS, are sent to the rows; the other
    labels are small and meet their totals in a shuffle.
    """
    ready_for_checkpoints(coded.sparkSession)
    coded = coded.checkpoint()
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"), F.count("*").alias("n")).checkpoint()
    hot = F.col("n") * HOT_LABELS >= coded.count()
    same = F.col("label").eqNullSafe(F.col("of"))
    sent = coded.join(F.broadcast(totals.where(hot)), same, "left")
    columns = ["vec_id", "code", "error", "label_error"]
    rare = sent.where("n is null").select(*coded.columns).join(totals.where(~hot), same)
    return sent.where("n is not null").select(*columns).unionByName(rare.select(*columns))
