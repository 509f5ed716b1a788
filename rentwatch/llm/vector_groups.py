"""Near-duplicate vectors: spherical k-means cells, then blocked cosine products inside them.

Vectors are compared only within their label. A label with many vectors is
split into cells around k-means centres. A vector also visits each other cell
whose border is near enough for a partner behind it, so no pair above the
threshold is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.components import connected_components, ready_for_checkpoints
from rentwatch.llm.simhash import merge_groups


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of ``cells`` groups of unit vectors, by cosine."""
    centres = rows[np.random.default_rng(0).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(rounds):
        cell = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, rows)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return np.unique(centres, axis=0)


def cells_to_visit(rows: np.ndarray, centres: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and for every cell whether a partner of the vector may live there.

    A partner in another cell lies beyond the plane halfway between the two
    centres, so the vector must be within the threshold's angle of it.
    """
    near = rows @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))[home]
    gap = near[np.arange(len(rows)), home][:, None] - near
    return home, gap <= np.sqrt(1 - threshold**2) * apart + 1e-9


def near_vectors(embeddings: DataFrame, threshold: float = 0.93, cell_size: int = 4096,
                 block_size: int = 2048, fit_sample: int = 100_000) -> DataFrame:
    """Group vectors of equal label whose cosine is at least ``threshold``.

    Takes vec_id (unique), embedding (array of numbers) and label; returns
    per vector: vec_id, n_links (others linked directly), component_id (the
    smallest vec_id reachable, itself included) and kept (whether it is that
    vector). A vector without label, or null, zero or with null or non-finite
    components, links with nothing; so do vectors of different length. Equal
    vectors are compared once. Centres are fitted on up to ``fit_sample``
    vectors drawn by hash; every vector is assigned and compared.
    """
    spark = embeddings.sparkSession
    ready_for_checkpoints(spark)
    usable = (F.col("label").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
              & F.exists("embedding", lambda x: x != 0))
    vectors = embeddings.select("vec_id", "label", "embedding")
    classes = vectors.where(usable).groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = classes.withColumn("size", F.size("embedding")).checkpoint()

    large = [(r["label"], r["size"], r["count"]) for r in
             classes.groupBy("label", "size").count().where(F.col("count") > cell_size).collect()]
    centres = {}
    if large:
        share = min(1.0, fit_sample / sum(n for _, _, n in large))
        drawn = classes.where(F.pmod(F.xxhash64("first_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
        drawn = drawn.join(F.broadcast(spark.createDataFrame([x[:2] for x in large], classes.select("label", "size").schema)),
                           ["label", "size"]).select("label", "size", "embedding").toArrow()
        for label, size, count in large:
            own = drawn.filter((pa.compute.field("label") == label) & (pa.compute.field("size") == size))
            if len(own):
                centres[label, size] = spherical_kmeans(unit_rows(own["embedding"]), -(-count // cell_size))

    def assign(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = list(zip(table["label"].to_pylist(), table["size"].to_pylist()))
            for key in dict.fromkeys(keys):
                own = table.filter(pa.array([k == key for k in keys]))
                home, visits = np.zeros(len(own), int), np.ones((len(own), 1), bool)
                if key in centres:
                    home, visits = cells_to_visit(unit_rows(own["embedding"]), centres[key], threshold)
                row, cell = np.nonzero(visits)
                out = own.take(pa.array(row)).append_column("cell", pa.array(cell.astype(np.int32)))
                yield from out.append_column("at_home", pa.array(home[row] == cell)).to_batches()

    kept = classes.select("label", "size", "first_id", "copies", "embedding")
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema)
    placed = kept.mapInArrow(assign, f"{ddl}, cell int, at_home boolean").checkpoint()

    # Cells are compared block by block, so that no task holds more than two blocks.
    cell = ["label", "size", "cell"]
    blocks = placed.groupBy(cell).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("asking"),
        F.ceil(F.count_if("at_home") / block_size).cast("int").alias("living")).where("living > 0")
    placed = placed.join(blocks, cell)
    hashed = F.xxhash64("first_id")
    asking = placed.select("*", F.pmod(hashed, "asking").alias("q"),
                           F.explode(F.sequence(F.lit(0), F.col("living") - 1)).alias("m"), F.lit(True).alias("asks"))
    living = placed.where("at_home").select("*", F.explode(F.sequence(F.lit(0), F.col("asking") - 1)).alias("q"),
                                            F.pmod(hashed, "living").alias("m"), F.lit(False).alias("asks"))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids, copies, rows = table["first_id"].to_numpy(), table["copies"].to_numpy(), unit_rows(table["embedding"])
        near = rows[asks] @ rows[~asks].T >= threshold
        near &= ids[asks][:, None] != ids[~asks]
        links = near @ copies[~asks]
        a, b = np.nonzero(near)
        names, place = np.unique(np.concatenate([ids[asks], ids[~asks]]), return_inverse=True)
        root = merge_groups(np.arange(len(names)), place[: asks.sum()][a], place[asks.sum() :][b])
        counts = np.zeros(len(names), dtype=np.int64)
        counts[place[: asks.sum()]] = links
        some = (counts > 0) | (root != np.arange(len(names)))
        return pa.table({"a": names[some], "b": names[root[some]], "links": counts[some]})

    needed = ["first_id", "copies", "embedding", "asks", *cell, "q", "m"]
    found = asking.select(needed).unionByName(living.select(needed.copy())).groupBy(*cell, "q", "m").applyInArrow(
        compare, "a bigint, b bigint, links bigint").checkpoint()
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    named = classes.join(counts, F.col("first_id") == F.col("a"), "left").join(
        groups, F.col("first_id") == F.col("node"), "left").select(
        F.col("label").alias("of_label"), F.col("embedding").alias("of"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first_id").alias("component_id"))
    result = vectors.join(named, (F.col("label") == F.col("of_label")) & (F.col("embedding") == F.col("of")), "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.coalesce("component_id", "vec_id").alias("component_id"),
                         (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))
