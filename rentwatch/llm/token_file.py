"""Token ids of a corpus as a table of compressed byte planes.

The ids of whole documents, each closed by an end id, are gathered into
chunks in ascending doc_id order. A chunk is cut into fixed-size blocks; each
block is transposed into its byte planes (all lowest bytes, all second bytes,
and so on), where the rarely used high bytes compress well, and each plane is
compressed by itself. A chunk's row is also its index entry: where it starts,
which documents it holds and how many ids each has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwatch.llm.columns import use_small_batches
from rentwatch.llm.words import vocabulary_encoder

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 19
CHUNK_ROW = "part int, first_id bigint, doc_ids array<bigint>, lengths array<bigint>, planes array<binary>"


def to_planes(ids: np.ndarray) -> list[bytes]:
    """Compressed byte planes of unsigned 32-bit ids, four per block of BLOCK_IDS."""
    pack = zstandard.ZstdCompressor(level=3).compress
    blocks = (ids[i : i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS))
    return [pack(plane.tobytes()) for block in blocks for plane in block.astype("<u4").view(np.uint8).reshape(-1, 4).T]


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that to_planes() packed."""
    unpack = zstandard.ZstdDecompressor().decompress
    bytes_of = [np.frombuffer(unpack(plane), dtype=np.uint8) for plane in planes]
    blocks = [np.stack(bytes_of[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(bytes_of), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, dtype="<u4")


def write_token_file(documents: DataFrame, path: str, tokenizer: bytes, end_id: int = 0, parts: int | None = None) -> None:
    """Encode every whole text and write the ids to a new folder ``path``.

    ``documents`` has doc_id (unique, not null) and text; a null text is
    empty, so only its end id is written. ``tokenizer`` is the content of a
    tokenizer definition. ``parts`` ranges of doc_id are written side by
    side, by default as many as there are shuffle partitions.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def chunks(batches):
        encoder, part, first = vocabulary_encoder(tokenizer), TaskContext.get().partitionId(), 0
        docs, lengths, ids, held = [], [], [], 0

        def row():
            packed = to_planes(np.frombuffer(b"".join(ids), dtype="<u4"))
            return pa.RecordBatch.from_pylist(
                [{"part": part, "first_id": first, "doc_ids": docs, "lengths": lengths, "planes": packed}],
                schema=pa.schema([("part", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                  ("lengths", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                own = encoder.ids(text.as_py() or "") + end
                docs.append(doc_id)
                lengths.append(len(own) // 4)
                ids.append(own)
                held += lengths[-1]
                if held >= CHUNK_IDS:
                    yield row()
                    docs, lengths, ids, first, held = [], [], [], first + held, 0
        if docs:
            yield row()

    use_small_batches(documents.sparkSession)
    parts = parts or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(chunks, CHUNK_ROW).write.option("compression", "uncompressed").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token file: doc_id, start (ids before it), n_tokens and ids (packed, 4 bytes each)."""
    rows = spark.read.schema(CHUNK_ROW).parquet(path)
    sizes = rows.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)).alias("ids"))
    before, starts = 0, []
    for part, ids in sorted(sizes.collect()):  # one small row per written part
        starts.append((part, before))
        before += ids

    def documents(batches):
        for batch in batches:
            for chunk in batch.to_pylist():
                ids = from_planes(chunk["planes"])
                ends = np.cumsum(chunk["lengths"])
                begins = ends - chunk["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([chunk["part"]] * len(ends), pa.int32()), "doc_id": pa.array(chunk["doc_ids"], pa.int64()),
                    "first": pa.array(begins + chunk["first_id"]), "n_tokens": pa.array(chunk["lengths"], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begins, ends)], pa.binary())})

    found = rows.mapInArrow(documents, "part int, doc_id bigint, first bigint, n_tokens bigint, ids binary")
    offsets = spark.createDataFrame(starts, "part int, before bigint")
    return found.join(F.broadcast(offsets), "part").select("doc_id", (F.col("first") + F.col("before")).alias("start"),
                                                           "n_tokens", "ids")


def token_checksums(tokens: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (unsigned CRC-32 of the packed ids)."""
    return tokens.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
