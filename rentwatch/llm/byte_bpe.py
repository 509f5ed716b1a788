"""Byte-level BPE encoding and decoding of whole texts, long ones in parallel chunks.

A long text is cut into overlapping chunks that are encoded side by side. A
chunk may start in the middle of a pre-token, but where its pre-token
boundaries meet those of the chunk before, both agree from there on; the ids
are stitched at the first such boundary. Decoding concatenates raw bytes.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import per_text
from rentwatch.llm.words import SPLIT_PATTERN, rank_encoder, rank_encoding

PRE_TOKEN = regex.compile(SPLIT_PATTERN)
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


def encode_chunk(text: str, offset: int, overlap: int, last: bool, ids_of) -> dict:
    """Ids of one chunk, with the boundaries of its first and last ``overlap`` characters.

    ``bounds`` are positions in the whole text and ``at`` the number of ids
    before each. The end of a chunk cut from a longer text is no boundary.
    """
    ends = [0, *(pre_token.end() for pre_token in PRE_TOKEN.finditer(text))]
    marks = [end for end in ends if end <= overlap or end >= len(text) - overlap]
    parts = [ids_of(text[a:b]) for a, b in pairwise(marks)]
    at = [0, *accumulate(len(p) // 4 for p in parts)]
    stop = len(marks) if last else len(marks) - 1
    return {"bounds": [offset + m for m in marks[:stop]], "at": at[:stop], "ids": b"".join(parts)}


def stitch(chunks: list[dict]) -> bytes | None:
    """Ids of the whole text from its chunks in order; None when two neighbours never meet."""
    parts, begin = [], 0
    for left, right in pairwise(chunks):
        places = dict(zip(right["bounds"][1:], right["at"][1:]))
        meet = next(((a, places[b]) for b, a in zip(left["bounds"], left["at"]) if b in places and a >= begin), None)
        if meet is None:
            return None
        parts.append(left["ids"][4 * begin : 4 * meet[0]])
        begin = meet[1]
    return b"".join(parts) + chunks[-1]["ids"][4 * begin :]


def encode_texts(documents: DataFrame, ranks: bytes, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """doc_id and ids (packed, 4 bytes each) of every whole text, as the rank file's encoding gives them.

    Takes doc_id (unique, not null) and text; a null or empty text has no
    ids. Texts up to ``chunk_chars`` characters are encoded where they are
    read; only longer ones are dealt out in chunks and gathered again.
    """
    texts = documents.select("doc_id", "text")
    long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars

    def whole():
        encoder = rank_encoder(ranks)
        return lambda batch: pa.array([encoder.ids(text) for text in batch], pa.binary())

    def cut(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                for number, start in enumerate(range(0, len(text), chunk_chars)):
                    end = start + chunk_chars + OVERLAP_CHARS
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": [doc_id], "number": pa.array([number], pa.int32()), "offset": [start],
                        "last": [end >= len(text)], "chunk": [text[start:end]]})
                    if end >= len(text):
                        break

    def encode(batches):
        encoder = rank_encoder(ranks)
        for batch in batches:
            for row in batch.to_pylist():
                found = encode_chunk(row["chunk"], row["offset"], OVERLAP_CHARS, row["last"], encoder.ids)
                yield pa.RecordBatch.from_pylist([{**row, **found}], schema=encoded)

    encoded = pa.schema([("doc_id", pa.int64()), ("number", pa.int32()), ("offset", pa.int64()), ("chunk", pa.string()),
                         ("bounds", pa.list_(pa.int64())), ("at", pa.list_(pa.int64())), ("ids", pa.binary())])

    def gather(table: pa.Table) -> pa.Table:
        chunks = table.sort_by("number").to_pylist()
        ids = stitch(chunks)
        if ids is None:  # a pre-token longer than the overlap: encode the text in one piece
            ends = [c["offset"] for c in chunks[1:]] + [None]
            ids = rank_encoder(ranks).ids("".join(c["chunk"][: e and e - c["offset"]] for c, e in zip(chunks, ends)))
        return pa.table({"doc_id": [chunks[0]["doc_id"]], "ids": pa.array([ids], pa.binary())})

    short = texts.where(~long).select("doc_id", per_text(whole, "binary")(F.col("text")).alias("ids"))
    chunks = texts.where(long).mapInArrow(cut, "doc_id bigint, number int, offset bigint, last boolean, chunk string")
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    long_ids = chunks.repartition(tasks, "doc_id", "number").mapInArrow(
        encode, "doc_id bigint, number int, offset bigint, chunk string, bounds array<bigint>, at array<bigint>, ids binary")
    return short.unionByName(long_ids.groupBy("doc_id").applyInArrow(gather, "doc_id bigint, ids binary"))


def decode_ids(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """The tokens with a column bytes: the raw bytes that their ids stand for, concatenated."""

    @F.arrow_udf("binary")
    def decoded(ids: pa.Array) -> pa.Array:
        decode = rank_encoding(ranks).decode_bytes
        return pa.array([decode(np.frombuffer(i, dtype="<u4").tolist()) for i in ids.to_pylist()], pa.binary())

    return tokens.withColumn("bytes", decoded(F.col("ids")))


def with_round_trip(tokens: DataFrame, documents: DataFrame, ranks: bytes) -> DataFrame:
    """The tokens with a column round_trip: whether the ids decode to the UTF-8 bytes of the document's text.

    Both sides are compared by SHA-256, so neither texts nor decoded bytes
    leave their task. A null text counts as empty.
    """

    @F.arrow_udf("string")
    def digest(packed: pa.Array) -> pa.Array:
        decode = rank_encoding(ranks).decode_bytes
        return pa.array([sha256(decode(np.frombuffer(ids.as_py(), dtype="<u4").tolist())).hexdigest() for ids in packed], pa.string())

    wanted = documents.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("_wanted"))
    return tokens.withColumn("_decoded", digest(F.col("ids"))).join(wanted, "doc_id").withColumn(
        "round_trip", F.col("_decoded") == F.col("_wanted")).drop("_decoded", "_wanted")


def token_digests(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, n_tokens, and SHA-256 of the comma-joined decimal ids and of the bytes they decode to.

    Ids are decoded one text at a time, so that only digests leave the task.
    """

    @F.arrow_udf("ids_sha256 string, decoded_sha256 string")
    def digests(packed: pa.Array) -> pa.Array:
        encoding = rank_encoding(ranks)
        name = [str(i) for i in range(encoding.n_vocab)].__getitem__
        rows = []
        for ids in packed:
            ids = np.frombuffer(ids.as_py(), dtype="<u4").tolist()
            rows.append((sha256(",".join(map(name, ids)).encode()).hexdigest(), sha256(encoding.decode_bytes(ids)).hexdigest()))
        columns = list(zip(*rows)) or [(), ()]
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], names=["ids_sha256", "decoded_sha256"])

    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                         digests(F.col("ids")).alias("d")).select("doc_id", "n_tokens", "d.*")
