"""Near-duplicate documents by SimHash and a binary-trie join.

Each text becomes a 64-bit fingerprint. Fingerprints are then compared by
walking pairs of nodes of a binary trie together: a pair of nodes carries the
number of bits in which their paths differ and is dropped as soon as that
exceeds the budget. Any pair within the budget spends at most a quarter of it
in one of the four 16-bit quarters, so the walk is repeated with each quarter
leading, which prunes near the root.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwatch.llm.columns import join_by_id
from rentwatch.llm.components import connected_components, ready_for_checkpoints

SHINGLE_BLOCK = 1 << 16
NODE_SIZE = 8192
PAIR_BLOCK = 1 << 21


def text_fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> bytes:
    """64-bit SimHash (big-endian) of a UTF-8 text.

    A-Z are lower-cased, words are runs without ASCII white space, and each
    run of ``shingle_words`` words counts as often as it occurs. A shorter
    text is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    digest, join = xxhash.xxh64_digest, b" ".join
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, SHINGLE_BLOCK):
        block = words[start : min(start + SHINGLE_BLOCK, count) + shingle_words - 1]
        if len(words) <= shingle_words:
            hashes = digest(join(words), seed)
        else:
            hashes = b"".join([digest(join(s), seed) for s in zip(*(block[i:] for i in range(shingle_words)))])
        bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > count).tobytes()


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint BIGINT) of every document; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        raw = b"".join(text_fingerprint(t or b"", shingle_words) for t in texts.to_pylist())
        return pa.array(np.frombuffer(raw, dtype=">i8").astype(np.int64))

    return documents.select("doc_id", of(F.col("text").cast("binary")).alias("fingerprint"))


def merge_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Root of each item after joining the groups of every pair (a[i], b[i])."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return root
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(root, flat := root[root]):
            root = flat


def link_within(keys: np.ndarray, visiting: np.ndarray, depth: int, max_bits: int) -> np.ndarray:
    """Group of each fingerprint in one pair of trie nodes.

    ``keys`` are rotated fingerprints; visitors come from a neighbouring node
    and are compared with the residents only. Node pairs whose fingerprints
    are in one group already have nothing to add and are skipped, so a dense
    ball of near copies costs no comparison of all its pairs.
    """
    order = np.lexsort((keys, visiting))
    keys, homes = keys[order], int((~visiting).sum())
    root = np.arange(len(keys))
    first = max_bits // 4
    zero = lambda *values: tuple(np.array([v]) for v in values)
    stack = [(depth, zero(0, homes, 0, homes, 0))]
    if homes and homes < len(keys):
        stack.append((depth, zero(0, homes, homes, len(keys), 1)))
    bits = {}
    while stack:
        level, (a0, a1, b0, b1, spent) = stack.pop()
        changes = np.concatenate([[0], np.cumsum(root[1:] != root[:-1])])
        known = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (root[a0] == root[b0])
        leaf = ((a1 - a0) * (b1 - b0) <= 64) | (level == 64)
        if (ready := leaf & ~known).any():
            root = _compare(keys, root, a0[ready], a1[ready], b0[ready], b1[ready], max_bits)
        inner = ~leaf & ~known
        if not inner.any():
            continue
        a0, a1, b0, b1, spent = (x[inner] for x in (a0, a1, b0, b1, spent))
        if level not in bits:
            set_bits = (keys >> np.uint64(63 - level)) & np.uint64(1)
            bits[level] = np.concatenate([[0], np.cumsum(set_bits.astype(np.int64))])
        ones = bits[level]
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        itself = a0 == b0
        children = [np.concatenate(x) for x in zip(
            (a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1),
            tuple(x[~itself] for x in (am, a1, b0, bm, spent + 1)))]
        c0, c1, d0, d1, cost = children
        keep = (c0 < c1) & (d0 < d1) & (cost <= (first if level < 16 else max_bits))
        children = [x[keep] for x in children]
        for start in range(0, len(children[0]), PAIR_BLOCK // 16):
            stack.append((level + 1, tuple(x[start : start + PAIR_BLOCK // 16] for x in children)))
    out = np.empty_like(root)
    out[order] = order[root]
    return out


def _compare(keys, root, a0, a1, b0, b1, max_bits):
    """Join the groups of all fingerprints within ``max_bits`` in pairs of small nodes."""
    sizes = (a1 - a0) * (b1 - b0)
    ends = np.cumsum(sizes)
    total, start = int(ends[-1]), 0
    while start < total:
        stop = min(total, start + PAIR_BLOCK)
        at = np.arange(start, stop)
        node = np.searchsorted(ends, at, side="right")
        offset = at - (ends[node] - sizes[node])
        width = (b1 - b0)[node]
        a, b = a0[node] + offset // width, b0[node] + offset % width
        near = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
        root = merge_groups(root, a[near], b[near])
        start = stop
    return root


def fingerprint_links(classes: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs within ``max_bits`` do.

    ``classes`` has one row per distinct fingerprint with the smallest doc_id
    that has it (first_doc). Fingerprints are dealt over trie nodes deep
    enough to hold about NODE_SIZE of them; each node returns one link per
    fingerprint at most, never all pairs.
    """
    count = classes.count()
    depth = min(16, max(2, int(np.ceil(np.log2(max(1, count) / NODE_SIZE + 1)))))
    near = max_bits // 4
    if near > 1:
        raise ValueError("max_bits up to 7 is supported")

    def deal(batches):
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64)
            docs = batch.column("first_doc").to_numpy()
            for quarter in range(4):
                turn = np.uint64(16 * quarter)
                keys = (prints << turn) | (prints >> np.uint64(64 - 16 * quarter)) if quarter else prints
                node = (keys >> np.uint64(64 - depth)).astype(np.int64)
                for bit in range(-1, depth if near else 0):
                    here = np.ones(len(keys), bool) if bit < 0 else (node >> bit) & 1 == 1
                    home = node[here] if bit < 0 else node[here] - (1 << bit)
                    yield pa.RecordBatch.from_pydict({
                        "node": home + (quarter << depth), "fingerprint": keys[here].view(np.int64),
                        "doc": docs[here], "visiting": np.full(len(home), bit >= 0)})

    def link(table: pa.Table) -> pa.Table:
        docs = table.column("doc").to_numpy()
        keys = table.column("fingerprint").to_numpy().view(np.uint64)
        root = link_within(keys, table.column("visiting").to_numpy(), depth, max_bits)
        linked = root != np.arange(len(root))
        return pa.table({"a": docs[linked], "b": docs[root[linked]]})

    dealt = classes.select("fingerprint", "first_doc").mapInArrow(
        deal, "node bigint, fingerprint bigint, doc bigint, visiting boolean")
    return dealt.groupBy("node").applyInArrow(link, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits.

    Takes any table with doc_id (unique, not null) and text; returns one row
    per document: doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id reachable over links, its own included. Equal
    fingerprints are compared once. An empty table gives an empty result;
    further columns are ignored.
    """
    ready_for_checkpoints(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    groups = connected_components(fingerprint_links(classes, max_bits))
    named = classes.join(groups, F.col("first_doc") == F.col("node"), "left").select(
        F.col("fingerprint").alias("of"), F.coalesce("component", "first_doc").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("of")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents, all columns kept, without those near a document of smaller doc_id."""
    groups = near_duplicates(documents, shingle_words, max_bits)
    repeats = groups.where("doc_id <> component_id").select("doc_id")
    return join_by_id(documents, repeats, "left_anti").select(*documents.columns)
