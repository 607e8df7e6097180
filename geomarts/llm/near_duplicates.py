"""SimHash near-duplicates: fingerprints, a trie self-join, and groups of linked documents.

The join walks a binary trie of the distinct fingerprints against itself. It
descends into pairs of nodes, adds up the bits in which their paths differ, and
drops a pair once that exceeds the distance. If two fingerprints differ in at
most k bits, then either their first halves differ in at most k // 2 bits or
their second halves in at most (k - 1) // 2; so two walks, each starting with
one half and its smaller allowance, find every pair and prune early.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.common import filter_ids, slices
from geomarts.operators.graph import connected_components
from geomarts.session import materialize

BITS = 64
# Fingerprints of a subtree that one task joins.
LEAF = 32_768
# Pairs of fingerprints compared at once, and shingles hashed at once.
STEP = 1 << 19


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text: each bit is set if it is set in over half of the shingles' hashes.

    Shingles are ``words`` consecutive words, ASCII letters in lower case,
    joined by a space and hashed by XXH64 with seed 42. A shorter text is one
    shingle; a text without words has fingerprint zero.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(words, len(parts)) - 1 :]
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(ends), STEP):
        spans = zip(starts[at : at + STEP].tolist(), ends[at : at + STEP].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[i:j], 42) for i, j in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a bigint) of every document."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [fingerprint(t or b"", words) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            out = np.array(prints, dtype=np.uint64).view(np.int64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(out)})

    return docs.select("doc_id", "text").mapInArrow(digest, "doc_id bigint, fingerprint bigint")


def _roots(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels after adding the links ``a``-``b``; a label is the least index of its component."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, low, high = a[apart], b[apart], np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        np.minimum.at(labels, high, low)
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter
    return labels


def walk(left: np.ndarray, right: np.ndarray, distance: int, allowance: int) -> np.ndarray:
    """Component labels of the sorted fingerprints ``left`` followed by ``right``, linked across.

    Node pairs are ranges of the two arrays that share a path. A pair goes on
    to its children while its paths differ in at most ``allowance`` bits over
    the first half and ``distance`` bits in all, and is compared directly once
    few fingerprints are left under it.
    """
    labels = np.arange(len(left) + len(right))
    pairs = np.array([[0, len(left), 0, len(right), 0]], dtype=np.int64)
    stack = [(0, pairs)]
    while stack:
        bit, pairs = stack.pop()
        work = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = (work <= 64) | (bit == BITS)
        labels = _compare(labels, left, right, pairs[small], distance)
        pairs = pairs[~small]
        if not len(pairs):
            continue
        mask = np.uint64(1 << (BITS - 1 - bit))
        children = []
        splits = []
        for keys, lo, hi in ((left, pairs[:, 0], pairs[:, 1]), (right, pairs[:, 2], pairs[:, 3])):
            ones = np.concatenate(([0], np.cumsum((keys & mask) != 0)))
            splits.append(hi - (ones[hi] - ones[lo]))
        for x in (0, 1):
            for y in (0, 1):
                child = pairs.copy()
                child[:, 1 - x] = splits[0]
                child[:, 3 - y] = splits[1]
                child[:, 4] += x != y
                limit = allowance if bit < BITS // 2 else distance
                children.append(child[(child[:, 0] < child[:, 1]) & (child[:, 2] < child[:, 3]) & (child[:, 4] <= limit)])
        children = np.concatenate(children)
        stack += [(bit + 1, children[i : i + STEP // 8]) for i in range(0, len(children), STEP // 8)]
    return labels


def _compare(labels, left, right, pairs, distance):
    """Links all fingerprints under the node pairs that lie within the distance."""
    widths = pairs[:, 3] - pairs[:, 2]
    work = (pairs[:, 1] - pairs[:, 0]) * widths
    ends = np.cumsum(work)
    for at in range(0, int(ends[-1]) if len(ends) else 0, STEP):
        n = np.arange(at, min(at + STEP, ends[-1]))
        pair = np.searchsorted(ends, n, side="right")
        within = n - (ends[pair] - work[pair])
        a = pairs[pair, 0] + within // widths[pair]
        b = pairs[pair, 2] + within % widths[pair]
        apart = labels[a] != labels[len(left) + b]
        a, b = a[apart], b[apart]
        near = np.bitwise_count(left[a] ^ right[b]) <= distance
        labels = _roots(labels, a[near], len(left) + b[near])
    return labels


def links(classes: DataFrame, distance: int) -> DataFrame:
    """``a`` and ``b``: links that join all classes whose fingerprints differ in at most ``distance`` bits.

    ``classes`` has distinct ``fingerprint`` values and a ``first`` id each.
    The top levels of the trie are walked in Spark, over its nodes: a node's
    fingerprints travel together, in blocks of about ``LEAF``, to every node
    they may still match. Each pair of blocks is walked on its own and returns
    one link per connected fingerprint, not every pair, which keeps the
    components and stays linear.
    """
    depth = max(0, (classes.count() // LEAF).bit_length())
    found = None
    for turn, allowance in ((0, distance // 2), (BITS // 2, (distance - 1) // 2)):
        if allowance < 0:
            continue
        key = F.col("fingerprint")
        if turn:
            key = F.shiftleft("fingerprint", turn).bitwiseOR(F.shiftrightunsigned("fingerprint", BITS - turn))
        node = F.shiftrightunsigned("key", BITS - depth) if depth else F.lit(0).cast("bigint")
        nodes = classes.select("first", key.alias("key")).withColumn("node", node)
        sizes = nodes.groupBy("node").agg((1 + F.floor(F.count(F.lit(1)) / (2 * LEAF))).alias("parts"))
        blocks = (
            nodes.join(sizes, "node")
            .groupBy("node", F.pmod(F.xxhash64("key"), F.col("parts")).alias("part"))
            .agg(F.collect_list(F.struct("key", "first")).alias("block"))
        )
        flips = [sum(1 << b for b in bits) for k in range(min(allowance, depth) + 1) for bits in combinations(range(depth), k)]
        near = F.explode(F.array(*(F.col("node").bitwiseXOR(F.lit(m).cast("bigint")) for m in flips)))
        others = blocks.select(F.col("node").alias("other"), F.col("part").alias("other_part"), F.col("block").alias("other_block"))
        met = blocks.withColumn("other", near).join(others, "other")
        met = met.where("node < other OR node = other AND part <= other_part").select("block", "other_block")
        walked = met.mapInArrow(_walker(distance, allowance), "a bigint, b bigint")
        found = walked if found is None else found.unionByName(walked)
    return found


def _walker(distance: int, allowance: int):
    def unpack(block: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        keys = block.values.field("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        return keys[order], block.values.field("first").to_numpy()[order]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for mine, theirs in zip(batch.column("block"), batch.column("other_block")):
                (left, a), (right, b) = unpack(mine), unpack(theirs)
                labels = walk(left, right, distance, allowance)
                ids = np.concatenate((a, b))
                linked = np.flatnonzero(ids != ids[labels])
                yield pa.record_batch({"a": ids[linked], "b": ids[labels[linked]]})

    return join


def near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest id reachable over links. Null and
    wordless texts have fingerprint zero and are linked like any others.
    Repeated rows get the same result. A null id is never a component's id;
    its row takes the smallest id it is linked to, or null.
    """
    prints = fingerprints(docs, words).transform(materialize)
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).where("first IS NOT NULL")
    classes = classes.transform(materialize)
    groups = connected_components(links(classes, distance), "a", "b")
    named = classes.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id.

    Documents with a null id stay. Rows that repeat an id count as copies of
    one document, and one of them stays.
    """
    groups = near_duplicates(docs, words, distance).where("doc_id IS NOT NULL").transform(materialize)
    kept = filter_ids(docs, groups.where("doc_id != component_id").select("doc_id").distinct(), keep=False)
    repeated = groups.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = filter_ids(kept, repeated, keep=True).dropDuplicates(["doc_id"])
    return filter_ids(kept, repeated, keep=False).unionByName(once)
