"""Benchmark decontamination: which documents repeat a test item?

Test items are indexed for BM25, as weights relative to an item's own full
score. Every passage of every document is a query. Block-max WAND skips the
items that cannot reach the threshold, and each item that does is verified: its
five-word shingles and the words of its answer must occur in the passage.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.common import texts

WORD = re.compile(r"\w+")
# Words of test items indexed and sent to every task at once.
BLOCK_WORDS = 500_000
# Share of an item's own BM25 score that makes it a candidate.
CANDIDATE = 0.6
SHINGLE = 5
K1, B = 1.2, 0.75
# Postings under one upper bound.
POSTINGS = 16


@dataclass
class Item:
    item_id: int
    words: list[str]
    shingles: set[tuple[str, ...]] = field(default_factory=set)
    answer: set[str] = field(default_factory=set)


def _item(item_id: int, text: str) -> Item | None:
    """The answer is the last sentence of an item with several, else all of it."""
    words = WORD.findall(text.lower())
    if not words:
        return None
    n = min(SHINGLE, len(words))
    sentences = [s for s in re.split(r"[.?!\n]+", text.lower()) if WORD.search(s)]
    answer = set(WORD.findall(sentences[-1]))
    return Item(item_id, words, {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}, answer)


class Index:
    """Postings of test items by word, in blocks that know their largest weight."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.longest = max(len(i.words) for i in items)
        mean = sum(len(i.words) for i in items) / len(items)
        spread = Counter(w for i in items for w in set(i.words))
        self.words = {w: k for k, w in enumerate(spread)}
        postings = defaultdict(list)
        for at, item in enumerate(items):
            norm = K1 * (1 - B + B * len(item.words) / mean)
            weights = {
                w: math.log(1 + (len(items) - spread[w] + 0.5) / (spread[w] + 0.5)) * n * (K1 + 1) / (n + norm)
                for w, n in Counter(item.words).items()
            }
            whole = sum(weights.values())
            for w, weight in weights.items():
                postings[self.words[w]].append((at, weight / whole))
        self.ids = {w: [at for at, _ in p] for w, p in postings.items()}
        self.weights = {w: [x for _, x in p] for w, p in postings.items()}
        self.block_max = {w: [max(x[k : k + POSTINGS]) for k in range(0, len(x), POSTINGS)] for w, x in self.weights.items()}
        self.bound = [max(self.weights[w]) for w in range(len(self.words))]
        self._split_words()

    def _split_words(self) -> None:
        """Sets the most common words apart, as many as leave every item half the threshold to its other words.

        An item's share in common words is then known in advance, and only the
        telling words of a passage have to be added up to rule the item out.
        """
        self.common = np.zeros(len(self.items))
        words = sorted(self.ids, key=lambda w: -len(self.ids[w]))
        for n, w in enumerate(words):
            share = self.common[self.ids[w]] + self.weights[w]
            if share.max() > CANDIDATE / 2:
                break
            self.common[self.ids[w]] = share
        else:
            n = len(words)
        telling = words[n:]
        # Postings of the telling words in a row; the last entry stands for all other words, which have none.
        self.row = np.full(len(self.words) + 1, len(telling), dtype=np.int64)
        self.row[telling] = np.arange(len(telling))
        self.sizes = np.array([*(len(self.ids[w]) for w in telling), 0])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat_ids = np.array([i for w in telling for i in self.ids[w]], dtype=np.int64)
        self.flat_weights = np.array([x for w in telling for x in self.weights[w]])

    def promising(self, ids: np.ndarray) -> np.ndarray:
        """Passages of a document in which some item may reach the threshold."""
        last = max(len(ids) - self.longest - 1, 0) // self.longest
        rows = self.row[ids]
        at = np.flatnonzero(self.sizes[rows])
        sizes = self.sizes[rows[at]]
        if not len(at):
            return at
        k = np.repeat(self.starts[rows[at]] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        passage = np.repeat(at // self.longest, sizes)
        keys = np.concatenate((passage, passage - 1)) * len(self.items) + np.tile(self.flat_ids[k], 2)
        weights = np.tile(self.flat_weights[k], 2)
        keys, where = np.unique(keys, return_inverse=True)
        passages, items = np.divmod(keys, len(self.items))
        enough = np.bincount(where, weights) + self.common[items] >= CANDIDATE - 1e-9
        return np.unique(passages[enough & (passages >= 0) & (passages <= last)])

    def search(self, words: list[int], threshold: float) -> list[int]:
        """All items whose share of their own score in the query reaches the threshold (block-max WAND)."""
        found = []
        cursors = [[self.ids[w][0], w, 0] for w in words]
        while cursors:
            cursors.sort()
            total, pivot = 0.0, -1
            for k, (_, w, _) in enumerate(cursors):
                total += self.bound[w]
                if total >= threshold:
                    pivot = k
                    break
            if pivot < 0:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            to = item
            if cursors[0][0] == item:
                here = cursors[: pivot + 1]
                if sum(self.block_max[w][at // POSTINGS] for _, w, at in here) >= threshold:
                    if sum(self.weights[w][at] for _, w, at in here) >= threshold:
                        found.append(item)
                to = item + 1
            ahead = []
            for cursor in cursors:
                at, w, k = cursor
                ids = self.ids[w]
                while k < len(ids) and ids[k] < to:
                    k += 1
                if k < len(ids):
                    ahead.append([ids[k], w, k])
            cursors = ahead
        return found

    def matches(self, text: str, similarity: float) -> Iterator[tuple[int, float, float]]:
        """``(item_id, overlap, answer_overlap)`` of the verified items of a document.

        Passages are twice as long as the longest item and overlap by half, so
        that any copy of an item lies within one of them.
        """
        words = WORD.findall(text.lower())
        look = self.words.get
        ids = np.array([look(w, -1) for w in words], dtype=np.int64)
        best: dict[int, tuple[float, float]] = {}
        for passage_at in self.promising(ids):
            start, end = int(passage_at) * self.longest, (int(passage_at) + 2) * self.longest
            query = np.unique(ids[start:end])
            query = query[query >= 0]
            passage = words[start:end]
            for k in self.search(query.tolist(), CANDIDATE):
                item = self.items[k]
                n = min(SHINGLE, len(item.words))
                seen = item.shingles.intersection(zip(*(passage[i:] for i in range(n))))
                overlap = len(seen) / len(item.shingles)
                answer = len(item.answer.intersection(passage)) / len(item.answer)
                if overlap >= similarity and answer >= similarity:
                    best[item.item_id] = max(best.get(item.item_id, (0.0, 0.0)), (overlap, answer))
        for item_id, (overlap, answer) in best.items():
            yield item_id, overlap, answer


def item_blocks(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes over all test items, each small enough to send to every task.

    Items without words are left out, and repeated rows are indexed once.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    total = items.agg(F.sum(F.size(F.split("text", r"\W+")))).first()[0] or 0
    blocks = 1 + total // BLOCK_WORDS
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        found = [item for r in rows if (item := _item(r["item_id"], r["text"]))]
        if found:
            yield Index(found)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``overlap`` and ``answer_overlap`` of every document and test item it repeats.

    ``overlap`` is the share of the item's five-word shingles found in one
    passage, ``answer_overlap`` that of its answer's words; both reach
    ``similarity``. Case and punctuation do not matter. Null and empty texts
    match nothing; repeated rows each give their matches; other columns are
    ignored. No test items give an empty result.
    """
    schema = "doc_id bigint, item_id bigint, overlap double, answer_overlap double"
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_blocks(benchmark):
        found = found.unionByName(docs.mapInArrow(_matcher(docs, index, similarity), schema))
    return found


def _matcher(docs: DataFrame, index: Index, similarity: float):
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (doc_id, *m)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text")))
                for m in shared.value.matches(text, similarity)
            ]
            if rows:
                doc_ids, item_ids, overlaps, answers = zip(*rows)
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "item_id": pa.array(item_ids, pa.int64()),
                        "overlap": pa.array(overlaps, pa.float64()),
                        "answer_overlap": pa.array(answers, pa.float64()),
                    }
                )

    return match


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that repeat no test item, with all their columns."""
    for index in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = [next(shared.value.matches(t, similarity), None) is None for t in texts(batch.column("text"))]
                yield batch.filter(pa.array(keep, pa.bool_()))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
