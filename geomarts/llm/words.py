"""Words of texts: counting them over a corpus, and scoring texts word by word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.llm.common import texts

LETTERS = re.compile(r"[^\W\d_]+")

# Distinct words one task counts or remembers before it passes them on or
# forgets them; this bounds its memory, not what it counts.
MEMORY = 400_000
# Words and texts handled at once.
STEP = 200_000
ROWS = 256


def words_of(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    return LETTERS.findall(text.lower())


def count_words(docs: DataFrame) -> DataFrame:
    """``group``, ``word``, ``n`` over the texts of each ``group`` (any integer).

    Tasks add up their own counts first, so frequent words cross the shuffle
    about once per task, whatever group they are in.
    """

    def flush(counts: dict[int, Counter]) -> Iterator[pa.RecordBatch]:
        for group, seen in counts.items():
            yield pa.record_batch(
                {
                    "group": pa.array([group] * len(seen), pa.int32()),
                    "word": pa.array(list(seen), pa.string()),
                    "n": pa.array(list(seen.values()), pa.int64()),
                }
            )
        counts.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {}
        for batch in batches:
            for text, group in zip(texts(batch.column("text")), batch.column("group").to_pylist()):
                counts.setdefault(group, Counter()).update(words_of(text))
                if sum(map(len, counts.values())) > MEMORY:
                    yield from flush(counts)
        yield from flush(counts)

    counted = docs.select("text", "group").mapInArrow(count, "group int, word string, n bigint")
    return counted.groupBy("group", "word").agg(F.sum("n").alias("n"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to hold their texts as lists of words."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


class WordScores:
    """Sums a per-word score vector over texts, remembering the words seen lately.

    ``score`` maps a list of words to an array with one row per word.
    """

    def __init__(self, score: Callable[[list[str]], np.ndarray], width: int):
        self.score = score
        self.rows: dict[str, int] = {}
        self.table = np.zeros((MEMORY + STEP, width), dtype=np.float64)

    def _learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.rows]
        if len(self.rows) + len(new) > len(self.table):
            self.rows.clear()
            new = list(words)
        if new:
            at = len(self.rows)
            self.table[at : at + len(new)] = self.score(new)
            self.rows.update(zip(new, range(at, at + len(new))))

    def totals(self, documents: list[list[str]]) -> np.ndarray:
        """One row per document: the sum over its words."""
        out = np.zeros((len(documents), self.table.shape[1]))
        parts = [(i, words[k : k + STEP]) for i, words in enumerate(documents) for k in range(0, len(words), STEP)]
        at = 0
        while at < len(parts):
            end, n = at, 0
            while end < len(parts) and (end == at or n + len(parts[end][1]) <= STEP):
                n += len(parts[end][1])
                end += 1
            self._learn(set().union(*(words for _, words in parts[at:end])))
            look = self.rows.__getitem__
            for i, words in parts[at:end]:
                out[i] += self.table[list(map(look, words))].sum(axis=0)
            at = end
        return out


_latest: dict[str, WordScores] = {}


def worker_scores(key: str, make: Callable[[], WordScores]) -> WordScores:
    """The scores of the model named ``key``, kept by the worker from task to task until another is asked for."""
    if key not in _latest:
        _latest.clear()
        _latest[key] = make()
    return _latest[key]
