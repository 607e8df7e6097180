"""Ranked lexical search: the documents that score highest for each query text.

A document is a vector of term impacts, which grow with a term's occurrences and
level off sooner in short documents; a query holds the weights of its terms. A
score is their inner product. Each task orders the vectors it holds by length
and cuts them into buckets. A bucket is skipped for a query if even its longest
vector cannot reach the query's worst kept score (Cauchy-Schwarz). Inside a
bucket, the query's heaviest terms bound every score; only documents whose bound
suffices are scored in full, in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.words import slices
from geomarts.session import materialize

# Terms are runs of ASCII letters and digits and of any characters beyond ASCII.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
# Characters of query texts answered by one pass over the documents.
BLOCK_CHARS = 20_000_000
# Vectors of one bucket.
BUCKET = 4096
# Share of a query's squared length that its focus terms hold.
FOCUS = 0.8
# Stands for a null document id, which comes after all others.
NO_ID = 2**63 - 1
# Allowance for rounding in the bounds, never in the scores.
SLACK = 1 - 1e-9


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a UTF-8 text; only A-Z are lower-cased."""
    return text.translate(_FOLD).split()


def _binary(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def document_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (terms, with repeats) and the ``terms`` of the vocabulary with their ``times``.

    Documents without any term are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, size = shared.value.get, len(shared.value)
        for batch in slices(batches):
            texts = list(map(terms_of, _binary(batch.column("text"))))
            n = np.array([len(t) for t in texts], dtype=np.int64)
            ids = np.concatenate([np.fromiter(map(get, t, repeat(-1)), np.int64, len(t)) for t in texts])
            rows = np.repeat(np.arange(len(n)), n)
            keys, times = np.unique((rows * size + ids)[ids >= 0], return_counts=True)
            ends = np.searchsorted(keys, np.arange(len(n) + 1) * size).astype(np.int32)
            columns = {
                "doc_id": batch.column("doc_id"),
                "n": pa.array(n),
                "terms": pa.ListArray.from_arrays(ends, pa.array((keys % max(size, 1)).astype(np.int32))),
                "times": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32))),
            }
            yield pa.record_batch(columns).filter(pa.array(n > 0))

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<int>")


@dataclass
class Query:
    """Terms by falling weight; the first ``focus`` hold most of the length, and ``rest`` is the length of the others."""

    terms: np.ndarray
    weights: np.ndarray
    focus: int
    rest: float
    length: float


def _query(counts: Counter[int], weight: dict[int, int]) -> Query | None:
    found = sorted(((n * weight[t], t) for t, n in counts.items() if weight.get(t)), reverse=True)
    if not found:
        return None
    weights = np.array([w for w, _ in found], dtype=np.int64)
    squares = np.cumsum(weights.astype(np.float64) ** 2)
    focus = int(np.searchsorted(squares, FOCUS * squares[-1])) + 1
    rest = math.sqrt(max(squares[-1] - squares[focus - 1], 0.0))
    return Query(np.array([t for _, t in found]), weights, focus, rest, math.sqrt(squares[-1]))


class Best:
    """The ``k`` best documents of a query so far: highest score, then lowest id."""

    def __init__(self, k: int):
        self.k = k
        self.ids = self.scores = np.zeros(0, dtype=np.int64)
        self.least = 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate((self.ids, ids)), np.concatenate((self.scores, scores))
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.k:
            self.least = int(self.scores[-1])


class Bucket:
    """Impact vectors of similar length, as postings ordered by term."""

    def __init__(self, ids: np.ndarray, squares: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.ids, self.squares = ids, squares
        self.rows, self.terms, self.impacts = rows[order], terms[order], impacts[order]
        self.longest = math.sqrt(squares.max())

    def _postings(self, query: Query, upto: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, impacts and query weights of the query's first ``upto`` terms."""
        terms = query.terms[:upto]
        start, end = np.searchsorted(self.terms, terms), np.searchsorted(self.terms, terms, side="right")
        at = np.concatenate([np.arange(a, b) for a, b in zip(start, end)])
        return self.rows[at], self.impacts[at], np.repeat(query.weights[:upto], end - start)

    def search(self, query: Query, best: Best) -> None:
        if query.length * self.longest < best.least * SLACK:
            return
        rows, impacts, weights = self._postings(query, query.focus)
        n = len(self.ids)
        known = np.bincount(rows, weights * impacts.astype(np.float64), n)
        used = np.bincount(rows, impacts.astype(np.float64) ** 2, n)
        bound = known + query.rest * np.sqrt(np.maximum(self.squares - used, 0.0) + 1.0)
        able = bound >= best.least * SLACK
        if not able.any():
            return
        rows, impacts, weights = self._postings(query, len(query.terms))
        mine = able[rows]
        scores = np.zeros(n, dtype=np.int64)
        np.add.at(scores, rows[mine], weights[mine] * impacts[mine])
        hits = np.flatnonzero(scores >= best.least)
        if len(hits):
            best.add(self.ids[hits], scores[hits])


def _buckets(batch: pa.RecordBatch, documents: int, total: int) -> Iterator[Bucket]:
    ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
    n = batch.column("n").to_numpy()
    lists = batch.column("terms")
    sizes = np.diff(lists.offsets.to_numpy())
    terms, times = lists.flatten().to_numpy(), batch.column("times").flatten().to_numpy().astype(np.int64)
    rows = np.repeat(np.arange(len(ids)), sizes)
    impacts = 1_000_000_000 * times // (1000 * times + 12 * (75 + 25 * n * documents // total)[rows])
    squares = np.bincount(rows, impacts.astype(np.float64) ** 2, len(ids))
    order = np.argsort(-squares, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    place = place[rows]
    for at in range(0, len(ids), BUCKET):
        here = order[at : at + BUCKET]
        mine = (place >= at) & (place < at + BUCKET)
        if mine.any():
            yield Bucket(ids[here], squares[here], place[mine] - at, terms[mine], impacts[mine])


def query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """Query ids and terms, as many at a time as one pass can answer.

    Rows with the same ``item_id`` are one query with the terms of all its different texts.
    """
    texts = queries.where("text IS NOT NULL").groupBy("item_id").agg(F.concat_ws("\n", F.array_sort(F.collect_set("text"))).alias("text"))
    blocks = 1 + (texts.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        yield [(r["item_id"], terms_of(r["text"].encode())) for r in rows]


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``.
    Ranks count from 1, the highest score first and equal scores by ``doc_id``, a
    null id last. Only scores above 0 count, so queries and documents without
    terms, null texts among them, are in no result. Repeated rows are documents
    of their own. Very long texts count in full. Other columns are ignored, and
    an empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    schema = "item_id bigint, doc_id bigint, score bigint"
    found = spark.createDataFrame([], schema)
    for block in query_blocks(queries):
        vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}))}
        if not vocabulary:
            continue
        counted = document_terms(docs, vocabulary).transform(materialize)
        documents, total = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
        spread = counted.select(F.explode("terms").alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("df")).collect()
        weight = {r["t"]: math.floor(1000 * math.log((2 * documents + 2) / (2 * r["df"] + 1))) for r in spread}
        asked = [(i, q) for i, terms in block if (q := _query(Counter(vocabulary[t] for t in terms), weight))]
        shared = spark.sparkContext.broadcast(asked)

        def search(batches: Iterator[pa.RecordBatch], shared=shared, documents=documents, total=total) -> Iterator[pa.RecordBatch]:
            best = [Best(k) for _ in shared.value]
            for batch in batches:
                for bucket in _buckets(batch, documents, total):
                    for (_, query), kept in zip(shared.value, best):
                        bucket.search(query, kept)
            for (item_id, _), kept in zip(shared.value, best):
                if len(kept.ids):
                    yield pa.record_batch(
                        {
                            "item_id": pa.array([item_id] * len(kept.ids), pa.int64()),
                            "doc_id": pa.array(kept.ids, mask=kept.ids == NO_ID),
                            "score": pa.array(kept.scores),
                        }
                    )

        found = found.unionByName(counted.mapInArrow(search, schema))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
