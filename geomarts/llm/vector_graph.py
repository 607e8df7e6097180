"""Approximate nearest neighbours by directed graphs with robust pruning.

Vectors are dealt into shards by hash. In each shard, vectors are linked into a
graph a group at a time: a greedy search through the graph built so far proposes
a vector's neighbours, and pruning keeps an edge only if no kept neighbour is
clearly closer to its end, which leaves edges in many directions. A query is
answered by a beam search in every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.session import materialize

# Vectors of one shard.
SHARD = 8192
# Edges kept by pruning, and edges a vector may gather before it is pruned again.
DEGREE, FULL = 32, 48
# How much closer to a kept neighbour an edge's end must be for the edge to go.
ALPHA = 1.2
# Vectors kept on the way by searches for neighbours and for answers.
BUILD_BEAM, SEARCH_BEAM = 64, 96
# Beam entries expanded at once, and searches run side by side.
EXPAND, GROUP = 4, 512
# Queries sent to every task at once.
QUERIES = 100_000


def _pad(rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted row numbers: how many each of ``size`` rows has, and each entry's place in its row."""
    counts = np.bincount(rows, minlength=size)
    return counts, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


class Graph:
    """Vectors of one shard with their edges; -1 fills unused places."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors = vectors
        self.squares = np.einsum("nd,nd->n", vectors, vectors)
        self.edges = np.full((len(vectors), FULL), -1, dtype=np.int32) if edges is None else edges
        self.entry = 0

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and squared distances of the ``beam`` vectors nearest to each query that the search met."""
        n = len(queries)
        own = np.einsum("nd,nd->n", queries, queries)
        ids = np.full((n, beam), -1, dtype=np.int32)
        far = np.full((n, beam), np.inf, dtype=np.float32)
        open_ = np.zeros((n, beam), dtype=bool)
        seen = np.zeros((n, len(self.vectors)), dtype=bool)
        ids[:, 0], open_[:, 0], seen[:, self.entry] = self.entry, True, True
        far[:, 0] = ((queries - self.vectors[self.entry]) ** 2).sum(axis=1)
        every = np.arange(n)[:, None]
        while True:
            rows = np.flatnonzero(open_.any(axis=1))
            if not len(rows):
                return ids, far
            at = np.argsort(~open_[rows], axis=1, kind="stable")[:, :EXPAND]
            here = rows[:, None]
            near = np.where(open_[here, at][:, :, None], self.edges[ids[here, at]], -1).reshape(len(rows), -1)
            open_[here, at] = False
            near.sort(axis=1)
            new = near >= 0
            new[:, 1:] &= near[:, 1:] != near[:, :-1]
            r, c = np.nonzero(new)
            found, r = near[r, c], rows[r]
            fresh = ~seen[r, found]
            found, r = found[fresh], r[fresh]
            if not len(found):
                continue
            seen[r, found] = True
            d = own[r] + self.squares[found] - 2 * np.einsum("nd,nd->n", self.vectors[found], queries[r])
            counts, place = _pad(r, n)
            more_ids = np.full((n, counts.max()), -1, dtype=np.int32)
            more_far = np.full(more_ids.shape, np.inf, dtype=np.float32)
            more_ids[r, place], more_far[r, place] = found, d
            all_far = np.concatenate((far, more_far), axis=1)
            order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
            far = all_far[every, order]
            ids = np.concatenate((ids, more_ids), axis=1)[every, order]
            open_ = np.concatenate((open_, more_ids >= 0), axis=1)[every, order]

    def _prune(self, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """``DEGREE`` of the candidates of each row, nearest first, passing over those near to a kept one."""
        order = np.argsort(far, axis=1, kind="stable")[:, : 2 * FULL]
        near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
        x, squares = self.vectors[near], self.squares[near]
        between = squares[:, :, None] + squares[:, None, :] - 2 * (x @ x.transpose(0, 2, 1))
        alive, kept = np.isfinite(far), np.zeros(near.shape, dtype=bool)
        for i in range(near.shape[1]):
            keep = alive[:, i] & (kept.sum(axis=1) < DEGREE)
            kept[:, i] = keep
            alive &= ~(keep[:, None] & (ALPHA**2 * between[:, i] <= far))
        out = np.full((len(near), FULL), -1, dtype=np.int32)
        rows, at = np.nonzero(kept)
        out[rows, _pad(rows, len(near))[1]] = near[rows, at]
        return out

    def _link_back(self, sources: np.ndarray) -> None:
        """Adds the reverse of the sources' edges, pruning vectors that have gathered too many."""
        edges = self.edges[sources]
        r, c = np.nonzero(edges >= 0)
        ends, starts = edges[r, c], sources[r]
        order = np.argsort(ends, kind="stable")
        ends, starts = ends[order], starts[order]
        nodes, rows = np.unique(ends, return_inverse=True)
        counts, place = _pad(rows, len(nodes))
        has = (self.edges[nodes] >= 0).sum(axis=1)
        wide = np.full((len(nodes), FULL + counts.max()), -1, dtype=np.int32)
        wide[:, :FULL] = self.edges[nodes]
        wide[rows, has[rows] + place] = starts
        over = has + counts > FULL
        self.edges[nodes[~over]] = wide[~over, :FULL]
        for some in np.array_split(np.flatnonzero(over), 1 + over.sum() // GROUP):
            if len(some):
                near, me = wide[some], nodes[some]
                dots = np.einsum("nkd,nd->nk", self.vectors[near], self.vectors[me])
                far = np.where(near >= 0, self.squares[near] + self.squares[me][:, None] - 2 * dots, np.inf)
                self.edges[me] = self._prune(near, far)

    def build(self) -> Graph:
        """Links all vectors, in groups that grow with the graph."""
        done = 1
        while done < len(self.vectors):
            group = np.arange(done, min(done + min(done, GROUP), len(self.vectors)))
            self.edges[group] = self._prune(*self.search(self.vectors[group], BUILD_BEAM))
            self._link_back(group)
            done += len(group)
        return self


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors that have a direction: not null or zero, and finite throughout."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as rows."""
    return column.flatten().to_numpy().reshape(len(column), -1)


def build_graphs(vectors: DataFrame) -> DataFrame:
    """One row per shard: its ``ids``, ``vectors`` and ``edges``, for vectors with distinct values.

    Vectors of different lengths are never compared and have shards of their own.
    """
    shards = 1 + vectors.count() // SHARD

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        table = table.take(pa.array(np.unique(table.column("vec_id").to_numpy(), return_index=True)[1]))
        matrix = _matrix(table.column("embedding").combine_chunks())
        edges = Graph(matrix.astype(np.float32)).build().edges
        return pa.table(
            {
                "width": pa.array([matrix.shape[1]], pa.int32()),
                "ids": pa.array([table.column("vec_id").to_numpy()], pa.list_(pa.int64())),
                "vectors": pa.array([matrix.astype(np.float64).tobytes()], pa.binary()),
                "edges": pa.array([edges.tobytes()], pa.binary()),
            }
        )

    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    rows = vectors.select("vec_id", "embedding", F.size("embedding").alias("width"), shard)
    return rows.groupBy("width", "shard").applyInArrow(link, "width int, ids array<bigint>, vectors binary, edges binary")


def search_graphs(graphs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and Euclidean distance ``score`` of the ``k`` nearest in every shard."""
    schema = "query_id bigint, vec_id bigint, score double"
    found = queries.sparkSession.createDataFrame([], schema)
    blocks = 1 + queries.count() // QUERIES
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = queries.sparkSession.sparkContext.broadcast(rows)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked = shared.value.combine_chunks()
            widths = np.array([len(v) for v in asked.column("embedding")]) if len(asked) else np.zeros(0)
            for batch in batches:
                for width, ids, vectors, edges in zip(*batch.columns):
                    ids = ids.values.to_numpy()
                    exact = np.frombuffer(vectors.as_py()).reshape(len(ids), -1)
                    graph = Graph(exact.astype(np.float32), np.frombuffer(edges.as_py(), dtype=np.int32).reshape(len(ids), -1))
                    mine = np.flatnonzero(widths == width.as_py())
                    for at in range(0, len(mine), GROUP):
                        part = asked.take(pa.array(mine[at : at + GROUP]))
                        points = _matrix(part.column("embedding").combine_chunks()).astype(np.float64)
                        near = graph.search(points.astype(np.float32), max(SEARCH_BEAM, 2 * k))[0][:, : 2 * k]
                        score = np.sqrt(((exact[near] - points[:, None]) ** 2).sum(axis=2))
                        score[near < 0] = np.inf
                        order = np.argsort(score, axis=1, kind="stable")[:, :k]
                        near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
                        r, c = np.nonzero(np.isfinite(score))
                        names = part.column("vec_id").to_numpy()
                        yield pa.record_batch({"query_id": names[r], "vec_id": ids[near[r, c]], "score": score[r, c]})

        found = found.unionByName(graphs.select("width", "ids", "vectors", "edges").mapInArrow(search, schema))
    return found


def nearest_vectors(vectors: DataFrame, asking: str, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``k`` nearest other rows found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are the rows for which
    the SQL condition ``asking`` on ``vec_id`` holds. ``score`` is the Euclidean
    distance; equal distances are ranked by ``vec_id``. The search is
    approximate: a near row may be missed, but scores are exact. Vectors that
    are null, empty or zero or hold a null or non-finite number take no part,
    nor does a null ``vec_id``. Other columns are ignored, and an empty table
    gives an empty result.

    Equal vectors are one point of the graph, so copies never crowd out other
    neighbours; of each, the ``k + 1`` smallest ids can be in a result. Repeated
    rows count once.
    """
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    points = (
        usable_vectors(vectors)
        .withColumn("copy", F.dense_rank().over(copies))
        .where(F.col("copy") <= k + 1)
        .withColumn("point", F.first("vec_id").over(copies))
        .transform(materialize)
    )
    graphs = build_graphs(points.where("copy = 1").select("vec_id", "embedding")).transform(materialize)
    queries = usable_vectors(vectors).where(asking).distinct()
    near = search_graphs(graphs, queries, k + 1).withColumnRenamed("vec_id", "point")
    nearest = Window.partitionBy("query_id").orderBy("score", "point")
    near = near.withColumn("_place", F.row_number().over(nearest)).where(F.col("_place") <= k + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        near.join(points.select("point", "vec_id").distinct(), "point")
        .where("vec_id != query_id")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
