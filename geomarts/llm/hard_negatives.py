"""Hard-negative mining: rows of another label that look almost as similar as true matches.

Candidates are stored as Parquet blocks along a Hilbert curve, so that a block
holds vectors of one region and its least and greatest value per dimension say
what it can contain. Interval arithmetic turns these zone maps into bounds on an
anchor's scores, which choose the blocks that are read: first those that may hold
one of its best matches, then those that reach into its windows for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.common import MAX_BROADCAST_ROWS
from geomarts.session import materialize, new_folder

# Rows of a block, and anchors sent to every task at once.
BLOCK, ANCHORS = 1024, 100_000
# Anchors scored at once.
GROUP = 1024
# Bits per dimension that place a vector on the Hilbert curve.
BITS = 2

BLOCKS = (
    "block bigint, width int, low array<double>, high array<double>, labels array<bigint>, "
    "ids array<bigint>, row_labels array<bigint>, vectors binary, anchors array<boolean>"
)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions of grid cells (rows of whole numbers below ``2 ** bits``) on the Hilbert curve, as bytes that sort alike.

    From the highest bit down, each dimension's bit says how the part of the
    curve inside its half is turned: mirrored in the first dimension, or with
    the first dimension exchanged for this one. Undoing these turns and taking
    the Gray code of the remaining bits gives the position.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(x)):
            turned = (x[0] ^ x[i]) & below
            mirrored = (x[i] >> bit) & 1 == 1
            x[i] ^= np.where(mirrored, 0, turned)
            x[0] ^= np.where(mirrored, below, turned)
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    planes = [(x >> bit) & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)


def _rows(vectors: DataFrame, anchors: str, scale: int) -> DataFrame:
    """Rows that take part, with whole-number components ``v``, their ``width`` and whether they are anchors."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    return vectors.where(usable).select(
        "vec_id",
        F.col("label").cast("bigint").alias("label"),
        whole.alias("v"),
        F.size("embedding").alias("width"),
        F.coalesce(F.expr(anchors), F.lit(False)).alias("anchor"),
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def write_blocks(rows: DataFrame, path: str) -> DataFrame:
    """The rows as blocks along the Hilbert curve, written to ``path`` and read back.

    Equal vectors are spread by id, so a large group of copies fills many blocks.
    Repeated rows lie next to each other there, and one of them stays.
    """
    reach = rows.agg(F.max(F.array_max(F.transform("v", F.abs)))).first()[0] or 1.0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                cells = (_matrix(part.column("v")) / reach + 1) / 2 * (1 << BITS)
                keys = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1), BITS)
                yield pa.record_batch([*part.columns, pa.array([k.tobytes() for k in keys], pa.binary())], [*part.schema.names, "key"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, last = TaskContext.get().partitionId() << 33, None
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            repeated = np.diff(ids, prepend=ids[:1] - 1 if last is None else last) == 0
            batch, last = batch.filter(pa.array(~repeated)), ids[-1:]
            if not len(batch):
                continue
            widths = batch.column("width").to_numpy()
            ends = [*(np.flatnonzero(np.diff(widths)) + 1), len(widths)]
            start = 0
            for end in ends:
                for at in range(start, end, BLOCK):
                    part = batch.slice(at, min(BLOCK, end - at)).sort_by("vec_id")
                    v, labels = _matrix(part.column("v")), part.column("label").to_numpy()
                    yield pa.record_batch(
                        {
                            "block": pa.array([number]),
                            "width": pa.array([v.shape[1]], pa.int32()),
                            "low": pa.array([v.min(axis=0)]),
                            "high": pa.array([v.max(axis=0)]),
                            "labels": pa.array([np.unique(labels)]),
                            "ids": pa.array([part.column("vec_id").to_numpy()]),
                            "row_labels": pa.array([labels]),
                            "vectors": pa.array([v.tobytes()], pa.binary()),
                            "anchors": pa.array([part.column("anchor").to_numpy(zero_copy_only=False)]),
                        }
                    )
                    number += 1
                start = end

    fields = "vec_id bigint, label bigint, v array<double>, width int, anchor boolean, key binary"
    along = ("width", "key", F.xxhash64("vec_id"))
    placed = rows.mapInArrow(place, fields).repartitionByRange(*along).sortWithinPartitions(*along)
    placed.mapInArrow(fill, BLOCKS).write.option("parquet.block.size", 1 << 23).parquet(path)
    return rows.sparkSession.read.schema(BLOCKS).parquet(path)


class Anchors:
    """Anchors of one width with their labels, and ``least``, the lowest score of use to each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, least: np.ndarray):
        self.ids, self.labels, self.vectors, self.least = ids, labels, vectors, least

    def bounds(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that each anchor can have with a vector between ``low`` and ``high``."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return up @ low + down @ high, up @ high + down @ low


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row, place among the row's best, column and score of the ``k`` highest scores of each row, the first columns on equal scores; -inf never counts."""
    n = scores.shape[1]
    ranked = scores * n + np.arange(n - 1, -1, -1)
    if n > k:
        at = np.argpartition(-ranked, k - 1, axis=1)[:, :k]
    else:
        at = np.broadcast_to(np.arange(n), scores.shape)
    found = np.take_along_axis(scores, at, 1)
    r, c = np.nonzero(np.isfinite(found))
    return r, c, at[r, c], found[r, c]


def _matches(anchors: np.ndarray, anchor_labels: np.ndarray, anchor_ids: np.ndarray, ids, labels, v) -> np.ndarray:
    """Scores of other rows of the anchors' labels; -inf for all others."""
    scores = anchors @ v.T
    scores[(anchor_labels[:, None] != labels) | (anchor_ids[:, None] == ids)] = -np.inf
    return scores


class Bar:
    """The ``k`` best scores that a task has met for each of its questions; a lower score is of no use."""

    def __init__(self, least: np.ndarray, k: int):
        self.tops = np.repeat(least[:, None], k, axis=1)

    def useful(self, some: slice, r: np.ndarray, c: np.ndarray, s: np.ndarray, width: int) -> np.ndarray:
        """Which of the scores ``s`` (rows ``r`` of ``some``, place ``c``) reach the bar, which rises with them."""
        tops = self.tops[some]
        passed = s >= tops.min(axis=1)[r]
        new = np.full((len(tops), width), -np.inf)
        new[r, c] = s
        k = tops.shape[1]
        self.tops[some] = np.partition(np.concatenate((tops, new), axis=1), width, axis=1)[:, width:][:, :k]
        return passed


def _anchor_rows(blocks: DataFrame, k: int) -> DataFrame:
    """Anchors one by one, with their block and ``least``, the ``k``-th best score of their label in it."""

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, width, ids, labels, vectors, anchors in zip(*batch.columns):
                mine = np.flatnonzero(anchors.values.to_numpy(zero_copy_only=False))
                ids, labels = ids.values.to_numpy(), labels.values.to_numpy()
                v = np.frombuffer(vectors.as_py()).reshape(-1, width.as_py())
                scores = np.sort(_matches(v[mine], labels[mine], ids[mine], ids, labels, v), axis=1)
                least = scores[:, -k] if len(ids) >= k else np.full(len(mine), -np.inf)
                yield pa.record_batch(
                    {
                        "block": pa.array([block.as_py()] * len(mine), pa.int64()),
                        "width": pa.array([width.as_py()] * len(mine), pa.int32()),
                        "anchor_id": ids[mine],
                        "label": labels[mine],
                        "v": pa.array([x.tobytes() for x in v[mine]], pa.binary()),
                        "least": least,
                    }
                )

    columns = ("block", "width", "ids", "row_labels", "vectors", "anchors")
    return blocks.select(*columns).mapInArrow(take, "block bigint, width int, anchor_id bigint, label bigint, v binary, least double")


def _scan(blocks: DataFrame, wanted: Callable, score: Callable, schema: str) -> DataFrame:
    """Reads the zone maps of all blocks, and then only the blocks that ``wanted`` chooses by them."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                wanted(width.as_py(), low.values.to_numpy(), high.values.to_numpy(), labels.values.to_numpy())
                for width, low, high, labels in zip(*batch.columns[1:])
            ]
            yield pa.record_batch({"block": batch.column("block").filter(pa.array(keep, pa.bool_()))})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bars: dict[int, Bar] = {}
        for batch in batches:
            for width, ids, labels, vectors in zip(*batch.columns):
                v = np.frombuffer(vectors.as_py()).reshape(-1, width.as_py())
                yield from score(ids.values.to_numpy(), labels.values.to_numpy(), v, bars)

    chosen = blocks.select("block", "width", "low", "high", "labels").mapInArrow(choose, "block bigint").transform(materialize)
    if chosen.count() <= MAX_BROADCAST_ROWS:
        chosen = F.broadcast(chosen)
    return blocks.join(chosen, "block", "left_semi").select("width", "ids", "row_labels", "vectors").mapInArrow(read, schema)


def _positives(blocks: DataFrame, anchors: dict[int, Anchors], k: int) -> DataFrame:
    """``anchor_id``, ``vec_id``, ``score``: the ``k`` best other rows of each anchor's label."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)

    def wanted(width, low, high, labels):
        mine = shared.value.get(width)
        return mine is not None and bool((np.isin(mine.labels, labels) & (mine.bounds(low, high)[1] >= mine.least)).any())

    def score(ids, labels, v, bars):
        mine = shared.value[v.shape[1]]
        bar = bars.setdefault(v.shape[1], Bar(mine.least, k))
        for at in range(0, len(mine.ids), GROUP):
            some = slice(at, at + GROUP)
            scores = _matches(mine.vectors[some], mine.labels[some], mine.ids[some], ids, labels, v)
            r, place, c, s = _best(scores, k)
            useful = bar.useful(some, r, place, s, k)
            r, c, s = r[useful], c[useful], s[useful]
            yield pa.record_batch({"anchor_id": mine.ids[some][r], "vec_id": ids[c], "score": s.astype(np.int64)})

    found = _scan(blocks, wanted, score, "anchor_id bigint, vec_id bigint, score bigint")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= k).drop("_place")


def _negatives(blocks: DataFrame, anchors: dict[int, Anchors], pairs: dict[int, tuple], k: int, window: tuple[int, int]) -> DataFrame:
    """The ``k`` best rows of another label in the window of each anchor and positive.

    ``pairs`` holds, by width, each pair's anchor (its place among the anchors), positive and positive's score.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((anchors, pairs))

    def limits(positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.ceil(window[0] * positive / 100), np.floor(window[1] * positive / 100)

    def wanted(width, low, high, labels):
        if width not in shared.value[1]:
            return False
        mine, (anchor, _, positive) = shared.value[0][width], shared.value[1][width]
        least, most = (bound[anchor] for bound in mine.bounds(low, high))
        bottom, top = limits(positive)
        other = (len(labels) > 1) | (mine.labels[anchor] != labels[0])
        return bool((other & (least <= top) & (most >= bottom)).any())

    def score(ids, labels, v, bars):
        mine, (anchor, positive_id, positive) = (part[v.shape[1]] for part in shared.value)
        bar = bars.setdefault(v.shape[1], Bar(np.full(len(anchor), -np.inf), k))
        for at in range(0, len(anchor), GROUP):
            some = slice(at, at + GROUP)
            places, rows = np.unique(anchor[some], return_inverse=True)
            scores = mine.vectors[places] @ v.T
            scores[mine.labels[places][:, None] == labels] = -np.inf
            scores = scores[rows]
            bottom, top = limits(positive[some])
            scores[(scores < bottom[:, None]) | (scores > top[:, None])] = -np.inf
            r, place, c, s = _best(scores, k)
            useful = bar.useful(some, r, place, s, k)
            r, c, s = r[useful], c[useful], s[useful]
            yield pa.record_batch(
                {
                    "anchor_id": mine.ids[anchor[some][r]],
                    "positive_id": positive_id[some][r],
                    "positive_score": positive[some][r].astype(np.int64),
                    "negative_id": ids[c],
                    "negative_score": s.astype(np.int64),
                }
            )

    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint"
    found = _scan(blocks, wanted, score, schema)
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and a whole-number ``label``;
    ``anchors`` is an SQL condition on ``vec_id``. Components count as
    ``floor(scale * x)``, and a score is the inner product of these whole numbers
    (exact below 2^53). An anchor's positives are the ``positives`` best other rows
    of its label; each gets the ``negatives`` best rows of other labels that
    score between ``window[0]`` and ``window[1]`` percent of the positive's score.
    Equal scores go by the smaller ``vec_id``.

    Rows with a null id, label or vector, an empty vector or a null or
    non-finite component take no part. Vectors of different lengths are never
    compared. An anchor without a positive, or a pair without a negative, has no
    row; an empty table gives an empty result. Other columns are ignored.
    """
    spark = vectors.sparkSession
    blocks = write_blocks(_rows(vectors, anchors, scale), new_folder(spark, "vector-blocks"))
    asking = _anchor_rows(blocks, positives).transform(materialize)
    # Anchors that are neighbours on the curve need much the same blocks.
    slabs = 1 + asking.count() // ANCHORS
    cuts = asking.agg(F.percentile_approx("block", [i / slabs for i in range(slabs)])).first()[0] or [0]
    found = None
    for low, high in zip([-1, *cuts[1:]], [*cuts[1:], 2**63 - 1]):
        rows = asking.where((F.col("block") > low) & (F.col("block") <= high)).toArrow()
        mine: dict[int, Anchors] = {}
        widths = rows.column("width").to_numpy()
        for width in np.unique(widths).tolist():
            part = rows.filter(pa.array(widths == width)).combine_chunks()
            v = np.frombuffer(b"".join(part.column("v").to_pylist())).reshape(-1, width)
            mine[width] = Anchors(*(part.column(c).to_numpy() for c in ("anchor_id", "label")), v, part.column("least").to_numpy())
        best = _positives(blocks, mine, positives).toArrow()
        pairs = {}
        for width, some in mine.items():
            order = np.argsort(some.ids)
            place = np.searchsorted(some.ids[order], best.column("anchor_id").to_numpy())
            place = np.minimum(place, len(order) - 1)
            here = some.ids[order[place]] == best.column("anchor_id").to_numpy()
            pairs[width] = (
                order[place[here]],
                best.column("vec_id").to_numpy()[here],
                best.column("score").to_numpy()[here].astype(np.float64),
            )
        part = _negatives(blocks, mine, pairs, negatives, window)
        found = part if found is None else found.unionByName(part)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
