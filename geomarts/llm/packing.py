"""Best-fit packing: documents into as few fixed-length training sequences as possible.

Lengths are whole numbers up to the capacity, so a histogram of them describes
the packing problem completely, however many documents there are. Bin
completion solves the histogram: it takes the largest length left and searches
for the fillings of the rest of its sequence. The resulting patterns are few,
and Spark deals the documents into them by their rank among equal lengths.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.llm.common import texts
from geomarts.llm.tokens import tokenizer
from geomarts.session import materialize

# Pieces of one length ranked by one task.
RANKED = 50_000
# Tokens that a sequence of 4096 may waste beyond the least possible, in the packings compared.
SPARE = (4096, 0, 256, 64, 16, 4)

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's tokens, closed by ``end_id`` and cut only where longer than ``capacity``.

    ``start`` counts the document's tokens before the piece, and ``ids_crc32``
    is a checksum of the ids as little-endian 32-bit numbers. A null text is
    an empty one, whose only token is ``end_id``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(tokenizer_path).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))]
            if columns:
                yield pa.record_batch(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _with_copies(sums: int, length: int, copies: int, room: int) -> int:
    """Reachable sums, as the bits of a number, after up to ``copies`` more pieces of one length."""
    copies, step = min(copies, room // length), 1
    while copies:
        step = min(step, copies)
        sums |= sums << step * length
        copies -= step
        step *= 2
    return sums & ((2 << room) - 1)


def best_filling(room: int, lengths: list[int], left: dict[int, int], spare: int = 0) -> list[int]:
    """The filling of ``room`` with the longest pieces among those that waste at most ``spare`` more than needed.

    Branches take a number of copies of each length, from the longest down. A
    branch's bound is the least waste that any completion with shorter lengths
    can reach, which follows from the sums they can form. Only branches whose
    bound suffices are entered, those with more copies first, so the first
    filling completed is the answer, and no other allowed one has a longer piece
    where they first differ.
    """
    fit, full = lengths[: bisect_right(lengths, room)], (2 << room) - 1
    sums = [1]
    for length in fit if spare < room else ():
        sums.append(full if sums[-1] == full else _with_copies(sums[-1], length, left[length], room))
    most = sums[-1].bit_length() - 1 if spare < room else room
    least = max(most - spare, 0)
    sums += [1] * (len(fit) + 1 - len(sums))
    filling: list[int] = []
    for length, below in zip(reversed(fit), reversed(sums[:-1])):
        for copies in range(min(left[length], most // length), -1, -1):
            low, high = max(least - copies * length, 0), most - copies * length
            if below >> low & (2 << high - low) - 1:
                filling += [length] * copies
                least, most = low, high
                break
        if not most:
            break
    return filling


def _complete(left: dict[int, int], capacity: int, spare: int) -> list[tuple[int, list[int]]]:
    lengths = sorted(left)
    patterns = []
    while lengths:
        largest = lengths[-1]
        left[largest] -= 1
        filling = [largest, *best_filling(capacity - largest, lengths, left, spare)]
        left[largest] += 1
        uses = {length: filling.count(length) for length in filling}
        times = min(left[length] // n for length, n in uses.items())
        patterns.append((times, filling))
        for length, n in uses.items():
            left[length] -= times * n
            if not left[length]:
                lengths.remove(length)
                del left[length]
    return patterns


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)``: how often to fill a sequence with these lengths.

    Each pattern is repeated until one of its lengths runs out, so there are
    at most as many patterns as different lengths. Taking the longest pieces
    that fit mostly gives the fewest sequences possible. Where it does not,
    packings that waste less in each sequence are tried too, and the shortest
    is taken.
    """
    histogram = {length: n for length, n in histogram.items() if n}
    tokens = sum(length * n for length, n in histogram.items())
    fewest = max(-(-tokens // capacity), sum(n for length, n in histogram.items() if 2 * length > capacity))
    best: list[tuple[int, list[int]]] = []
    size = None
    for spare in SPARE:
        patterns = _complete(dict(histogram), capacity, spare * capacity // 4096)
        needed = sum(times for times, _ in patterns)
        if size is None or needed < size:
            best, size = patterns, needed
        if size == fewest:
            break
    return best


def _places(patterns: list[tuple[int, list[int]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length, for runs of ranks: the first rank, pieces per sequence, first sequence and first offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for times, filling in patterns:
        offset = 0
        for length in sorted(set(filling), reverse=True):
            n = filling.count(length)
            runs.setdefault(length, []).append((ranks.get(length, 0), n, sequence, offset))
            ranks[length] = ranks.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return {length: tuple(np.array(r, dtype=np.int64).T) for length, r in runs.items()}


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset``.

    Sequences hold at most ``capacity`` tokens and are filled from offset 0
    without gaps. Repeated rows and null ids are packed like any others; an
    empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id).transform(materialize)
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_patterns(histogram, capacity)))

    # Ranks among equal lengths: each part of a length ranks its own pieces and adds those of earlier parts.
    parts = 1 + max(histogram.values(), default=0) // RANKED
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select(
        "length",
        "part",
        (F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"),
    )
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32"))
    ranked = pieces.withColumn("own", own).join(F.broadcast(before) if parts == 1 else before, ["length", "part"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own") - 1).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequences, offsets = np.empty_like(lengths), np.empty_like(lengths)
            for length in np.unique(lengths):
                rows = lengths == length
                first, each, sequence, offset = places.value[int(length)]
                run = np.searchsorted(first, ranks[rows], side="right") - 1
                at = ranks[rows] - first[run]
                sequences[rows] = sequence[run] + at // each[run]
                offsets[rows] = offset[run] + at % each[run] * length
            columns = {n: batch.column(n) for n in ("doc_id", "piece", "start", "length", "ids_crc32")}
            yield pa.record_batch(columns | {"sequence_id": pa.array(sequences), "offset": pa.array(offsets)})

    return ranked.mapInArrow(place, f"{PIECES}, sequence_id bigint, offset bigint")
