"""What the text operators share: reading texts from Arrow batches, filtering by id, span digests."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows of a narrow table (an id and a value or two) sent to every executor;
# longer tables are joined by shuffle.
MAX_BROADCAST_ROWS = 2_000_000


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of few rows, so that a task never unpacks thousands of texts at once."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def texts(column: pa.Array) -> list[str]:
    """The strings of an Arrow column, null as the empty string."""
    return [t or "" for t in column.to_pylist()]


def join_small(rows: DataFrame, table: DataFrame, on: str = "doc_id", how: str = "inner") -> DataFrame:
    """``rows`` joined to a table with one row per value of ``on``.

    The rows stay where they are while the table is small enough to broadcast,
    which a count checks; pass a table that is cheap to read twice.
    """
    if table.count() <= MAX_BROADCAST_ROWS:
        table = F.broadcast(table)
    return rows.join(table, on, how)


def filter_ids(docs: DataFrame, ids: DataFrame, keep: bool) -> DataFrame:
    """Documents whose ``doc_id`` is in ``ids`` (``keep``) or is not; a null id is never in the list."""
    return join_small(docs, ids.select("doc_id"), how="left_semi" if keep else "left_anti").select(docs.columns)


def join_spans(spans: Iterable[tuple], order: dict[str, int]) -> str:
    """``kind:start:end`` of spans, by start and then by the order of their kinds."""
    ranked = sorted(spans, key=lambda s: (s[1], order[s[0]], s[2]))
    return ",".join(f"{s[0]}:{s[1]}:{s[2]}" for s in ranked)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
