"""Scans of the event log.

The log is Parquet with a ``date`` column, the delivery day. It may be laid out
as one folder per day (``date=YYYY-MM-DD``) or as files carrying the column; a
filter on ``date`` becomes partition pruning in the first case and a row-group
filter pushed into the Parquet reader in the second.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.schemas import EVENT_PAYLOAD, EVENT_SCHEMA


def _as_date(d: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def window_bounds(as_of: dt.date | str, days: int) -> tuple[dt.date, dt.date]:
    """First and last day of a window of ``days`` days ending on ``as_of``."""
    if days < 0:
        raise ValueError("days must not be negative")
    last = _as_date(as_of)
    return last - dt.timedelta(days=days - 1), last


def _text_fields(spark: SparkSession, *files: str) -> tuple[str, ...]:
    """The payload fields that these files store as text instead of as numbers; an error if they disagree."""
    stored = spark.read.option("mergeSchema", True).parquet(*files).schema
    payload = {f.name: f.dataType for f in stored["event"].dataType} if "event" in stored.names else {}
    ids = (f.name for f in EVENT_PAYLOAD if f.dataType == T.LongType() and payload.get(f.name) == T.StringType())
    return tuple(ids)


def _files_by_type(spark: SparkSession, files: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files by the fields they store as text.

    One Spark job reads all footers. Only where they disagree is each file
    looked at on its own, many at a time.
    """
    try:
        return {_text_fields(spark, *files): files} if files else {}
    except Exception as error:  # its class depends on where Spark merged the footers
        if "CANNOT_MERGE" not in str(error):
            raise
    found: dict[tuple[str, ...], list[str]] = {}
    with ThreadPoolExecutor(32) as pool:
        for file, text in zip(files, pool.map(lambda f: _text_fields(spark, f), files)):
            found.setdefault(text, []).append(file)
    return found


def _read_files(spark: SparkSession, path: str, files: list[str], text: tuple[str, ...]) -> DataFrame:
    """Files that store the payload fields ``text`` as text, with the declared types; unreadable numbers become null."""
    payload = T.StructType([T.StructField(f.name, T.StringType() if f.name in text else f.dataType) for f in EVENT_PAYLOAD])
    reader = spark.read.schema(T.StructType([T.StructField("event", payload), *EVENT_SCHEMA.fields[1:]]))
    if any("/date=" in f for f in files):
        reader = reader.option("basePath", path)
    event = F.col("event")
    for name in text:
        event = event.withField(name, F.col(f"event.{name}").try_cast("bigint"))
    return reader.parquet(*files).withColumn("event", event)


def read_event_log(
    spark: SparkSession, path: str, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """The event log under ``path`` with the declared schema, or its delivery days ``first`` to ``last``.

    The declared schema is applied whatever the files' footers say: a file with
    fewer payload fields still reads, and one that stores user ids as text is
    read as numbers, also where files of both kinds share a day. A missing
    folder is an error, so that a mistyped path is not taken for a log without
    events.
    """
    log = spark.read.schema(EVENT_SCHEMA).parquet(path)
    files = [unquote(f) for f in log.inputFiles()]
    if first is not None and last is not None:
        folders = {f"/date={first + dt.timedelta(days=n)}/" for n in range((last - first).days + 1)}
        log = log.where(F.col("date").between(F.lit(first), F.lit(last)))
        files = [f for f in files if "/date=" not in f or f[f.index("/date=") :][:17] in folders]
    kinds = _files_by_type(spark, files)
    if set(kinds) <= {()}:
        return log
    rows = reduce(DataFrame.unionByName, (_read_files(spark, path, found, text) for text, found in kinds.items()))
    return rows if first is None else rows.where(F.col("date").between(F.lit(first), F.lit(last)))


def read_events_window(
    spark: SparkSession, path: str, as_of: dt.date | str, days: int
) -> DataFrame:
    """Rows delivered on the ``days`` day partitions ending on ``as_of``, inclusive.

    Rows are chosen by delivery day, never by event time, so late copies of
    earlier events are read and rows of these days delivered later are not.
    A day with no partition contributes no rows; an empty window gives an empty
    result with the declared schema.
    """
    lo, hi = window_bounds(as_of, days)
    return read_event_log(spark, path, lo, hi)


def read_events_by_event_time(
    spark: SparkSession, path: str, as_of: dt.date | str, days: int
) -> DataFrame:
    """Rows whose own event time falls on the ``days`` UTC days ending on ``as_of``.

    Unlike the partition window this finds late rows wherever they were
    delivered, so no partition can be skipped. The time test is written on the
    two payload fields directly (``datetime``, else ``message_ts``, in the
    half-open range of the window) so that it can be pushed into the Parquet
    reader as nested-field filters.
    """
    log = read_event_log(spark, path)
    if days == 0:
        return log.where(F.lit(False))
    lo, hi = window_bounds(as_of, days)
    start = F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{(hi + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    by_datetime = (F.col("event.datetime") >= start) & (F.col("event.datetime") < end)
    by_message_ts = (
        F.col("event.datetime").isNull()
        & (F.col("event.message_ts") >= start)
        & (F.col("event.message_ts") < end)
    )
    return log.where(by_datetime | by_message_ts)
