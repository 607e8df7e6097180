"""Normalisation, de-duplication and quality accounting of raw events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.time import event_time
from geomarts.schemas import KNOWN_TYPES

# The columns whose equality makes two delivered rows the same event.
EVENT_KEY = ("event", "event_type", "lat", "lon")


def actor() -> F.Column:
    """Acting user of an event: the sender, else the subscriber, else the reactor."""
    return F.coalesce(
        F.col("event.message_from"), F.col("event.user"), F.col("event.reaction_from")
    )


def normalize_events(events: DataFrame) -> DataFrame:
    """Known-type events with a position, each with its acting user and event time.

    Keeps rows whose ``event_type`` is exactly one of the four known types (case
    and spaces matter) and whose ``lat`` and ``lon`` are both set. Repeated
    rows stay repeated. Adds ``user_id`` (see :func:`actor`) and ``ts`` (the
    ``datetime`` field, else ``message_ts``); other columns pass through.
    """
    return events.where(
        F.col("event_type").isin(*KNOWN_TYPES)
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    ).withColumns({"user_id": actor(), "ts": event_time()})


def dedup_events(normalized: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct event: rows equal in payload, type and position merge.

    The delivery day is ignored, so a copy delivered a day later merges with
    the original; ``date`` is therefore dropped. Distinct events that only
    share a user and a time stay apart. ``by`` adds scope columns (such as a
    window's last day) to the key. The aggregation is partial on the map side,
    so even a very large group of copies is merged before the shuffle.
    """
    keep = [*by, *EVENT_KEY, "user_id", "ts"]
    return normalized.select(*keep).dropDuplicates([*by, *EVENT_KEY])


def hash_bodies(events: DataFrame) -> DataFrame:
    """Events with each message body replaced by its SHA-256.

    For jobs that merge copies but do not return the bodies: equal bodies stay
    equal, and only 64 characters a message cross the shuffle. Events without
    a ``message`` field stay as they are.
    """
    if "message" not in events.schema["event"].dataType.fieldNames():
        return events
    return events.withColumn("event", F.col("event").withField("message", F.sha2(F.col("event.message"), 256)))


def rebuilt_log(events: DataFrame) -> DataFrame:
    """Each distinct event of any type once, filed under its own UTC day.

    Rows equal in payload, type and position are one event, whenever they were
    delivered. An event without a time keeps its earliest delivery day.
    """
    once = events.groupBy(*EVENT_KEY).agg(F.min("date").alias("date"))
    return once.withColumn("date", F.coalesce(F.to_date(event_time()), "date"))


def event_rejects(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Account for every row of the log: kept, or rejected with the first reason that applies.

    Reasons, in order: ``unknown_type`` (type not exactly a known one),
    ``no_position`` (``lat`` or ``lon`` missing), ``repeated`` (an equal event
    was already counted; all but one of each group of copies, delivery day
    ignored) and ``kept``.

    Returns ``(summary, quarantine)``. ``summary`` has one row per reason with
    its row count. ``quarantine`` holds the rejected rows, each distinct row
    once with ``copies``, the number of rejected rows equal to it, so a huge
    group of copies is stored as one row instead of being expanded.
    """
    known = F.col("event_type").isin(*KNOWN_TYPES)
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    reason = (
        F.when(~known | F.col("event_type").isNull(), F.lit("unknown_type"))
        .when(~located, F.lit("no_position"))
        .otherwise(F.lit("candidate"))
    )
    tagged = events.withColumn("reason", reason)
    # Identical rows (delivery day included) collapse with map-side partial
    # aggregation; a group of copies then spans at most one row per day.
    per_day = (
        tagged.where(F.col("reason") == "candidate")
        .groupBy(*EVENT_KEY, "date")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first_day = Window.partitionBy(*EVENT_KEY).orderBy(F.col("date").asc_nulls_first())
    ranked = per_day.withColumn("first", F.row_number().over(first_day) == 1)
    kept_rows = ranked.select(
        *EVENT_KEY, "date", F.when(F.col("first"), F.col("n") - 1).otherwise(F.col("n")).alias("copies")
    )
    repeated = kept_rows.where(F.col("copies") > 0).withColumn("reason", F.lit("repeated"))
    dropped = (
        tagged.where(F.col("reason") != "candidate")
        .groupBy(*EVENT_KEY, "date", "reason")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    quarantine = dropped.unionByName(repeated.select(*EVENT_KEY, "date", "reason", "copies"))
    kept = ranked.where(F.col("first")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("kept").alias("reason"), "rows"
    )
    rejected = quarantine.groupBy("reason").agg(F.sum("copies").alias("rows"))
    summary = rejected.unionByName(kept.where(F.col("rows") > 0))
    return summary, quarantine


def late_events(events: DataFrame) -> DataFrame:
    """Rows per delivery day and per lag in days between event day and delivery day.

    Counts every row with an event time, repeated rows included; ``lag_days``
    is 0 for on-time rows and large for rows from bad device clocks.
    """
    return (
        events.select("date", F.to_date(event_time()).alias("event_day"))
        .where(F.col("event_day").isNotNull())
        .groupBy("date", F.datediff("date", "event_day").cast("int").alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
