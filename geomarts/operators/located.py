"""Located events: each distinct known-type event with a position, in its nearest zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.time import calendar_columns, event_time
from geomarts.operators.events import EVENT_KEY, actor, dedup_events, hash_bodies, normalize_events
from geomarts.operators.nearest import nearest_zone

LOCATED_COLUMNS = ("user_id", "event_type", "ts", "lat", "lon", "zone_id", "city", "distance_km")


def located_events(events: DataFrame, zones: DataFrame) -> DataFrame:
    """Distinct known-type events with a position, each assigned to its nearest zone.

    Re-delivered copies (equal payload, type and position) count once. Each
    event takes the zone whose centre is nearest by great-circle distance,
    however far away, the lowest ``zone_id`` winning a tie.
    """
    distinct = dedup_events(normalize_events(hash_bodies(events)))
    return nearest_zone(distinct, zones).select(*LOCATED_COLUMNS)


def located_deliveries(events: DataFrame, zones: DataFrame) -> DataFrame:
    """:func:`located_events` with ``delivered``, the days on which copies of the event arrived."""
    distinct = normalize_events(hash_bodies(events)).groupBy(*EVENT_KEY).agg(F.collect_set("date").alias("delivered"))
    distinct = distinct.withColumns({"user_id": actor(), "ts": event_time()})
    return nearest_zone(distinct, zones).select("delivered", *LOCATED_COLUMNS)


def event_calendar(located: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """UTC calendar keys (day, year, month, ISO week) of each located event with a time."""
    return located.where(F.col("ts").isNotNull()).select(
        *by, "user_id", "zone_id", "event_type", "ts", *[c.alias(n) for n, c in calendar_columns("ts").items()]
    )
