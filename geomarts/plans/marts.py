"""The three marts and the job that refreshes them for one window of days.

* User mart: per user, current city, home city, travels since home and the
  local time of the latest event.
* Zone mart: per (month, week, zone), weekly and monthly counts of each event
  type.
* Friend mart: pairs of users within a radius who share a channel and have
  never messaged, with the left user's zone and the local time there.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.time import instant_literal, local_time
from geomarts.operators import activity, mobility, social
from geomarts.operators.located import event_calendar, located_deliveries, located_events
from geomarts.operators.timezones import zone_timezones
from geomarts.schemas import USER_MART_SCHEMA, ZONE_MART_COLUMNS
from geomarts.session import materialize
from geomarts.sources.events import read_events_window
from geomarts.sources.marts import read_mart, write_mart
from geomarts.sources.zones import read_tz_names, read_zones, tz_catalogue

# Largest zone table sent to every executor; a larger one is joined by shuffle.
MAX_BROADCAST_ZONES = 20_000


def zone_tz_lookup(zones: DataFrame, tz_names: DataFrame, policy: str, key: str) -> DataFrame:
    """(zone, tz) keyed by ``key``; broadcast when the zone table is within the checked bound."""
    lookup = zone_timezones(zones, tz_names, policy).withColumnRenamed("zone_id", key)
    return F.broadcast(lookup) if zones.count() <= MAX_BROADCAST_ZONES else lookup


def user_mart_from_located(
    located: DataFrame,
    zones: DataFrame,
    tz_names: DataFrame,
    home_days: int = 3,
    policy: str = "nearest",
    by: Sequence[str] = (),
) -> DataFrame:
    """User mart from located events; see :func:`user_mart`."""
    keys = [*by, "user_id"]
    current = mobility.current_city(located, by)
    streaks = mobility.presence_streaks(mobility.daily_presence(located, by), by)
    homes = mobility.home_city(streaks, home_days, by)
    away = mobility.away_visits(mobility.visits(located, by), homes, by)
    travels = mobility.travel_summary(away, by)
    how = "inner" if policy == "drop" else "left"
    return (
        current.join(homes, keys, "left")
        .join(travels, keys, "left")
        .join(zone_tz_lookup(zones, tz_names, policy, "act_zone_id"), "act_zone_id", how)
        .select(
            *by,
            "user_id",
            "act_city",
            "home_city",
            "travel_count",
            "travel_array",
            local_time("ts", "tz").alias("local_time"),
        )
    )


def user_mart(
    events: DataFrame,
    zones: DataFrame,
    tz_names: DataFrame,
    home_days: int = 3,
    policy: str = "nearest",
) -> DataFrame:
    """Per user: current city, home city, travels since home, local time of the latest event.

    One row per user of the located events, plus one null-user row when some
    located event has no actor. ``home_city`` is null without a qualifying
    streak; ``travel_count`` and ``travel_array`` are null without an away
    visit. ``policy`` decides the time zone of a city whose name matches none
    (see :func:`geomarts.operators.timezones.zone_timezones`); under ``drop``
    such users have no row.
    """
    located = materialize(located_events(events, zones))
    return user_mart_from_located(located, zones, tz_names, home_days, policy)


def zone_mart_from_located(located: DataFrame, by_year: bool = False) -> DataFrame:
    """Zone mart from located events; see :func:`zone_mart`."""
    return activity.zone_mart(event_calendar(located), by_year)


def zone_mart(events: DataFrame, zones: DataFrame, by_year: bool = False) -> DataFrame:
    """Weekly and monthly counts of each event type per zone.

    Located events with a time count, with or without an actor. Month and ISO
    week come from the UTC time; there is no year key unless ``by_year``.
    """
    return zone_mart_from_located(located_events(events, zones), by_year)


def friend_pipeline_from_tables(
    edges: DataFrame,
    contacts: DataFrame,
    positions: DataFrame,
    zones: DataFrame,
    radius_km: float = 1.0,
) -> dict[str, DataFrame]:
    """Every intermediate of the friend mart from the three social tables, keyed by name."""
    # Read twice below (pair distances and the left user's zones).
    position_pairs = materialize(social.position_pairs_within(positions, radius_km))
    nearby = social.pairs_within_radius(position_pairs)
    sharing = social.nearby_channel_pairs(nearby, edges)
    candidates = social.friend_candidates(sharing, contacts)
    pair_zones = social.friend_pair_zones(candidates, position_pairs, zones)
    return {
        "subscription_edges": edges,
        "contact_edges": contacts,
        "last_positions": positions,
        "position_pairs": position_pairs,
        "pairs_within_radius": nearby,
        "nearby_channel_pairs": sharing,
        "friend_candidates": candidates,
        "friend_pair_zones": pair_zones,
    }


def friend_pipeline(events: DataFrame, zones: DataFrame, radius_km: float = 1.0) -> dict[str, DataFrame]:
    """Every intermediate of the friend mart built from the event log, keyed by name."""
    return friend_pipeline_from_tables(
        social.subscription_edges(events),
        social.contact_edges(events),
        social.last_positions(events),
        zones,
        radius_km,
    )


def friend_mart_from_pipeline(
    stages: dict[str, DataFrame],
    zones: DataFrame,
    tz_names: DataFrame,
    now: dt.datetime | str | None = None,
    policy: str = "nearest",
) -> DataFrame:
    """The friend mart from the intermediates of :func:`friend_pipeline`."""
    chosen = stages["friend_pair_zones"].groupBy("user_left", "user_right").agg(
        F.min("zone_id").alias("zone_id")
    )
    at = instant_literal(now)
    how = "inner" if policy == "drop" else "left"
    return chosen.join(zone_tz_lookup(zones, tz_names, policy, "zone_id"), "zone_id", how).select(
        "user_left",
        "user_right",
        F.to_date(at).alias("processed_dttm"),
        "zone_id",
        local_time(at, "tz").alias("local_time"),
    )


def friend_mart(
    events: DataFrame,
    zones: DataFrame,
    tz_names: DataFrame,
    radius_km: float = 1.0,
    now: dt.datetime | str | None = None,
    policy: str = "nearest",
) -> DataFrame:
    """Recommend users to each other: within ``radius_km``, sharing a channel, never messaged.

    One row per candidate pair (``user_left < user_right``). ``zone_id`` is the
    lowest of the zones nearest to the left user's qualifying positions;
    ``processed_dttm`` is the UTC date of ``now`` and ``local_time`` is ``now``
    in that zone's time zone. Positions come only from events naming
    ``event.user`` with ``event.datetime``.
    """
    return friend_mart_from_pipeline(friend_pipeline(events, zones, radius_km), zones, tz_names, now, policy)


ZONE_MART_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType() if c in ("month", "week", "zone_id") else T.LongType()) for c in ZONE_MART_COLUMNS]
)

FRIEND_MART_SCHEMA = T.StructType(
    [
        T.StructField("user_left", T.LongType()),
        T.StructField("user_right", T.LongType()),
        T.StructField("processed_dttm", T.DateType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("local_time", T.TimestampNTZType()),
    ]
)


def refresh_marts(
    spark: SparkSession,
    events_path: str,
    zones_path: str,
    tz_names_path: str | None,
    output_path: str,
    as_of: dt.date | str,
    days: int = 3,
    home_days: int = 3,
    radius_km: float = 1.0,
    now: dt.datetime | str | None = None,
    policy: str = "nearest",
) -> DataFrame:
    """Build the user, zone and friend marts for one window of day partitions and write them.

    The window is the ``days`` delivery days ending on ``as_of``; a missing day
    is no error. Without ``tz_names_path`` the JVM's time-zone catalogue gives
    the names. Each mart replaces its folder under ``output_path`` in full
    (``user``, ``zone`` partitioned by month and week, ``friend``), so stale
    partitions and files of earlier or stopped runs never survive. The located
    events feed two marts and are checkpointed once for both. Returns one row per
    mart with the number of rows read back from its folder.
    """
    events = read_events_window(spark, events_path, as_of, days)
    zones = read_zones(spark, zones_path)
    tz_names = read_tz_names(spark, tz_names_path) if tz_names_path else tz_catalogue(spark)
    located = materialize(located_events(events, zones))
    paths = {m: f"{output_path.rstrip('/')}/{m}" for m in ("user", "zone", "friend")}
    write_mart(user_mart_from_located(located, zones, tz_names, home_days, policy), paths["user"])
    write_mart(zone_mart_from_located(located), paths["zone"], ["month", "week"])
    write_mart(friend_mart(events, zones, tz_names, radius_km, now, policy), paths["friend"])
    schemas = {"user": USER_MART_SCHEMA, "zone": ZONE_MART_SCHEMA, "friend": FRIEND_MART_SCHEMA}
    counts = [
        read_mart(spark, paths[m], schemas[m]).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(m).alias("mart"), "rows"
        )
        for m in ("user", "zone", "friend")
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def user_mart_daily(
    events: DataFrame,
    zones: DataFrame,
    tz_names: DataFrame,
    days: int = 3,
    home_days: int = 3,
    policy: str = "nearest",
) -> DataFrame:
    """The user mart of every ``days``-day partition window, keyed by its last day ``as_of``.

    Every as_of from the earliest to the latest delivery day is a window. Each
    distinct event is located once, with the days its copies arrived, and then
    joins every window that holds one of those days. The whole backfill runs
    as one plan with ``as_of`` prefixing every key, instead of one job per day.
    """
    last_day = events.agg(F.max("date")).scalar()
    windows = F.flatten(F.transform("delivered", lambda d: F.sequence(d, F.date_add(d, days - 1))))
    located = (
        materialize(located_deliveries(events, zones))
        .withColumn("as_of", F.explode(F.array_distinct(windows)))
        .where(F.col("as_of") <= last_day)
        .drop("delivered")
    )
    return user_mart_from_located(located, zones, tz_names, home_days, policy, by=["as_of"])


def read_user_mart(spark: SparkSession, path: str) -> DataFrame:
    """A written user mart, read back with its declared types."""
    return read_mart(spark, path, USER_MART_SCHEMA)


def read_zone_mart(spark: SparkSession, path: str) -> DataFrame:
    """A written zone mart; month and week come back from the folder names as int."""
    return read_mart(spark, path, ZONE_MART_SCHEMA).select(*ZONE_MART_COLUMNS)
