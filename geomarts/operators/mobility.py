"""Where users are: current city, daily presence, home, visits and travels.

Every per-user result is an aggregation with map-side partial aggregation
(``max`` of an ordered struct rather than ``row_number`` over a per-user
window), so a user who sends a large share of all events never lands whole in
one task. ``by`` lists scope columns (such as the last day of a window) that
prefix every key, so one plan can build the marts of many windows at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.operators.sequence import with_next
from geomarts.operators.topk import top_per_group


def current_city(located: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each user's zone at their latest located event, with its time.

    The latest event has the greatest ``ts``; events with no time come after
    all others; among equal times the highest ``zone_id`` wins. Events with no
    actor form one row with a null ``user_id``.
    """
    rows = located.select(*by, "user_id", "ts", "zone_id", "city")
    latest = top_per_group(rows, [*by, "user_id"], [F.col("ts").isNotNull(), "ts", "zone_id"])
    return latest.select(
        *by,
        "user_id",
        F.col("zone_id").alias("act_zone_id"),
        F.col("city").alias("act_city"),
        "ts",
    )


def daily_presence(located: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (user, zone, UTC day) seen, with the time of the last event there that day.

    Events lacking a user or a time are left out. ``city`` rides along with
    ``zone_id``, which determines it.
    """
    return (
        located.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy(*by, "user_id", "zone_id", "city", F.to_date("ts").alias("day"))
        .agg(F.max("ts").alias("last_ts"))
    )


def presence_streaks(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of consecutive calendar days a user was seen in the same zone.

    Gaps and islands: within (user, zone) the day minus its rank is constant
    along a run. The window holds one row per day, so its size is bounded by
    the span of days, not by the number of events. A day without an event in
    the zone ends the run; events in other zones on the same days do not.
    """
    w = Window.partitionBy(*by, "user_id", "zone_id").orderBy("day")
    return (
        daily.withColumn("_run", F.date_sub("day", F.row_number().over(w)))
        .groupBy(*by, "user_id", "zone_id", "city", "_run")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("last_ts").alias("last_ts"),
        )
        .drop("_run")
    )


def home_city(streaks: DataFrame, home_days: int, by: Sequence[str] = ()) -> DataFrame:
    """Each user's home: the zone of their most recent run of at least ``home_days`` days.

    Most recent means the greatest ``last_ts``, not the longest run; on equal
    ``last_ts`` the higher ``zone_id`` wins. Users without a qualifying run get
    no row.
    """
    if not isinstance(home_days, int) or home_days < 1:
        raise ValueError("home_days must be a positive integer")
    qualifying = streaks.where(F.col("days") >= home_days).select(*by, "user_id", "last_ts", "zone_id", "city")
    return top_per_group(qualifying, [*by, "user_id"], ["last_ts", "zone_id"]).select(
        *by,
        "user_id",
        F.col("zone_id").alias("home_zone_id"),
        F.col("city").alias("home_city"),
    )


def home_city_history(daily: DataFrame, home_days: int) -> DataFrame:
    """Every home a user has had, with its first and last day; the latest has no last day.

    The home as of a day is what :func:`home_city` finds in the days up to it.
    A day can change the home only if it is at least the ``home_days``-th in a
    row in its zone, and later days outrank earlier ones. Windows hold at most
    one row per user, zone and day.
    """
    if not isinstance(home_days, int) or home_days < 1:
        raise ValueError("home_days must be a positive integer")
    earlier = F.lag("day", home_days - 1).over(Window.partitionBy("user_id", "zone_id").orderBy("day"))
    settled = daily.withColumn("_since", earlier).where(F.col("_since") == F.date_sub("day", home_days - 1))
    homes = top_per_group(settled, ["user_id", "day"], ["last_ts", "zone_id"])
    w = Window.partitionBy("user_id").orderBy("day")
    moves = homes.withColumn("_from", F.lag("zone_id").over(w)).where("_from IS NULL OR _from != zone_id")
    return moves.select(
        "user_id",
        F.col("day").alias("from_day"),
        F.date_sub(F.lead("day").over(w), 1).alias("to_day"),
        F.col("zone_id").alias("home_zone_id"),
        F.col("city").alias("home_city"),
    )


def visits(located: DataFrame, by: Sequence[str] = (), bucket: str = "hour") -> DataFrame:
    """Compress each user's events into visits, one per run of consecutive events in a zone.

    Events are ordered by (``ts``, ``zone_id``); an event is a visit when the
    next one is in another zone or when it is the user's last. So A, A, B, A
    gives A, B, A. Equal (user, time, zone) events count once; events lacking
    a user or a time are left out.
    """
    points = (
        located.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select(*by, "user_id", "ts", "zone_id", "city")
        .dropDuplicates([*by, "user_id", "ts", "zone_id"])
    )
    nxt = with_next(points, [*by, "user_id"], "ts", "zone_id", ["zone_id"], bucket)
    return nxt.where(
        F.col("next_zone_id").isNull() | (F.col("next_zone_id") != F.col("zone_id"))
    ).select(*by, "user_id", "ts", "zone_id", "city")


def away_visits(visit_rows: DataFrame, homes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Visits to zones other than the user's home zone; users without a home keep all.

    Visits are compressed before home is removed, so A, home, A gives two away
    visits to A. Another zone with the home's name is not the home.
    """
    keys = [*by, "user_id"]
    return (
        visit_rows.join(homes.select(*keys, "home_zone_id"), keys, "left")
        .where(F.col("home_zone_id").isNull() | (F.col("zone_id") != F.col("home_zone_id")))
        .drop("home_zone_id")
    )


def travel_summary(away: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count of away visits per user and their cities in (``ts``, ``zone_id``) order, repeats kept."""
    ordered = F.array_sort(F.collect_list(F.struct("ts", "zone_id", "city")))
    return (
        away.groupBy(*by, "user_id")
        .agg(F.count(F.lit(1)).alias("travel_count"), ordered.alias("_visits"))
        .select(
            *by,
            "user_id",
            "travel_count",
            F.transform("_visits", lambda v: v["city"]).alias("travel_array"),
        )
    )


def city_moves(visit_rows: DataFrame, bucket: str = "hour") -> DataFrame:
    """Moves between consecutive visits of each user, counted per (from zone, to zone).

    ``moves`` counts moves, ``users`` the distinct users making them. Home is
    not removed, and consecutive visits always differ in zone.
    """
    nxt = with_next(visit_rows, ["user_id"], "ts", "zone_id", ["zone_id"], bucket)
    return (
        nxt.where(F.col("next_zone_id").isNotNull())
        .groupBy(F.col("zone_id").alias("from_zone_id"), F.col("next_zone_id").alias("to_zone_id"))
        .agg(F.count(F.lit(1)).alias("moves"), F.countDistinct("user_id").alias("users"))
    )
