"""Per-zone and per-channel reports built on the mart intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.functions.time import local_time
from geomarts.operators.nearest import zones_with_centre
from geomarts.operators.sequence import with_next

# Relative standard deviation asked of the distinct-user sketch.
APPROX_RSD = 0.01

# Accuracy of the distance quantile sketch (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def zone_current_users(current: DataFrame) -> DataFrame:
    """Number of users whose current city is each zone; the null-user row is not counted."""
    return (
        current.where(F.col("user_id").isNotNull())
        .groupBy(F.col("act_zone_id").alias("zone_id"), F.col("act_city").alias("city"))
        .agg(F.countDistinct("user_id").alias("users"))
    )


def zone_residents(homes: DataFrame) -> DataFrame:
    """Number of users whose home is each zone; zones sharing a name count apart."""
    return homes.groupBy(
        F.col("home_zone_id").alias("zone_id"), F.col("home_city").alias("city")
    ).agg(F.count(F.lit(1)).alias("residents"))


def zone_away_visits(away: DataFrame) -> DataFrame:
    """Away visits to each zone and the distinct users making them."""
    return away.groupBy("zone_id", "city").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("user_id").alias("visitors")
    )


def zone_week_active_users_approx(calendar: DataFrame) -> DataFrame:
    """Exact events and an estimate of distinct active users per (month, week, zone).

    The estimate is a HyperLogLog++ sketch merged across tasks, so it needs no
    shuffle of user ids; it is capped by the exact event count.
    """
    return (
        calendar.groupBy("month", "week", "zone_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.approx_count_distinct("user_id", APPROX_RSD).alias("_users"),
        )
        .select("month", "week", "zone_id", "events", F.least("_users", "events").alias("users"))
    )


def zone_distance_quantiles_approx(located: DataFrame) -> DataFrame:
    """Per zone: event count, approximate median and 90th percentile distance, exact maximum."""
    q = F.percentile_approx("distance_km", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        located.groupBy("zone_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("distance_km").alias("max_km"))
        .select("zone_id", "n", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"), "max_km")
    )


def zone_local_hour_activity(located: DataFrame, zone_tz: DataFrame) -> DataFrame:
    """Events and distinct users per zone and local hour of day (0 to 23).

    The hour is read from the event's time converted to its zone's time zone
    (``zone_tz``: zone_id, tz), so it shows when each city is awake. Events
    without a time, or in a zone without a time zone, are left out.
    """
    hour = F.hour(local_time("ts", "tz"))
    return (
        located.where(F.col("ts").isNotNull())
        .join(zone_tz.where(F.col("tz").isNotNull()), "zone_id")
        .groupBy("zone_id", "city", hour.alias("local_hour"))
        .agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("users"))
    )


def user_travel_km(visit_rows: DataFrame, zones: DataFrame) -> DataFrame:
    """Per user: moves between consecutive visits and the km between those zone centres.

    Users with a single visit have no move and no row. Distances are between
    city centres, so the figure measures trips between cities, not walking.
    """
    centres = zones_with_centre(zones).select("zone_id", "lat", "lon")
    nxt = with_next(visit_rows, ["user_id"], "ts", "zone_id", ["zone_id"])
    moves = (
        nxt.where(F.col("next_zone_id").isNotNull())
        .join(centres, "zone_id")
        .join(
            centres.select(
                F.col("zone_id").alias("next_zone_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2")
            ),
            "next_zone_id",
        )
    )
    return moves.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("moves"),
        F.sum(haversine_km("lat", "lon", "lat2", "lon2")).alias("km"),
    )


def channel_zone_reach(edges: DataFrame, homes: DataFrame) -> DataFrame:
    """Per channel: subscribers, those with a home city, and the distinct home zones among them.

    A channel whose subscribers live in one city is local; one spread over
    many cities is national. Subscribers without a home count only in
    ``subscribers``.
    """
    joined = edges.join(homes.select("user_id", "home_zone_id"), "user_id", "left")
    return joined.groupBy("channel_id").agg(
        F.countDistinct("user_id").alias("subscribers"),
        F.countDistinct(F.when(F.col("home_zone_id").isNotNull(), F.col("user_id"))).alias("with_home"),
        F.countDistinct("home_zone_id").alias("home_zones"),
    )
