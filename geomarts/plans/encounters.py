"""Who may have met whom: users near each other at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km, unit_xyz_km
from geomarts.operators.skew import ROWS_PER_BLOCK, blocked_join
from geomarts.session import materialize

# All pairs of events compared, for tests on small logs.
USER_ENCOUNTERS_SQL = """
WITH seen AS (
  SELECT DISTINCT coalesce(event.message_from, event."user", event.reaction_from) AS user_id,
         coalesce(event.datetime, event.message_ts) AS ts, lat, lon
  FROM geo_events
  WHERE event_type IN ('message', 'reaction', 'subscription', 'registration')
    AND NOT isnan(lat) AND NOT isnan(lon)
), met AS (
  SELECT least(a.user_id, b.user_id) AS user_left, greatest(a.user_id, b.user_id) AS user_right, a.ts
  FROM seen a JOIN seen b
    ON a.user_id <> b.user_id AND a.ts BETWEEN b.ts AND b.ts + INTERVAL 15 MINUTE
  WHERE 2 * 6371 * asin(least(1, sqrt(
          sin(radians(a.lat - b.lat) / 2) ^ 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ^ 2))) <= 1
)
SELECT user_left, user_right, count(DISTINCT CAST(ts AS DATE)) AS days, min(ts) AS first_met, max(ts) AS last_met
FROM met GROUP BY ALL
"""


def user_encounters(
    normalized: DataFrame, radius_km: float = 1.0, gap_minutes: int = 15, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Pairs of users with events at most ``radius_km`` and ``gap_minutes`` apart, both inclusive.

    ``normalized`` has ``user_id``, ``ts``, ``lat`` and ``lon``; rows with a
    null or NaN among them are left out, and repeated rows change nothing. A
    meeting's time is its later event's. ``days`` counts the distinct dates of
    a pair's meetings, ``first_met`` and ``last_met`` are their ends.

    Space is cut into cells four times as wide as the radius, and time into
    slots of twice the gap. An event looks for later ones in every cell its
    limits reach into (about five), so events far apart never meet, and crowded
    cells are split into blocks.
    """
    if radius_km <= 0 or gap_minutes <= 0:
        raise ValueError("radius_km and gap_minutes must be positive")
    side, slot = 4 * radius_km, 2 * gap_minutes
    seen = (
        normalized.select("user_id", "ts", "lat", "lon")
        .dropna()
        .distinct()
        .withColumns(dict(zip("xyz", unit_xyz_km("lat", "lon"))))
        .withColumn("minute", F.expr("datediff(ts, DATE'1970-01-01') * 1440L + hour(ts) * 60 + minute(ts)"))
        .transform(materialize)
    )
    later = seen.select(
        *(F.col(c).alias(f"{c}_b") for c in ("user_id", "ts", "lat", "lon")),
        *(F.floor(F.col(c) / side).alias(c) for c in "xyz"),
        F.floor(F.col("minute") / slot).alias("slot"),
    )
    earlier = seen.withColumn("slot", F.explode(F.sequence(F.floor(F.col("minute") / slot), F.floor((F.col("minute") + gap_minutes) / slot))))
    for c in "xyz":
        reach = F.sequence(F.floor((F.col(c) - radius_km) / side), F.floor((F.col(c) + radius_km) / side))
        earlier = earlier.withColumn(c, F.explode(reach))
    earlier = earlier.drop("minute")
    met = blocked_join(earlier, later, ["x", "y", "z", "slot"], "ts", "ts_b", rows_per_block).where(
        (F.col("user_id") != F.col("user_id_b"))
        & (F.col("ts_b") >= F.col("ts"))
        & (F.col("ts_b") <= F.col("ts") + F.expr(f"INTERVAL '{int(gap_minutes)}' MINUTE"))
        & (haversine_km("lat", "lon", "lat_b", "lon_b") <= radius_km)
    )
    return met.groupBy(
        F.least("user_id", "user_id_b").alias("user_left"), F.greatest("user_id", "user_id_b").alias("user_right")
    ).agg(
        F.countDistinct(F.to_date("ts_b")).alias("days"),
        F.min("ts_b").alias("first_met"),
        F.max("ts_b").alias("last_met"),
    )
