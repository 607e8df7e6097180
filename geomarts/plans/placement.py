"""Positions for events that were sent without one, and users near each other at any distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km, neighbour_cells, unit_xyz_km
from geomarts.functions.time import event_time
from geomarts.operators.events import EVENT_KEY, actor, hash_bodies
from geomarts.operators.sequence import time_bucket
from geomarts.schemas import EARTH_RADIUS_KM, KNOWN_TYPES
from geomarts.session import materialize

# Each event looks through all earlier positions of its user.
PLACED_EVENTS_SQL = """
WITH rows AS (
  SELECT event, event_type, lat, lon,
         coalesce(event.message_from, event."user", event.reaction_from) AS user_id,
         coalesce(event.datetime, event.message_ts) AS ts
  FROM geo_events
), events AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT DISTINCT * FROM rows WHERE event_type IN ('message', 'reaction', 'subscription', 'registration'))
), last AS (
  SELECT e.id, max(row(p.ts, p.lat, p.lon)) AS p
  FROM events e JOIN rows p ON p.user_id = e.user_id AND p.ts <= e.ts AND p.lat IS NOT NULL AND p.lon IS NOT NULL
  WHERE e.lat IS NULL OR e.lon IS NULL GROUP BY e.id
)
SELECT user_id, event_type, ts,
       CASE WHEN lat IS NULL OR lon IS NULL THEN p[2] ELSE lat END AS lat,
       CASE WHEN lat IS NULL OR lon IS NULL THEN p[3] ELSE lon END AS lon,
       CASE WHEN lat IS NULL OR lon IS NULL THEN p[1] ELSE ts END AS position_ts
FROM events LEFT JOIN last USING (id)
"""

# All pairs of positions compared.
NEAREST_USERS_SQL = """
WITH seen AS (
  SELECT event."user" AS user_id, event.datetime AS ts, lat, lon FROM geo_events
  WHERE event."user" IS NOT NULL AND event.datetime IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
), here AS (
  SELECT DISTINCT user_id, lat, lon FROM seen JOIN (SELECT user_id, max(ts) AS ts FROM seen GROUP BY user_id) USING (user_id, ts)
), apart AS (
  SELECT a.user_id, b.user_id AS neighbour_id, min(2 * 6371 * asin(least(1, sqrt(
           sin(radians(b.lat - a.lat) / 2) ^ 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2)))) AS km
  FROM here a JOIN here b ON a.user_id <> b.user_id GROUP BY ALL
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(km, 9), neighbour_id) AS INT) AS rank, neighbour_id, km
FROM apart QUALIFY rank <= 5
"""


def placed_events(events: DataFrame, bucket: str = "hour") -> DataFrame:
    """Every distinct event of a known type, placed at its own or its user's last earlier position.

    An event that lacks ``lat`` or ``lon`` takes both from the user's latest
    located row of any type that is not after it (the greatest position among
    equal times). ``position_ts`` is that row's time, or the event's own where it
    has a position. Events without a user, a time or an earlier position stay,
    with nulls.

    A plain as-of join sorts a user's whole history in one task. Here events and
    positions meet within an hour (or day), and each such bucket starts from the
    last position of the buckets before it, which takes one row per bucket.
    """
    named = hash_bodies(events).withColumns({"user_id": actor(), "ts": event_time()})
    distinct = named.where(F.col("event_type").isin(*KNOWN_TYPES)).select(*EVENT_KEY, "user_id", "ts").dropDuplicates([*EVENT_KEY])
    distinct = distinct.drop("event").transform(materialize)
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    dated = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    own = distinct.where(located).withColumn("position_ts", F.col("ts"))
    lost = distinct.where(~located & ~dated).select("user_id", "event_type", "ts", *[F.lit(None).cast(t).alias(c) for c, t in (("lat", "double"), ("lon", "double"), ("position_ts", "timestamp_ntz"))])

    spots = named.where(located & dated).groupBy("user_id", "ts").agg(F.max(F.struct("ts", "lat", "lon")).alias("at"))
    asking = distinct.where(~located & dated).select("user_id", "event_type", "ts", F.lit(None).cast(spots.schema["at"].dataType).alias("at"))
    both = spots.select("user_id", F.lit(None).cast("string").alias("event_type"), "ts", "at").unionByName(asking)
    both = both.withColumn("_bucket", time_bucket(F.col("ts"), bucket)).transform(materialize)

    before = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.groupBy("user_id", "_bucket").agg(F.max("at").alias("_last"))
    starts = starts.select("user_id", "_bucket", F.last("_last", ignorenulls=True).over(before).alias("_start"))
    # A position comes before the events of its own time.
    so_far = Window.partitionBy("user_id", "_bucket").orderBy("ts", F.col("at").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (
        both.withColumn("at", F.last("at", ignorenulls=True).over(so_far))
        .where(F.col("event_type").isNotNull())
        .join(starts, ["user_id", "_bucket"])
        .withColumn("at", F.coalesce("at", "_start"))
        .select("user_id", "event_type", "ts", "at.lat", "at.lon", F.col("at.ts").alias("position_ts"))
    )
    columns = ("user_id", "event_type", "ts", "lat", "lon", "position_ts")
    return own.select(*columns).unionByName(found).unionByName(lost)


# Side in km of the smallest cubes, and how much wider each ring's cubes are.
SMALLEST_KM, WIDER = 0.1, 8


def _cell(side: float) -> F.Column:
    return F.struct(*(F.floor(F.col(c) / side).alias(c) for c in "xyz"))


def nearest_users(positions: DataFrame, k: int = 5) -> DataFrame:
    """``user_id``, ``rank``, ``neighbour_id`` and ``km``: the ``k`` users nearest to each user.

    ``positions`` has ``user_id``, ``lat`` and ``lon``, and may hold several
    positions of a user; the least distance counts. Equal distances go by the
    lower id.

    Places are looked at instead of users, so a crowd at one point costs as much
    as one user there. Each place first asks the cubes around it how many users
    they hold. That bounds the distance to its ``k`` nearest; if the bound lies
    within the cubes asked, only those that reach into it are searched, else the
    place asks again among cubes eight times as wide. Neither a crowd nor a
    desert makes a place compare itself with everyone.
    """
    first = F.row_number().over(Window.partitionBy("user_id").orderBy("lat", "lon")) == 1
    rows = positions.select("user_id", "lat", "lon").dropna().where(~F.isnan("lat") & ~F.isnan("lon")).distinct()
    rows = rows.withColumn("first", first.cast("int")).transform(materialize)
    members = rows.withColumn("n", F.row_number().over(Window.partitionBy("lat", "lon").orderBy("user_id"))).where(F.col("n") <= k + 1)
    places = (
        rows.groupBy("lat", "lon")
        .agg(F.sum("first").alias("users"))
        .withColumns(dict(zip("xyz", unit_xyz_km("lat", "lon"))))
        .join(members.groupBy("lat", "lon").agg(F.collect_list("user_id").alias("ids")), ["lat", "lon"])
        .transform(materialize)
    )
    asking, side, found = places.select("lat", "lon", *"xyz"), SMALLEST_KM, []
    while True:
        wide = side * WIDER
        last = wide > 2 * EARTH_RADIUS_KM
        inner = places.groupBy(_cell(side).alias("inner")).agg(F.sum("users").alias("users"))
        middle = [(F.col(f"inner.{c}") + 0.5) * side for c in "xyz"]
        inner = inner.withColumn("outer", F.struct(*(F.floor(m / wide).alias(c) for m, c in zip(middle, "xyz"))))
        around = asking.withColumn("outer", F.explode(neighbour_cells(_cell(wide)))).join(inner, "outer")
        apart = F.sqrt(sum((F.col(c) - m) * (F.col(c) - m) for c, m in zip("xyz", middle)))
        corner = side * 3**0.5 / 2 + 1e-6
        nearest = Window.partitionBy("lat", "lon").orderBy("apart").rowsBetween(Window.unboundedPreceding, 0)
        around = around.withColumn("apart", apart).withColumn("within", F.sum("users").over(nearest)).drop("outer", "users")
        enough = F.min(F.when(F.col("within") > k, F.col("apart") + corner)).over(Window.partitionBy("lat", "lon"))
        around = around.withColumn("bound", F.coalesce(enough, F.lit(float("inf")))).transform(materialize)
        sure = F.lit(True) if last else F.col("bound") <= wide
        found.append(around.where(sure & (F.col("apart") - corner <= F.col("bound"))).select("lat", "lon", "inner"))
        asking = around.where(~sure).select("lat", "lon", *"xyz").distinct()
        if last or asking.isEmpty():
            break
        side = wide
    near = None
    for turn, cells in enumerate(found):
        width = SMALLEST_KM * WIDER**turn
        other = places.select(F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"), "ids", _cell(width).alias("inner"))
        pairs = cells.join(other, "inner").select("lat", "lon", haversine_km("lat", "lon", "lat_b", "lon_b").alias("km"), "ids")
        near = pairs if near is None else near.unionByName(pairs)
    by_distance = Window.partitionBy("lat", "lon").orderBy("km", "neighbour_id")
    near = near.select("lat", "lon", "km", F.explode("ids").alias("neighbour_id")).groupBy("lat", "lon", "neighbour_id").agg(F.min("km").alias("km"))
    near = near.withColumn("n", F.row_number().over(by_distance)).where(F.col("n") <= k + 1).drop("n")
    ranked = Window.partitionBy("user_id").orderBy("km", "neighbour_id")
    return (
        rows.select("user_id", "lat", "lon")
        .join(near, ["lat", "lon"])
        .where("user_id != neighbour_id")
        .groupBy("user_id", "neighbour_id")
        .agg(F.min("km").alias("km"))
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("user_id", "rank", "neighbour_id", "km")
    )
