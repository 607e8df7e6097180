"""The social graph: subscriptions, contacts, last positions and friend candidates.

Friend candidates are pairs of users within a radius of each other who share a
channel and have never messaged. The naive plan, a self-join of subscribers
per channel, grows with the square of a channel's audience. Here the pairs are
built from proximity first: each last position is placed in a 3-D cube of side
equal to the radius and joined only with positions of the same or the 26
adjacent cubes, which is exact because a chord is never longer than its arc.
The channel and contact tests then run on the few nearby pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.geo import cube_cell, haversine_km, neighbour_cells
from geomarts.operators.graph import connected_components
from geomarts.operators.nearest import nearest_zone
from geomarts.operators.pair_counts import USERS_PER_BLOCK, count_shared
from geomarts.operators.skew import MAX_COPIED_ROWS, ROWS_PER_BLOCK, blocked_join, copied
from geomarts.operators.topk import top_per_group
from geomarts.session import materialize


def subscription_edges(events: DataFrame) -> DataFrame:
    """Distinct (user, channel) edges of subscription events; positions are not required.

    Only ``event.user`` names the subscriber.
    """
    return (
        events.where(
            (F.col("event_type") == "subscription")
            & F.col("event.user").isNotNull()
            & F.col("event.subscription_channel").isNotNull()
        )
        .select(
            F.col("event.user").alias("user_id"),
            F.col("event.subscription_channel").alias("channel_id"),
        )
        .distinct()
    )


def contact_edges(events: DataFrame) -> DataFrame:
    """Distinct undirected pairs of users who exchanged a message, smaller id left.

    Both ends must be set; positions are not required. A message to oneself
    gives a pair of equal ids.
    """
    a, b = F.col("event.message_from"), F.col("event.message_to")
    return (
        events.where((F.col("event_type") == "message") & a.isNotNull() & b.isNotNull())
        .select(F.least(a, b).alias("user_left"), F.greatest(a, b).alias("user_right"))
        .distinct()
    )


def channel_subscriber_counts(edges: DataFrame) -> DataFrame:
    """Distinct subscribers per channel."""
    return edges.groupBy("channel_id").agg(F.countDistinct("user_id").alias("subscribers"))


def last_positions(events: DataFrame) -> DataFrame:
    """Every distinct position of each user at their latest ``event.datetime``.

    Any event type counts, but only ``event.user`` names the user and only
    ``event.datetime`` gives the time, so messages and reactions never move a
    user here. Two positions at the same latest time give two rows.

    The latest time per user is a partial aggregation; rows are then matched
    on (user, time), a key that spreads even a very active user's rows.
    """
    rows = (
        events.where(
            F.col("event.user").isNotNull()
            & F.col("event.datetime").isNotNull()
            & F.col("lat").isNotNull()
            & F.col("lon").isNotNull()
        )
        .select(
            F.col("event.user").alias("user_id"),
            F.col("event.datetime").alias("ts"),
            "lat",
            "lon",
        )
    )
    return latest_positions(rows)


def latest_positions(rows: DataFrame) -> DataFrame:
    """Distinct (user, ts, lat, lon) rows at each user's greatest ``ts``."""
    rows = rows.select("user_id", "ts", "lat", "lon").distinct()
    return top_per_group(rows, ["user_id"], ["ts"], ties=True)


def shared_channel_pairs(edges: DataFrame, users_per_block: int = USERS_PER_BLOCK) -> DataFrame:
    """Distinct pairs ``user_left < user_right`` sharing a channel, with ``n_shared`` channels.

    The result is quadratic in a channel's audience and all of it is kept.
    Pairs are counted where they are made, see
    :func:`~geomarts.operators.pair_counts.count_shared`.
    """
    return count_shared(edges.select("user_id", F.col("channel_id").alias("item")), users_per_block).select(
        "user_left", "user_right", "n_shared"
    )


def uncontacted_channel_pairs(shared: DataFrame, contacts: DataFrame) -> DataFrame:
    """Channel-sharing pairs that never exchanged a message in either direction."""
    return shared.select("user_left", "user_right").join(
        copied(contacts.select("user_left", "user_right")), ["user_left", "user_right"], "left_anti"
    )


def position_pairs_within(
    positions: DataFrame, radius_km: float = 1.0, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Position-level pairs of different users at most ``radius_km`` apart.

    One row per combination of a position of ``user_left`` and one of
    ``user_right`` (``user_left < user_right``) within the radius, inclusive,
    with the haversine ``km``. ``single`` tells that both users have one
    position only, so that no other row holds the pair. Candidates come from an
    equi-join on 3-D grid cells, so no pair of far-apart users is ever formed;
    crowded cells are split by :func:`~geomarts.operators.skew.blocked_join`.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    pos = positions.select("user_id", "lat", "lon").withColumn(
        "cell", cube_cell("lat", "lon", radius_km)
    ).transform(materialize)
    several = materialize(pos.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("user_id"))
    if several.isEmpty():
        return _single_pairs(pos, radius_km, rows_per_block)
    others = materialize(pos.join(several, "user_id", "left_anti"))
    touching = position_pairs_touching(pos, several, radius_km, rows_per_block).withColumn("single", F.lit(False))
    return _single_pairs(others, radius_km, rows_per_block).unionByName(touching)


def _single_pairs(pos: DataFrame, radius_km: float, rows_per_block: int) -> DataFrame:
    """The pairs of users who each have one row in ``pos``, which has their ``cell``."""
    left = pos.select(
        F.col("user_id").alias("user_left"),
        F.col("lat").alias("lat_left"),
        F.col("lon").alias("lon_left"),
        "cell",
    )
    right = pos.select(
        F.col("user_id").alias("user_right"),
        F.col("lat").alias("lat_right"),
        F.col("lon").alias("lon_right"),
        F.explode(neighbour_cells("cell")).alias("cell"),
    )
    cand = blocked_join(left, right, ["cell"], "user_left", "user_right", rows_per_block)
    km = haversine_km("lat_left", "lon_left", "lat_right", "lon_right")
    return (
        cand.where(F.col("user_left") < F.col("user_right"))
        .withColumn("km", km)
        .where(F.col("km") <= radius_km)
        .drop("cell")
        .withColumn("single", F.lit(True))
    )


def position_pairs_touching(
    positions: DataFrame, users: DataFrame, radius_km: float = 1.0, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """The rows of :func:`position_pairs_within` for pairs with at least one user in ``users``.

    Only the positions of ``users`` are joined against all positions, so the
    cost follows the number of users that changed, not the whole population.
    """
    if radius_km <= 0:
        raise ValueError("radius_km must be positive")
    pos = positions.select("user_id", "lat", "lon").withColumn("cell", cube_cell("lat", "lon", radius_km)).transform(materialize)
    mine = pos.join(users.select("user_id").distinct(), "user_id", "left_semi")
    left = mine.select(F.col("user_id").alias("ua"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"), "cell")
    right = pos.select(
        F.col("user_id").alias("ub"),
        F.col("lat").alias("lat_b"),
        F.col("lon").alias("lon_b"),
        F.explode(neighbour_cells("cell")).alias("cell"),
    )
    cand = blocked_join(left, right, ["cell"], "ua", "ub", rows_per_block).where(F.col("ua") != F.col("ub"))
    a_left = F.col("ua") < F.col("ub")
    oriented = cand.select(
        F.least("ua", "ub").alias("user_left"),
        F.greatest("ua", "ub").alias("user_right"),
        F.when(a_left, F.col("lat_a")).otherwise(F.col("lat_b")).alias("lat_left"),
        F.when(a_left, F.col("lon_a")).otherwise(F.col("lon_b")).alias("lon_left"),
        F.when(a_left, F.col("lat_b")).otherwise(F.col("lat_a")).alias("lat_right"),
        F.when(a_left, F.col("lon_b")).otherwise(F.col("lon_a")).alias("lon_right"),
    )
    km = haversine_km("lat_left", "lon_left", "lat_right", "lon_right")
    # A pair of two listed users is found from both sides; keep it once.
    return oriented.withColumn("km", km).where(F.col("km") <= radius_km).distinct()


def pairs_within_radius(position_pairs: DataFrame) -> DataFrame:
    """One row per user pair within the radius, ``km`` the least distance over their positions.

    Pairs marked ``single`` have one row already and stay where they are.
    """
    least = lambda df: df.groupBy("user_left", "user_right").agg(F.min("km").alias("km"))
    if "single" not in position_pairs.columns:
        return least(position_pairs)
    return position_pairs.where("single").select("user_left", "user_right", "km").unionByName(
        least(position_pairs.where("NOT single"))
    )


def nearby_channel_pairs(nearby: DataFrame, edges: DataFrame) -> DataFrame:
    """Nearby pairs whose users share at least one channel.

    Each pair meets the left user's channels and keeps itself when the right
    user holds one of them: two equi-joins on the few nearby pairs instead of
    a self-join of every channel's audience. Where people crowd, the pairs are
    many; up to :data:`~geomarts.operators.skew.MAX_COPIED_ROWS` subscriptions
    are therefore brought to the pairs, as one list per user.
    """
    edges = edges.select("user_id", "channel_id").transform(materialize)
    if edges.count() <= MAX_COPIED_ROWS:
        lists = edges.groupBy("user_id").agg(F.collect_set("channel_id").alias("channels"))
        for side in ("left", "right"):
            theirs = lists.select(F.col("user_id").alias(f"user_{side}"), F.col("channels").alias(f"channels_{side}"))
            nearby = nearby.join(F.broadcast(theirs), f"user_{side}")
        sharing = nearby.where(F.arrays_overlap("channels_left", "channels_right"))
        return sharing.select("user_left", "user_right", "km")
    left_ch = edges.select(F.col("user_id").alias("user_left"), "channel_id")
    right_ch = edges.select(F.col("user_id").alias("user_right"), "channel_id")
    with_channel = nearby.select("user_left", "user_right").join(left_ch, "user_left")
    sharing = with_channel.join(right_ch, ["user_right", "channel_id"], "left_semi").select(
        "user_left", "user_right"
    ).distinct()
    return nearby.join(sharing, ["user_left", "user_right"], "left_semi")


def friend_candidates(nearby_sharing: DataFrame, contacts: DataFrame) -> DataFrame:
    """Nearby channel-sharing pairs that never messaged each other."""
    return nearby_sharing.join(copied(contacts), ["user_left", "user_right"], "left_anti")


def pair_positions(pairs: DataFrame, positions: DataFrame) -> DataFrame:
    """Every combination of a last position of each user of a pair, with its distance.

    Pairs where either user has no position are dropped.
    """
    positions = copied(positions.select("user_id", "lat", "lon"))
    pl = positions.select(
        F.col("user_id").alias("user_left"), F.col("lat").alias("lat_left"), F.col("lon").alias("lon_left")
    )
    pr = positions.select(
        F.col("user_id").alias("user_right"),
        F.col("lat").alias("lat_right"),
        F.col("lon").alias("lon_right"),
    )
    return (
        pairs.select("user_left", "user_right")
        .join(pl, "user_left")
        .join(pr, "user_right")
        .select(
            "user_left",
            "user_right",
            "lat_left",
            "lon_left",
            "lat_right",
            "lon_right",
            haversine_km("lat_left", "lon_left", "lat_right", "lon_right").alias("km"),
        )
    )


def friend_pair_zones(
    candidates: DataFrame, position_pairs: DataFrame, zones: DataFrame
) -> DataFrame:
    """Every zone nearest to the left user of each candidate pair, ties kept.

    Only the left user's positions lying within the radius of some position
    of the right user count. The pair's minimum is the least distance from
    such a position to any zone centre; each zone reaching it gives a row.
    """
    left_pos = (
        position_pairs.join(candidates.select("user_left", "user_right"), ["user_left", "user_right"], "left_semi")
        .select("user_left", "user_right", "lat_left", "lon_left")
        .distinct()
    )
    near = nearest_zone(left_pos, zones, lat="lat_left", lon="lon_left", keep_ties=True)
    per_pair = Window.partitionBy("user_left", "user_right")
    return (
        near.withColumn("_min", F.min("distance_km").over(per_pair))
        .where(F.col("distance_km") == F.col("_min"))
        .select("user_left", "user_right", "zone_id", F.col("distance_km").alias("km"))
        .distinct()
    )


def contact_components(contacts: DataFrame) -> DataFrame:
    """Connected components of the undirected contact graph.

    ``component`` is the smallest user id of the component and ``size`` its
    number of users. A self-loop contributes only its user.
    """
    found = connected_components(contacts, "user_left", "user_right").transform(materialize)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, "component").select(F.col("node").alias("user_id"), "component", "size")
