"""Reports on how channels gather members and how long users stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.functions.time import event_time
from geomarts.operators.events import actor
from geomarts.operators.skew import blocked_join
from geomarts.schemas import KNOWN_TYPES


def registration_retention(events: DataFrame) -> DataFrame:
    """Users of each week's registrations who were active in every later week.

    ``cohort_week`` is the Monday of a user's earliest registration; users who
    never register are left out. Positions are not required, and repeated rows
    change nothing.
    """
    day = F.to_date("ts")
    rows = (
        events.where(F.col("event_type").isin(*KNOWN_TYPES))
        .select(actor().alias("user_id"), event_time().alias("ts"), "event_type")
        .where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
        .select("user_id", F.date_sub(day, F.weekday(day)).alias("week"), "event_type")
    )
    joined = F.min(F.when(F.col("event_type") == "registration", F.col("week")))
    weeks = rows.groupBy("user_id", "week").agg(joined.alias("joined"))
    cohorts = weeks.groupBy("user_id").agg(F.min("joined").alias("cohort_week")).where("cohort_week IS NOT NULL")
    since = (F.datediff("week", "cohort_week") / 7).cast("int")
    counts = (
        weeks.join(cohorts, "user_id")
        .where(F.col("week") >= F.col("cohort_week"))
        .groupBy("cohort_week", since.alias("weeks_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    # Everyone is active in the week they register, so that week counts the cohort.
    first = F.max(F.when(F.col("weeks_since") == 0, F.col("active_users")))
    cohort_users = first.over(Window.partitionBy("cohort_week"))
    return counts.select("cohort_week", "weeks_since", cohort_users.alias("cohort_users"), "active_users")


def channel_memberships(events: DataFrame) -> DataFrame:
    """When each user belonged to each channel: one row per stay, ``to_ts`` null while it lasts.

    A stay starts with a subscription while the user is not a member and ends
    with the next unsubscribe. At equal times subscriptions come first.
    Subscribing again as a member, unsubscribing as a non-member and repeated
    rows change nothing.
    """
    steps = (
        events.where(F.col("event_type").isin("subscription", "unsubscribe"))
        .select(
            F.col("event.user").alias("user_id"),
            F.col("event.subscription_channel").alias("channel_id"),
            event_time().alias("ts"),
            "event_type",
        )
        .dropna()
        .distinct()
    )
    order = Window.partitionBy("user_id", "channel_id").orderBy("ts", "event_type")
    before = F.coalesce(F.lag("event_type").over(order), F.lit("unsubscribe"))
    turns = steps.withColumn("before", before).where(F.col("event_type") != F.col("before"))
    stays = turns.withColumn("to_ts", F.lead("ts").over(order)).where(F.col("event_type") == "subscription")
    return stays.select("user_id", "channel_id", F.col("ts").alias("from_ts"), "to_ts")


def channel_recommendations(contacts: DataFrame, edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` channels a user lacks that have the most subscribers among their contacts.

    ``contacts`` are undirected messaging pairs and ``edges`` subscriptions.
    Equal numbers of contacts go to the lower ``channel_id``.
    """
    a, b = F.col("user_left"), F.col("user_right")
    ways = F.array(*[F.struct(x.alias("user_id"), y.alias("contact")) for x, y in ((a, b), (b, a))])
    known = contacts.where(a != b).select(F.inline(ways))
    theirs = edges.select(F.col("user_id").alias("contact"), "channel_id")
    counts = (
        blocked_join(known, theirs, ["contact"], "user_id", "channel_id")
        .groupBy("user_id", "channel_id")
        .agg(F.count(F.lit(1)).alias("contacts"))
        .join(edges, ["user_id", "channel_id"], "left_anti")
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("contacts"), "channel_id")
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("user_id", "channel_id", "rank", "contacts")


def channel_zone_reach_by_week(events: DataFrame, homes: DataFrame) -> DataFrame:
    """Per channel and ISO week: new subscriptions' users and the home zones they live in.

    ``home_zones_to_date`` counts the home zones of everyone who subscribed up
    to that week. A zone counts from the first week it appears in, so the
    running figure needs one row per channel and week, not the subscribers.
    """
    day = F.to_date(event_time())
    subscribed = (
        events.where(F.col("event_type") == "subscription")
        .select(
            F.col("event.subscription_channel").alias("channel_id"),
            F.date_part(F.lit("YEAROFWEEK"), day).cast("int").alias("iso_year"),
            F.weekofyear(day).alias("week"),
            F.col("event.user").alias("user_id"),
        )
        .dropna()
        .distinct()
        .join(homes.select("user_id", "home_zone_id"), "user_id", "left")
    )
    keys = ["channel_id", "iso_year", "week"]
    weekly = subscribed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count("home_zone_id").alias("with_home"),
        F.countDistinct("home_zone_id").alias("home_zones"),
    )
    new = (
        subscribed.where(F.col("home_zone_id").isNotNull())
        .groupBy("channel_id", "home_zone_id")
        .agg(F.min(F.struct("iso_year", "week")).alias("first"))
        .groupBy("channel_id", F.col("first.iso_year").alias("iso_year"), F.col("first.week").alias("week"))
        .agg(F.count(F.lit(1)).alias("new"))
    )
    so_far = Window.partitionBy("channel_id").orderBy("iso_year", "week")
    to_date = F.sum(F.coalesce("new", F.lit(0))).over(so_far)
    return weekly.join(new, keys, "left").select(
        *keys, "subscribers", "with_home", "home_zones", to_date.alias("home_zones_to_date")
    )
