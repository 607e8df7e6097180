"""Continuously maintained marts and edge tables fed by the event stream.

Every job reads the day-partitioned log as a file stream, runs until it has
caught up (``availableNow``) and returns the current table. Its checkpoint
folder lets a later call resume where the last one stopped: each file is read
once, state survives, and nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from geomarts.operators import activity, mobility, social
from geomarts.operators.events import dedup_events, normalize_events
from geomarts.operators.located import event_calendar
from geomarts.operators.nearest import nearest_zone
from geomarts.plans.marts import user_mart_from_located
from geomarts.session import materialize
from geomarts.streaming.common import (
    current_rows,
    epoch_writer,
    event_stream,
    finish_update,
    last_update,
    maybe_compact,
    read_changelog,
    run_until_caught_up,
)
from geomarts.streaming.position_state import track_last_positions


def _start(df: DataFrame, mode: str, state: str, sink=None, fmt: str | None = None):
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
    )
    if sink is not None:
        writer = writer.foreachBatch(sink)
        return writer.start()
    return writer.format(fmt).option("path", f"{state}/table").start()


def _located_stream(events: DataFrame, zones: DataFrame, distinct: bool) -> DataFrame:
    rows = normalize_events(events)
    if distinct:
        # No watermark: a copy may arrive any number of days later and must
        # still merge, so every event key stays in the state store.
        rows = dedup_events(rows)
    return nearest_zone(rows, zones).select(
        "user_id", "event_type", "ts", "lat", "lon", "zone_id", "city", "distance_km"
    )


WEEK_COUNTS = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)


def zone_mart_stream(
    spark: SparkSession, source: str, zones: DataFrame, state: str, files_per_trigger: int | None = None
) -> DataFrame:
    """The zone mart kept current from the stream; late rows count in their own week, whatever the lag."""
    located = _located_stream(event_stream(spark, source, files_per_trigger), zones, distinct=True)
    counts = activity.zone_week_counts(event_calendar(located))
    keys = ["zone_id", "month", "week", "event_type"]
    run_until_caught_up(_start(counts, "update", state, epoch_writer(f"{state}/counts", WEEK_COUNTS, keys)))
    current = current_rows(spark, f"{state}/counts", WEEK_COUNTS, keys)
    return activity.zone_mart_from_week_counts(current)


CURRENT_CITY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("act_zone_id", T.IntegerType()),
        T.StructField("act_city", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)


def current_city_stream(
    spark: SparkSession, source: str, zones: DataFrame, state: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Each user's current city, kept by a streaming max over (time, zone): late rows never win."""
    located = _located_stream(event_stream(spark, source, files_per_trigger), zones, distinct=False)
    current = mobility.current_city(located)
    run_until_caught_up(_start(current, "update", state, epoch_writer(f"{state}/current", CURRENT_CITY, ["user_id"])))
    return current_rows(spark, f"{state}/current", CURRENT_CITY, ["user_id"])


def subscription_edges_stream(
    spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct subscription edges appended exactly once to a Parquet table."""
    edges = social.subscription_edges(event_stream(spark, source, files_per_trigger))
    run_until_caught_up(_start(edges, "append", state, fmt="parquet"))
    return spark.read.schema("user_id bigint, channel_id bigint").parquet(f"{state}/table")


def contact_edges_stream(
    spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct undirected contacts appended exactly once to a Parquet table."""
    contacts = social.contact_edges(event_stream(spark, source, files_per_trigger))
    run_until_caught_up(_start(contacts, "append", state, fmt="parquet"))
    return spark.read.schema("user_left bigint, user_right bigint").parquet(f"{state}/table")


POSITIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)
POSITION_STATE = T.StructType(
    [
        T.StructField("ts_us", T.LongType()),
        T.StructField("lats", T.ArrayType(T.DoubleType())),
        T.StructField("lons", T.ArrayType(T.DoubleType())),
    ]
)


def _epoch_start() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def last_position_updates(events: DataFrame) -> DataFrame:
    """Stream of (user, time, position) sets, emitted whenever a user's latest set changes.

    A later time replaces the set, an older time changes nothing, another
    position at the latest time joins it. The state per user is only that
    set, so it does not grow with the user's history.
    """
    rows = events.where(
        F.col("event.user").isNotNull()
        & F.col("event.datetime").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    ).select(
        F.col("event.user").alias("user_id"),
        F.timestamp_diff("MICROSECOND", _epoch_start(), F.col("event.datetime")).alias("ts_us"),
        "lat",
        "lon",
    )
    return rows.groupBy("user_id").applyInPandasWithState(
        track_last_positions, POSITIONS, POSITION_STATE, "update", GroupStateTimeout.NoTimeout
    )


def _positions_table(current: DataFrame) -> DataFrame:
    return current.select(
        "user_id",
        F.timestamp_add("MICROSECOND", F.col("ts_us"), _epoch_start()).alias("ts"),
        "lat",
        "lon",
    )


def last_positions_stream(
    spark: SparkSession, source: str, state: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Each user's positions at their latest ``event.datetime``, kept by a per-user state."""
    updates = last_position_updates(event_stream(spark, source, files_per_trigger))
    writer = epoch_writer(f"{state}/positions", POSITIONS, ["user_id"])
    run_until_caught_up(_start(updates, "update", state, writer))
    return _positions_table(current_rows(spark, f"{state}/positions", POSITIONS, ["user_id"]))


# Buckets of user ids in the user-mart stream's event store.
USER_BUCKETS = 64

USER_MART_COLUMNS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("act_city", T.StringType()),
        T.StructField("home_city", T.StringType()),
        T.StructField("travel_count", T.LongType()),
        T.StructField("travel_array", T.ArrayType(T.StringType())),
        T.StructField("local_time", T.TimestampNTZType()),
    ]
)
LOCATED = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
    ]
)


def user_mart_stream(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    tz_names: DataFrame,
    state: str,
    home_days: int = 3,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """The full user mart kept current: each call rebuilds the rows of the users that new events touched.

    New distinct located events are appended to a store, one folder per epoch
    and, inside it, per bucket of user ids. A late row can change a user's
    home, visits and travels anywhere in their history, so once the stream has
    caught up the touched users' rows are recomputed from their whole stored
    history and published to the changelog; only the buckets holding touched
    users are read. A call that was interrupted is made up for by the next.
    """
    store, done = f"{state}/located", f"{state}/users_done"
    located = _located_stream(event_stream(spark, source, files_per_trigger), zones, distinct=True)
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS)).cast("int")
    schema = T.StructType([*LOCATED.fields, T.StructField("bucket", T.IntegerType())])

    def publish(batch: DataFrame, epoch_id: int) -> None:
        # One file per bucket, however many tasks the batch has.
        rows = batch.withColumn("bucket", bucket).repartition("bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/epoch={epoch_id}")

    run_until_caught_up(_start(located, "append", state, publish))
    last, through = last_update(spark, done)
    events = read_changelog(spark, store, schema)
    touched = events.where(F.col("epoch") > through).groupBy("user_id", "bucket").agg(F.max("epoch").alias("newest"))
    touched = touched.transform(materialize)
    newest = touched.agg(F.max("newest")).first()[0]
    if newest is not None:
        # At most USER_BUCKETS values: prunes the store to the touched buckets.
        buckets = [r.bucket for r in touched.select("bucket").distinct().collect()]
        history = events.where(F.col("bucket").isin(buckets))
        history = history.join(touched, history["user_id"].eqNullSafe(touched["user_id"]), "left_semi")
        rows = user_mart_from_located(history.drop("epoch", "bucket"), zones, tz_names, home_days, "nearest")
        rows.write.mode("overwrite").parquet(f"{state}/users/epoch={last + 1}")
        maybe_compact(spark, f"{state}/users", USER_MART_COLUMNS, ["user_id"], last + 1)
        finish_update(spark, done, last + 1, newest)
        last += 1
    return current_rows(spark, f"{state}/users", USER_MART_COLUMNS, ["user_id"], through_epoch=last)
