"""Friend candidates and the friend mart, maintained as the event stream arrives.

Pairs are not only added: a pair leaves when its users exchange a message, and
when a newer position moves one of them out of range. Each micro-batch
appends its own subscription edges, contacts and latest positions to the state
folder (one sub-folder per epoch, so a replayed epoch overwrites itself).

Only pairs that involve a touched user can change: one with a new position, a
new subscription or a new contact. Most users come in many micro-batches, so
their pairs are brought up to date once the stream has caught up, not after
each batch. For those users alone the positions are joined against everyone's
on the proximity grid, the channel and contact tests are re-run, and the update
writes one changelog row per affected pair: alive with its current values, or
retracted. The current table is each pair's latest row, if alive. A marker
records each finished update; an interrupted one is done again by the next call.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.operators import social
from geomarts.plans.marts import FRIEND_MART_SCHEMA, friend_mart_from_pipeline
from geomarts.session import materialize
from geomarts.streaming.common import (
    EPOCH,
    current_rows,
    event_stream,
    finish_update,
    last_update,
    maybe_compact,
    read_changelog,
    run_until_caught_up,
)

EDGES = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("channel_id", T.LongType())])
CONTACTS = T.StructType([T.StructField("user_left", T.LongType()), T.StructField("user_right", T.LongType())])
POSITIONS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)
ALIVE = "alive"
CANDIDATES = T.StructType([*CONTACTS.fields, T.StructField("km", T.DoubleType())])
CANDIDATE_LOG = T.StructType([*CANDIDATES.fields, T.StructField(ALIVE, T.BooleanType())])
MART_LOG = T.StructType([*FRIEND_MART_SCHEMA.fields, T.StructField(ALIVE, T.BooleanType())])
PAIR = ["user_left", "user_right"]


def _distinct_rows(rows: DataFrame) -> DataFrame:
    return rows.drop(EPOCH).distinct()


def _latest_positions(rows: DataFrame) -> DataFrame:
    return social.latest_positions(rows.drop(EPOCH))


# Per-epoch deltas of the social tables, with how each folds into its current state.
SOCIAL_TABLES = (
    ("edges", EDGES, ["user_id", "channel_id"], _distinct_rows),
    ("contacts", CONTACTS, PAIR, _distinct_rows),
    ("positions", POSITIONS, ["user_id"], _latest_positions),
)


def _alive(
    spark: SparkSession, path: str, schema: T.StructType, through_epoch: int
) -> DataFrame:
    """Pairs alive as of ``through_epoch``; none before the first."""
    if through_epoch < 0:
        return spark.createDataFrame([], schema).drop(ALIVE)
    current = current_rows(spark, path, schema, PAIR, through_epoch=through_epoch)
    return current.where(F.col(ALIVE)).drop(ALIVE)


def _touching(pairs: DataFrame, users: DataFrame) -> DataFrame:
    u = users.select("user_id")
    left = pairs.join(u.withColumnRenamed("user_id", "user_left"), "user_left", "left_semi")
    right = pairs.join(u.withColumnRenamed("user_id", "user_right"), "user_right", "left_semi")
    return left.unionByName(right).distinct()


def _log_rows(alive: DataFrame, before: DataFrame, schema: T.StructType) -> DataFrame:
    """Alive rows, plus a retraction for each pair alive before but not now."""
    gone = before.select(*PAIR).join(alive.select(*PAIR), PAIR, "left_anti")
    fields = [f.name for f in schema.fields if f.name != ALIVE]
    retracted = gone.select(
        *[F.col(c) if c in PAIR else F.lit(None).cast(schema[c].dataType).alias(c) for c in fields],
        F.lit(False).alias(ALIVE),
    )
    return alive.select(*fields).withColumn(ALIVE, F.lit(True)).unionByName(retracted)


def maintain_friends(
    spark: SparkSession,
    source: str,
    zones: DataFrame,
    tz_names: DataFrame,
    state: str,
    now: dt.datetime | str | None = None,
    files_per_trigger: int | None = None,
    radius_km: float = 1.0,
) -> None:
    """Consume the stream under ``source`` until caught up, keeping the changelogs in ``state``."""

    def publish(batch: DataFrame, epoch_id: int) -> None:
        tag = f"{EPOCH}={epoch_id}"
        social.subscription_edges(batch).write.mode("overwrite").parquet(f"{state}/edges/{tag}")
        social.contact_edges(batch).write.mode("overwrite").parquet(f"{state}/contacts/{tag}")
        social.last_positions(batch).write.mode("overwrite").parquet(f"{state}/positions/{tag}")
        for name, schema, keys, fold in SOCIAL_TABLES:
            maybe_compact(spark, f"{state}/{name}", schema, keys, epoch_id, fold=fold)

    query = (
        event_stream(spark, source, files_per_trigger)
        .writeStream.option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .foreachBatch(publish)
        .start()
    )
    run_until_caught_up(query)
    _update_pairs(spark, zones, tz_names, state, now, radius_km)


def _update_pairs(
    spark: SparkSession, zones: DataFrame, tz_names: DataFrame, state: str, now: dt.datetime | str | None, radius_km: float
) -> None:
    """Bring the pairs of all users touched since the last finished update up to date."""
    last, through = last_update(spark, f"{state}/done")
    # Read from the small delta folders of the new epochs.
    new = {name: read_changelog(spark, f"{state}/{name}", schema).where(F.col(EPOCH) > through) for name, schema, _, _ in SOCIAL_TABLES}
    users = (("positions", "user_id"), ("edges", "user_id"), ("contacts", "user_left"), ("contacts", "user_right"))
    touched = reduce(DataFrame.unionByName, (new[name].select(F.col(user).alias("user_id"), EPOCH) for name, user in users))
    touched = touched.groupBy("user_id").agg(F.max(EPOCH).alias(EPOCH)).transform(materialize)
    newest = touched.agg(F.max(EPOCH)).first()[0]
    if newest is None:
        return

    # The current social tables: the latest snapshot plus later epochs.
    edges, contacts, positions = (
        current_rows(spark, f"{state}/{name}", schema, keys, through_epoch=newest, fold=fold)
        for name, schema, keys, fold in SOCIAL_TABLES
    )
    pairs = materialize(social.position_pairs_touching(positions, touched, radius_km))
    nearby = social.pairs_within_radius(pairs)
    candidates = materialize(social.friend_candidates(social.nearby_channel_pairs(nearby, edges), contacts))
    # Only finished updates: one that was interrupted is written anew under the same number.
    before = _touching(_alive(spark, f"{state}/candidates", CANDIDATE_LOG, last), touched)
    number = last + 1
    _log_rows(candidates, before, CANDIDATE_LOG).write.mode("overwrite").parquet(f"{state}/candidates/{EPOCH}={number}")
    stages = {"friend_pair_zones": social.friend_pair_zones(candidates, pairs, zones)}
    mart = friend_mart_from_pipeline(stages, zones, tz_names, now, "nearest")
    _log_rows(mart, before, MART_LOG).write.mode("overwrite").parquet(f"{state}/mart/{EPOCH}={number}")
    maybe_compact(spark, f"{state}/candidates", CANDIDATE_LOG, PAIR, number)
    maybe_compact(spark, f"{state}/mart", MART_LOG, PAIR, number)
    finish_update(spark, f"{state}/done", number, newest)


def current_candidates(spark: SparkSession, state: str) -> DataFrame:
    """Friend candidates as of the last finished update."""
    return _alive(spark, f"{state}/candidates", CANDIDATE_LOG, last_update(spark, f"{state}/done")[0])


def current_friend_mart(spark: SparkSession, state: str) -> DataFrame:
    """The friend mart as of the last finished update."""
    return _alive(spark, f"{state}/mart", MART_LOG, last_update(spark, f"{state}/done")[0])
