"""Reports on cities: active users over any span of days, and importance by how people travel."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A summary takes up to 2 ** PRECISION bytes; estimates are then within 2.5 % in 99 of 100 cases.
PRECISION = 13
SPANS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}


def daily_user_sketches(located: DataFrame) -> DataFrame:
    """``zone_id``, ``day`` and ``users``: a summary of the distinct users seen in the zone that UTC day.

    Summaries can be merged, so the users of any set of zones and days can be
    estimated from them without the events. Repeated rows change nothing.
    """
    seen = located.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    return seen.groupBy("zone_id", F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))


def rolling_active_users(sketches: DataFrame, spans: Mapping[str, int] = SPANS) -> DataFrame:
    """Estimated distinct users per zone in the days ending with each day that has a summary.

    ``spans`` gives a column's name and its number of days. A summary is merged
    into each of the days whose span it falls in; the events are not read again.
    """
    longest = max(spans.values())
    days = sketches.select("zone_id", "day")
    reach = F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("age")
    aged = sketches.select("zone_id", "users", F.col("day").alias("seen"), reach).withColumn("day", F.date_add("seen", F.col("age")))
    counts = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("users")))).alias(name) for name, n in spans.items()
    ]
    return aged.join(days, ["zone_id", "day"], "left_semi").groupBy("zone_id", "day").agg(*counts)


def city_importance(moves: DataFrame, zones: DataFrame, damping: float = 0.85) -> DataFrame:
    """``zone_id``, ``city`` and ``importance`` (adding up to 1) of every zone that people moved from or to.

    ``moves`` has ``from_zone_id``, ``to_zone_id`` and ``moves``. A zone passes its
    importance on to where its visitors go next, in proportion; one that nobody
    leaves passes it on to all zones equally. Counting the moves is Spark's work;
    what is left has at most one row per pair of cities and is solved in memory,
    to a relative error below 1e-9. Without moves the result is empty.
    """
    flows = moves.select("from_zone_id", "to_zone_id", F.col("moves").cast("double").alias("moves")).toArrow()
    start, end, n = (flows.column(c).to_numpy() for c in ("from_zone_id", "to_zone_id", "moves"))
    ids, places = np.unique(np.concatenate((start, end)), return_inverse=True)
    start, end = places[: len(start)], places[len(start) :]
    size = max(len(ids), 1)
    leaving = np.bincount(start, n, len(ids))
    share = n / leaving[start]
    rank, change = np.full(len(ids), 1 / size), 1.0
    while len(ids) and change > 1e-10:
        passed = np.bincount(end, share * rank[start], len(ids)) + rank[leaving == 0].sum() / size
        new = (1 - damping) / size + damping * passed
        rank, change = new, np.abs(new / rank - 1).max()
    table = pa.table({"zone_id": pa.array(ids, pa.int32()), "importance": pa.array(rank, pa.float64())})
    ranked = moves.sparkSession.createDataFrame(table)
    return ranked.join(zones.select("zone_id", "city"), "zone_id").select("zone_id", "city", "importance")
