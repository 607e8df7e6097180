"""Keep the zone mart current as day partitions of the log arrive.

Each batch of days is merged into a store of distinct located events,
partitioned by month, and only the months the batch touches are recounted and
rewritten in the mart. A re-delivered copy of an event already in the store is
dropped by an anti-join on the event key, restricted by partition pruning to
the batch's months (an event's month is fixed by its own time, so a copy always
lands in the same month). Counts therefore equal a full rebuild over all days
fed so far, whatever the order of the batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from geomarts.operators import activity
from geomarts.operators.events import EVENT_KEY, dedup_events, normalize_events
from geomarts.operators.nearest import nearest_zone
from geomarts.plans.marts import ZONE_MART_SCHEMA
from geomarts.schemas import EVENT_PAYLOAD
from geomarts.sources.marts import missing_path, read_mart

STORE_SCHEMA = (
    f"event {EVENT_PAYLOAD.simpleString()}, event_type string, lat double, lon double, "
    "zone_id int, week int, month int"
)


def _read_store(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return spark.createDataFrame([], STORE_SCHEMA)


def merge_day_batch(
    spark: SparkSession, batch: DataFrame, zones: DataFrame, store_path: str, mart_path: str
) -> list[int]:
    """Merge one batch of log rows into the store and rewrite the months it touches.

    Returns the touched months. The months are taken from the batch itself,
    not from the rows that turned out to be new, so re-running a batch after
    a failure rewrites the same partitions from the store and converges.
    """
    distinct = dedup_events(normalize_events(batch)).where(F.col("ts").isNotNull())
    located = nearest_zone(distinct, zones).select(
        *EVENT_KEY, "zone_id", F.weekofyear("ts").alias("week"), F.month("ts").alias("month")
    )
    # At most twelve values: the calendar bounds this collection.
    months = sorted(r.month for r in located.select("month").distinct().collect())
    if not months:
        return []
    known = _read_store(spark, store_path).where(F.col("month").isin(months))
    fresh = located.join(known.select(*EVENT_KEY), list(EVENT_KEY), "left_anti")
    fresh.write.mode("append").partitionBy("month").parquet(store_path)
    store = _read_store(spark, store_path).where(F.col("month").isin(months))
    mart = activity.zone_mart(store.select("zone_id", "month", "week", "event_type"))
    (
        mart.repartition("month", "week")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "week")
        .parquet(mart_path)
    )
    return months


def build_incrementally(
    spark: SparkSession,
    events: DataFrame,
    zones: DataFrame,
    store_path: str,
    mart_path: str,
    days: Sequence[dt.date],
    batch_days: int = 7,
) -> DataFrame:
    """Feed the log's ``days`` in batches of ``batch_days`` and return the mart read back.

    A log without located events gives an empty mart.
    """
    for i in range(0, len(days), batch_days):
        chunk = list(days[i : i + batch_days])
        merge_day_batch(spark, events.where(F.col("date").isin(chunk)), zones, store_path, mart_path)
    try:
        return read_mart(spark, mart_path, ZONE_MART_SCHEMA).select(*ZONE_MART_SCHEMA.fieldNames())
    except AnalysisException as error:
        if not missing_path(error):
            raise
        return spark.createDataFrame([], ZONE_MART_SCHEMA)
