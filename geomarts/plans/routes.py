"""Routes that many users travel: cities visited in the same order, with or without stops between them."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_routes(visit_rows: DataFrame, least_users: int = 3, percent: int = 2) -> DataFrame:
    """``route`` (two zones or more, in order) and ``users``, the distinct users who travelled it.

    ``visit_rows`` has one row per visit. A user travelled a route if its zones
    occur among their visits in that order, whatever lies between them; a zone may
    occur again, also directly. Routes of any length count, if at least
    ``least_users`` and ``percent`` percent of all users travelled them. No visits
    give an empty result.

    Spark grows routes zone by zone and drops each one as soon as too few users
    are left, as no longer route can have more.
    """
    ordered = F.array_sort(F.collect_list(F.struct("ts", "zone_id")))
    trips = visit_rows.groupBy("user_id").agg(F.transform(ordered, lambda v: F.array(v["zone_id"])).alias("sequence"))
    trips = trips.select("sequence").persist()
    try:
        users = trips.count()
        least = max(least_users, -(-users * percent // 100))
        if users < least:
            return visit_rows.sparkSession.createDataFrame([], "route array<int>, users bigint")
        # Half a user less, so that rounding cannot raise the limit.
        span = PrefixSpan(minSupport=(least - 0.5) / users, maxPatternLength=2**31 - 1, sequenceCol="sequence")
        found = span.findFrequentSequentialPatterns(trips)
        return found.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("route"), F.col("freq").alias("users"))
    finally:
        trips.unpersist()
