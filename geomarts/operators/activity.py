"""Activity per zone: weekly and monthly event counts by type.

Counts are aggregated once at the finest grain (zone, month, week, type) with
map-side partial aggregation; the monthly figures are sums of the weekly rows
over a window on that already-aggregated table, which holds at most a handful
of weeks per zone and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomarts.schemas import KNOWN_TYPES, TYPE_SUFFIX


def _time_keys(by_year: bool) -> list[str]:
    return ["year", "month"] if by_year else ["month"]


def zone_week_counts(calendar: DataFrame, by_year: bool = False) -> DataFrame:
    """Located events per zone, month, ISO week and event type (``n``).

    Without ``by_year`` the same month of different years is counted together;
    a week spanning two months gives a row for each month.
    """
    return calendar.groupBy("zone_id", *_time_keys(by_year), "week", "event_type").agg(
        F.count(F.lit(1)).alias("n")
    )


def zone_month_counts(calendar: DataFrame, by_year: bool = False) -> DataFrame:
    """Located events per zone, month and event type (``n``)."""
    return calendar.groupBy("zone_id", *_time_keys(by_year), "event_type").agg(
        F.count(F.lit(1)).alias("n")
    )


def _pivot_sums(source: DataFrame, keys: list[str], value, prefix: str) -> DataFrame:
    """One column per known type holding the summed value; a type with no rows is null."""
    return source.groupBy(*keys).agg(
        *[
            F.sum(F.when(F.col("event_type") == t, value)).alias(f"{prefix}_{TYPE_SUFFIX[t]}")
            for t in KNOWN_TYPES
        ]
    )


def zone_week_pivot(week_counts: DataFrame, by_year: bool = False) -> DataFrame:
    """Weekly counts per zone and month with one column per type (null, never 0)."""
    return _pivot_sums(week_counts, ["zone_id", *_time_keys(by_year), "week"], F.col("n"), "week")


def zone_month_pivot(month_counts: DataFrame, by_year: bool = False) -> DataFrame:
    """Monthly counts per zone with one column per type (null, never 0)."""
    return _pivot_sums(month_counts, ["zone_id", *_time_keys(by_year)], F.col("n"), "month")


def _with_month_sums(weekly: DataFrame, tkeys: list[str]) -> DataFrame:
    per_month = Window.partitionBy("zone_id", *tkeys)
    suffixes = [TYPE_SUFFIX[t] for t in KNOWN_TYPES]
    monthly = weekly.withColumns(
        {f"month_{s}": F.sum(f"week_{s}").over(per_month) for s in suffixes}
    )
    return monthly.select(
        *tkeys,
        "week",
        "zone_id",
        *[F.col(f"week_{s}").cast("bigint") for s in suffixes],
        *[F.col(f"month_{s}").cast("bigint") for s in suffixes],
    )


def zone_mart(calendar: DataFrame, by_year: bool = False) -> DataFrame:
    """Weekly and monthly counts of each event type per zone; one row per (month, week, zone).

    ``week_*`` count a type in the zone, month and week; ``month_*`` in the
    zone and month over all its weeks. ``*_user`` counts registrations. A type
    with no events is null. With ``by_year`` the calendar year joins the key.
    """
    tkeys = _time_keys(by_year)
    weekly = _pivot_sums(calendar, ["zone_id", *tkeys, "week"], F.lit(1), "week")
    return _with_month_sums(weekly, tkeys)


def zone_mart_from_week_counts(week_counts: DataFrame, by_year: bool = False) -> DataFrame:
    """The zone mart from already aggregated (zone, month, week, type, ``n``) counts."""
    tkeys = _time_keys(by_year)
    weekly = _pivot_sums(week_counts, ["zone_id", *tkeys, "week"], F.col("n"), "week")
    return _with_month_sums(weekly, tkeys)
