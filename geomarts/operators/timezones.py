"""Time zones of city zones, and the local wall-clock time of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.nearest import nearest_zone, zones_with_centre
from geomarts.schemas import DEFAULT_TZ

POLICIES = ("nearest", "drop", "default")


def zone_tz_match(zones: DataFrame, tz_names: DataFrame) -> DataFrame:
    """Each zone's own time-zone name: the smallest name containing the city name.

    The match is an exact substring test (case, spaces and underscores matter),
    so 'Sydney' gives Australia/Sydney while 'Broken Hill' or 'dubbo' give
    null. Smallest is plain code-point order. A null or empty city gives null.
    Zones without a centre still get a row.

    Every part of every name is listed with the smallest name it occurs in, so
    the test is an equi-join and works for any number of names.
    """
    starts = tz_names.where(F.length("tz_name") > 0).select(
        "tz_name", F.explode(F.sequence(F.lit(1), F.length("tz_name"))).alias("start")
    )
    ends = F.explode(F.sequence(F.lit(1), F.length("tz_name") - F.col("start") + 1))
    parts = (
        starts.select("tz_name", "start", ends.alias("size"))
        .groupBy(F.substring("tz_name", F.col("start"), F.col("size")).alias("city"))
        .agg(F.min("tz_name").alias("tz"))
    )
    return zones.select("zone_id", "city").distinct().join(parts, "city", "left").select("zone_id", "city", "tz")


def zone_own_tz(zones: DataFrame, tz_names: DataFrame) -> DataFrame:
    """``(zone_id, tz)``: the time zone given in the sheet, else the match by name, else null.

    Only a sheet with a ``tz`` column gives any; an empty value there is no
    time zone.
    """
    matched = zone_tz_match(zones, tz_names).select("zone_id", "tz")
    if "tz" not in zones.columns:
        return matched
    given = zones.where(F.col("tz") != "").groupBy("zone_id").agg(F.min("tz").alias("_given"))
    return matched.join(given, "zone_id", "left").select("zone_id", F.coalesce("_given", "tz").alias("tz"))


def zone_tz_resolution(zones: DataFrame, tz_names: DataFrame) -> DataFrame:
    """Every zone with a centre gets a time zone: its own, else the nearest zone's.

    ``own_tz`` is the zone's own (see :func:`zone_own_tz`); ``tz`` is ``own_tz`` when set, else the
    ``own_tz`` of the nearest zone (centre to centre, ties to the lowest id)
    that has one; ``tz_zone_id`` names the zone that supplied ``tz``. Both are
    null when no zone matches at all. Zones without a centre get no row.
    """
    own = zone_own_tz(zones, tz_names).withColumnRenamed("tz", "own_tz")
    centred = zones_with_centre(zones).select("zone_id", "city", "lat", "lon").join(own, "zone_id")
    with_tz = centred.where(F.col("own_tz").isNotNull())
    need = centred.where(F.col("own_tz").isNull())
    # nearest_zone names the chosen zone zone_id; keep the asking zone apart.
    borrowed = (
        need.select(F.col("zone_id").alias("asking"), F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
        .transform(
            lambda d: nearest_zone(d, with_tz.select("zone_id", "city", "lat", "lon"), "_lat", "_lon")
        )
        .select(F.col("asking").alias("zone_id"), F.col("zone_id").alias("tz_zone_id"))
        .join(
            with_tz.select(F.col("zone_id").alias("tz_zone_id"), F.col("own_tz").alias("tz")),
            "tz_zone_id",
            "left",
        )
    )
    own_rows = with_tz.select(
        "zone_id", "own_tz", F.col("own_tz").alias("tz"), F.col("zone_id").alias("tz_zone_id")
    )
    need_rows = need.select("zone_id", "own_tz").join(borrowed, "zone_id", "left").select(
        "zone_id", "own_tz", "tz", "tz_zone_id"
    )
    return own_rows.unionByName(need_rows)


def zone_timezones(zones: DataFrame, tz_names: DataFrame, policy: str = "nearest") -> DataFrame:
    """``(zone_id, tz)`` under a policy for zones without a time zone of their own.

    * ``nearest``: the nearest matching zone's time zone (zones with a centre).
    * ``drop``: only zones with their own time zone; the others have no row, so
      inner joins drop their users and pairs.
    * ``default``: their own, else Australia/Canberra, for every zone.
    """
    if policy == "nearest":
        return zone_tz_resolution(zones, tz_names).select("zone_id", "tz")
    own = zone_own_tz(zones, tz_names)
    if policy == "drop":
        return own.where(F.col("tz").isNotNull()).select("zone_id", "tz")
    if policy == "default":
        return own.select("zone_id", F.coalesce("tz", F.lit(DEFAULT_TZ)).alias("tz"))
    raise ValueError(f"unknown time-zone policy {policy!r}; expected one of {POLICIES}")
