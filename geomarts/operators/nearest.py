"""Nearest-zone lookup: give each point the city zone whose centre is closest.

The zone table is a dimension, a sheet of city centres. A grid over the globe
(:mod:`geomarts.operators.zone_index`) lists the few zones that can be nearest in
each cell, and every point takes the minimum over those of its cell in a native
expression: no join, and neither a shuffle nor a copy of the points. The cost per
point hardly grows with the number of zones, in batch jobs and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.operators.zone_index import index_cell, zone_index
from geomarts.schemas import EARTH_RADIUS_KM


def zones_with_centre(zones: DataFrame) -> DataFrame:
    """Zones that can be matched: both centre coordinates are known."""
    return zones.where(
        F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & ~F.isnan("lat")
        & ~F.isnan("lon")
    )


def _centre(zone: Column) -> Column:
    p = F.radians(zone["lat"])
    return F.struct(
        zone["zone_id"].alias("zone_id"), zone["city"].alias("city"), p.alias("p"), F.radians(zone["lon"]).alias("l"), F.cos(p).alias("cos_p")
    )


def _with_distances(points: DataFrame, zones: DataFrame, lat: str, lon: str, every: bool = False) -> DataFrame:
    """Add ``_near``: an array of (h, zone_id, city); null without a position.

    It has an entry for each zone that can be nearest, or for ``every`` zone.

    ``h`` is the haversine term sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)
    of :func:`geomarts.functions.geo.haversine_km`, with the centres' radians
    and cosines computed once. The distance grows strictly with ``h``, so the
    nearest zone is the one with the least ``h`` and only the winner's distance
    needs the inverse sine.
    """
    placed_zones = zones_with_centre(zones)
    candidates = placed_zones.agg(F.collect_list(_centre(F.struct("*")))).scalar()
    index = None if every else zone_index(placed_zones)
    if index is not None:
        near = F.transform("sets", lambda s: F.transform(s, lambda i: _centre(F.get("zones", i))))
        cell = index_cell(index, F.col(lat), F.col(lon))
        candidates = F.coalesce(F.get(index.select(near).scalar(), cell), candidates)

    def one(z: Column) -> Column:
        s_lat = F.sin((z["p"] - F.col("_p")) / 2)
        s_lon = F.sin((z["l"] - F.col("_l")) / 2)
        h = s_lat * s_lat + F.col("_cos_p") * z["cos_p"] * s_lon * s_lon
        return F.struct(h.alias("h"), z["zone_id"].alias("zone_id"), z["city"].alias("city"))

    placed = points.withColumns({"_p": F.radians(lat), "_l": F.radians(lon), "_zones": candidates})
    placed = placed.withColumn("_cos_p", F.cos("_p"))
    known = F.col("_p").isNotNull() & F.col("_l").isNotNull()
    return placed.select(*points.columns, F.when(known, F.transform("_zones", one)).alias("_near"))


def _km_of(h: Column) -> Column:
    clamped = F.when(F.isnan(h), F.lit(None)).when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))


def nearest_zone(
    points: DataFrame, zones: DataFrame, lat: str = "lat", lon: str = "lon", keep_ties: bool = False
) -> DataFrame:
    """Add ``zone_id``, ``city`` and ``distance_km`` of the nearest zone to each point.

    Distance is the haversine on a 6371 km sphere, however far away. On equal
    distance the lowest ``zone_id`` wins; with ``keep_ties`` every zone at the
    least distance gives its own row instead. Zones without a centre are never
    chosen. A point without a position gets nulls.
    """
    near = _with_distances(points, zones, lat, lon)
    if keep_ties:
        # Sorted first, so that the filter compares with one entry and not with the whole array.
        near = near.withColumn("_near", F.array_sort("_near"))
        ties = F.filter("_near", lambda z: z["h"] == F.col("_near")[0]["h"])
        near = near.select(*points.columns, F.explode_outer(ties).alias("_best"))
    else:
        near = near.select(*points.columns, F.array_min("_near").alias("_best"))
    return near.select(
        *points.columns,
        F.col("_best.zone_id").alias("zone_id"),
        F.col("_best.city").alias("city"),
        _km_of(F.col("_best.h")).alias("distance_km"),
    )


def zone_distance_matrix(zones: DataFrame) -> DataFrame:
    """Great-circle km between the centres of every ordered pair of zones with a centre.

    Includes each zone with itself at 0 km; symmetric. The output is quadratic
    in the number of zones by definition; it is spread by rows, so no task
    holds more than its own zones' distances.
    """
    asking = zones_with_centre(zones).select(F.col("zone_id").alias("zone_a"), "lat", "lon")
    pairs = _with_distances(asking, zones, "lat", "lon", every=True).select("zone_a", F.explode("_near").alias("_b"))
    return pairs.select("zone_a", F.col("_b.zone_id").alias("zone_b"), _km_of(F.col("_b.h")).alias("km"))
