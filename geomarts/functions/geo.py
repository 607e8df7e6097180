"""Column expressions for positions: great-circle distance, parsing, grid cells.

All of them are native Spark expressions, so they run inside whole-stage code
generation with no Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomarts.schemas import EARTH_RADIUS_KM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(
    lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Uses 2 * R * asin(sqrt(h)) with h = sin^2(dlat/2) + cos(lat1) cos(lat2)
    sin^2(dlon/2) on a sphere of radius 6371 km. Rounding can push h slightly
    above 1, which would make asin return NaN; such h counts as 1, so antipodal
    points are 20015.087 km apart. A null or NaN input gives null rather than
    a distance.
    """
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    l1 = F.radians(_col(lon1))
    l2 = F.radians(_col(lon2))
    s_lat = F.sin((p2 - p1) / 2)
    s_lon = F.sin((l2 - l1) / 2)
    h = s_lat * s_lat + F.cos(p1) * F.cos(p2) * s_lon * s_lon
    clamped = F.when(F.isnan(h), F.lit(None)).when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))


def decimal_comma_double(c: Column | str) -> Column:
    """Read text written with a decimal comma (or point) as a double.

    Every comma becomes a point; a null, empty or unreadable value gives null
    instead of failing the job under ANSI mode.
    """
    return F.regexp_replace(_col(c), ",", ".").try_cast("double")


def unit_xyz_km(lat: Column | str, lon: Column | str) -> tuple[Column, Column, Column]:
    """3-D Cartesian coordinates, in km, of a point on the 6371 km sphere.

    The straight-line (chord) distance between two points is never longer than
    their great-circle distance, so points within r km along the sphere lie in
    the same or adjacent cubes of side r. This holds at the poles and across the
    180th meridian, where latitude-longitude grids break.
    """
    p = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    r = F.lit(EARTH_RADIUS_KM)
    return r * F.cos(p) * F.cos(lam), r * F.cos(p) * F.sin(lam), r * F.sin(p)


def cube_cell(lat: Column | str, lon: Column | str, side_km: float) -> Column:
    """Struct (x, y, z) of integer indexes of the cube of side side_km holding the point."""
    x, y, z = unit_xyz_km(lat, lon)
    return F.struct(
        F.floor(x / side_km).alias("x"),
        F.floor(y / side_km).alias("y"),
        F.floor(z / side_km).alias("z"),
    )


def neighbour_cells(cell: Column | str) -> Column:
    """Array of the 27 cells made of a cell and its neighbours in 3-D."""
    c = _col(cell)
    steps = F.array(F.lit(-1), F.lit(0), F.lit(1))
    return F.flatten(
        F.transform(
            steps,
            lambda dx: F.flatten(
                F.transform(
                    steps,
                    lambda dy: F.transform(
                        steps,
                        lambda dz: F.struct(
                            (c["x"] + dx).alias("x"),
                            (c["y"] + dy).alias("y"),
                            (c["z"] + dz).alias("z"),
                        ),
                    ),
                )
            ),
        )
    )
