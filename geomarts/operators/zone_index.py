"""A grid over the globe that knows which zones can be nearest anywhere in a cell.

A point then looks at the few candidates of its cell instead of at every zone.
Cells are squares of one degree; where zones crowd, a cell is divided into a
hundred of a tenth of a degree. Cells far from a crowd of zones would have to
list all of it; the rare points there look at every zone. The index is built on
the driver from the zone sheet, whose size is checked, and reaches the tasks as
arrays.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomarts.schemas import EARTH_RADIUS_KM

# Most zones indexed; points look at every zone of a larger sheet.
MAX_ZONES = 200_000
# Candidates above which a cell near a zone is divided, and the most that a cell lists.
CROWD, LISTED = 12, 64
# Added to every bound, in km, for rounding.
SLACK = 0.001
ROWS, COLS = 180, 360


def _xyz(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p, l = np.radians(lat), np.radians(lon)
    return np.stack((np.cos(p) * np.cos(l), np.cos(p) * np.sin(l), np.sin(p)), axis=-1)


def _candidates(lat: np.ndarray, lon: np.ndarray, side: float, zones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which zones (columns, as unit vectors) can be nearest to a point of each cell, and whether one is near the cell.

    ``lat`` and ``lon`` are the cells' south-west corners.

    No point of a cell is further from its middle than ``reach``, so a zone
    more than twice that behind the middle's nearest one is never the nearest.
    """
    middle = _xyz(lat + side / 2, lon + side / 2)
    km = EARTH_RADIUS_KM * np.arccos(np.clip(middle @ zones.T, -1, 1))
    equator = np.where((lat < 0) & (lat + side > 0), 0, np.minimum(np.abs(lat), np.abs(lat + side)))
    reach = EARTH_RADIUS_KM * np.radians(side / 2) * (1 + np.cos(np.radians(equator)))
    least = km.min(axis=1)
    return km <= (least + 2 * reach + SLACK)[:, None], least <= 2 * reach


def _split(lat: float, lon: float, side: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """South-west corners of the n x n parts of a cell, row by row."""
    steps = np.arange(n) * (side / n)
    return np.repeat(lat + steps, n), np.tile(lon + steps, n)


@functools.lru_cache(maxsize=4)
def _grid(lats: bytes, lons: bytes) -> tuple[list[int], list[list[int] | None]]:
    """``cells`` and ``sets`` for zones at these coordinates.

    A cell holds the number of its candidate set, or minus the position of the
    first of its hundred parts, which follow the whole cells. Set 0 stands for
    every zone.
    """
    zones = _xyz(np.frombuffer(lats), np.frombuffer(lons))
    cells = np.zeros(ROWS * COLS, dtype=np.int64)
    parts: list[int] = []
    numbers: dict[bytes, int] = {}
    sets: list[list[int] | None] = [None]

    def number(found: np.ndarray) -> int:
        if len(found) > LISTED:
            return 0
        key = found.astype(np.int32).tobytes()
        if key not in numbers:
            numbers[key] = len(sets)
            sets.append(found.tolist())
        return numbers[key]

    for lat, lon in zip(*(c.tolist() for c in _tens())):
        near = np.flatnonzero(_candidates(np.array([lat]), np.array([lon]), 10, zones)[0][0])
        south, west = _split(lat, lon, 10, 10)
        for a, o, mine, close in zip(south, west, *_candidates(south, west, 1, zones[near])):
            found, cell = near[mine], int(a + 90) * COLS + int(o + 180)
            if len(found) <= CROWD or not close:
                cells[cell] = number(found)
                continue
            cells[cell] = -(len(cells) + len(parts))
            for own in _candidates(*_split(a, o, 1, 10), 0.1, zones[found])[0]:
                parts.append(number(found[own]))
    return [*cells.tolist(), *parts], sets


def _tens() -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(-90.0, 90, 10), 36), np.tile(np.arange(-180.0, 180, 10), 18)


def zone_index(zones: DataFrame) -> DataFrame | None:
    """One row with the arrays ``zones``, ``cells`` and ``sets`` (of places in ``zones``); None for a sheet that is too large.

    ``zones`` are rows with ``zone_id``, ``city``, ``lat`` and ``lon``, all with a centre on the globe.
    """
    rows = zones.select("zone_id", "city", "lat", "lon").limit(MAX_ZONES + 1).toArrow().combine_chunks()
    if not 0 < len(rows) <= MAX_ZONES:
        return None
    lat, lon = (rows.column(c).to_numpy() for c in ("lat", "lon"))
    if np.abs(lat).max() > 90:
        return None
    cells, sets = _grid(lat.tobytes(), lon.tobytes())
    table = {
        "zones": pa.array([rows.to_pylist()], pa.list_(pa.struct(rows.schema))),
        "cells": pa.array([cells], pa.list_(pa.int32())),
        "sets": pa.array([sets], pa.list_(pa.list_(pa.int32()))),
    }
    return zones.sparkSession.createDataFrame(pa.table(table))


def index_cell(index: DataFrame, lat: Column, lon: Column) -> Column:
    """Number of the candidate set of a point; null for a point that is not on the globe."""
    cells = index.select("cells").scalar()
    row = F.least(F.floor((lat + 90) * 10), F.lit(10 * ROWS - 1)).cast("int")
    col = F.pmod(F.floor((lon + 180) * 10), F.lit(10 * COLS)).cast("int")
    cell = F.get(cells, (F.floor(row / 10) * COLS + F.floor(col / 10)).cast("int"))
    part = F.get(cells, -cell + row % 10 * 10 + col % 10)
    on_globe = (F.abs(lat) <= 90) & (F.abs(lon) <= 360)
    return F.when(on_globe, F.when(cell < 0, part).otherwise(cell))
