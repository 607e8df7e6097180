"""Geo-social activity marts on Spark.

From a date-partitioned log of social-network events with device positions and
a sheet of city centres, the library assigns each event to its nearest city and
builds three marts: per-user location history (current city, home, travels and
local time), weekly and monthly activity per city, and friend recommendations
for nearby users who share a channel but have never messaged each other.

Every step is a DataFrame-to-DataFrame function built from native Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan
and keeps the work inside whole-stage code generation.
"""

from geomarts.plans.marts import friend_mart, refresh_marts, user_mart, zone_mart
from geomarts.schemas import EVENT_SCHEMA, KNOWN_TYPES
from geomarts.sources.events import read_events_window
from geomarts.sources.zones import read_tz_names, read_zones

__all__ = [
    "EVENT_SCHEMA",
    "KNOWN_TYPES",
    "friend_mart",
    "read_events_window",
    "read_tz_names",
    "read_zones",
    "refresh_marts",
    "user_mart",
    "zone_mart",
]
