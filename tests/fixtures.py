"""Small hand-built inputs: eight Australian city zones and a 16-event log.

The events are made up for the tests; a city name as a position means that
zone's centre.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geomarts.schemas import EVENT_SCHEMA

# The test city sheet: id, name and centre as typed, with decimal commas.
CITY_SHEET = [
    ("1", "Sydney", "-33,87", "151,21"),
    ("2", "Melbourne", "-37,81", "144,96"),
    ("3", "Brisbane", "-27,47", "153,03"),
    ("4", "Perth", "-31,95", "115,86"),
    ("5", "Adelaide", "-34,93", "138,60"),
    ("6", "Darwin", "-12,46", "130,84"),
    ("7", "Newcastle", "-32,93", "151,78"),
    ("8", "Gold Coast", "-28,02", "153,40"),
]

CENTRES = {city: (float(lat.replace(",", ".")), float(lon.replace(",", "."))) for _, city, lat, lon in CITY_SHEET}

TZ_NAMES = [
    "America/New_York",
    "Australia/Adelaide",
    "Australia/Brisbane",
    "Australia/Broken_Hill",
    "Australia/Canberra",
    "Australia/Darwin",
    "Australia/Melbourne",
    "Australia/Perth",
    "Australia/Sydney",
]


def zone_sheet(spark: SparkSession, rows=CITY_SHEET) -> DataFrame:
    return spark.createDataFrame(rows, "id string, city string, lat string, lng string")


def tz_frame(spark: SparkSession, names=TZ_NAMES) -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], "tz_name string")


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def event_row(
    kind: str,
    actor: int | None,
    when: str | None,
    where,
    channel: int | None = None,
    to: int | None = None,
    delivered: str | None = None,
):
    """One log row of type ``kind`` with its actor in the field that type uses."""
    lat, lon = CENTRES[where] if isinstance(where, str) else (where if where else (None, None))
    t = ts(when) if when else None
    payload = {
        "message_from": None,
        "message_to": None,
        "message_ts": None,
        "message": None,
        "reaction_from": None,
        "reaction_type": None,
        "user": None,
        "subscription_channel": None,
        "datetime": None,
    }
    if kind == "message":
        payload.update(message_from=actor, message_to=to, message_ts=t, message="hi")
    elif kind == "reaction":
        payload.update(reaction_from=actor, reaction_type="like", datetime=t)
    else:
        payload.update(user=actor, subscription_channel=channel, datetime=t)
    day = dt.date.fromisoformat(delivered) if delivered else (t.date() if t else dt.date(2022, 6, 2))
    return (tuple(payload.values()), kind, lat, lon, day)


def events_frame(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, EVENT_SCHEMA)


# The golden log: as_of 2022-06-02, 7 days, home_days 3, now 2022-06-03 00:00 UTC.
GOLDEN = [
    event_row("message", 1, "2022-05-27 01:00:00", "Sydney", to=3),
    event_row("reaction", 1, "2022-05-28 01:00:00", "Sydney"),
    event_row("reaction", 1, "2022-05-28 01:00:00", "Sydney"),
    event_row("reaction", 1, "2022-05-29 01:00:00", "Sydney"),
    event_row("reaction", 1, "2022-05-30 01:00:00", "Melbourne"),
    event_row("reaction", 1, "2022-05-31 01:00:00", "Sydney"),
    event_row("reaction", 1, "2022-06-01 01:00:00", "Melbourne"),
    event_row("subscription", 1, "2022-06-02 01:00:00", "Sydney", channel=100),
    event_row("subscription", 2, "2022-06-02 02:00:00", (-33.865, 151.21), channel=100),
    event_row("subscription", 3, "2022-06-02 03:00:00", "Sydney", channel=100),
    event_row("subscription", 4, "2022-06-02 04:00:00", (-33.85, 151.21), channel=100),
    event_row("message", 3, "2022-06-02 05:00:00", None, to=2),
    event_row("registration", 5, "2022-05-27 05:00:00", "Newcastle"),
    event_row("reaction", 5, "2022-05-28 05:00:00", "Newcastle"),
    event_row("reaction", 5, "2022-05-29 05:00:00", "Newcastle"),
    event_row("login", 6, "2022-06-02 06:00:00", "Sydney"),
]
