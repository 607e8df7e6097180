"""Declared schemas and fixed vocabularies of the event log and the marts."""

from __future__ import annotations

from pyspark.sql import types as T

# The payload struct of one event; which fields are set depends on the type.
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message_ts", T.TimestampNTZType()),
        T.StructField("message", T.StringType()),
        T.StructField("reaction_from", T.LongType()),
        T.StructField("reaction_type", T.StringType()),
        T.StructField("user", T.LongType()),
        T.StructField("subscription_channel", T.LongType()),
        T.StructField("datetime", T.TimestampNTZType()),
    ]
)

# The event log as delivered: payload, type, device position and delivery day.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event", EVENT_PAYLOAD),
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("date", T.DateType()),
    ]
)

# The event types the marts use, and the column suffix each gets in the zone mart
# (registrations are reported as "user").
KNOWN_TYPES = ("message", "reaction", "subscription", "registration")
TYPE_SUFFIX = {
    "message": "message",
    "reaction": "reaction",
    "subscription": "subscription",
    "registration": "user",
}

# Earth radius in km used by every great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Time zone used when a city has no time-zone name under the "default" policy.
DEFAULT_TZ = "Australia/Canberra"

ZONE_SCHEMA = "zone_id int, city string, lat double, lon double"

USER_MART_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("act_city", T.StringType()),
        T.StructField("home_city", T.StringType()),
        T.StructField("travel_count", T.LongType()),
        T.StructField("travel_array", T.ArrayType(T.StringType())),
        T.StructField("local_time", T.TimestampNTZType()),
    ]
)

ZONE_MART_COLUMNS = (
    "month",
    "week",
    "zone_id",
    "week_message",
    "week_reaction",
    "week_subscription",
    "week_user",
    "month_message",
    "month_reaction",
    "month_subscription",
    "month_user",
)

FRIEND_MART_COLUMNS = ("user_left", "user_right", "processed_dttm", "zone_id", "local_time")
