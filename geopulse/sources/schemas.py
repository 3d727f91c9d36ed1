"""Declared schemas of the inputs and the published tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The payload of one raw event. Which fields apply depends on event_type.
EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("datetime", T.StringType()),
        T.StructField("message_ts", T.StringType()),
        T.StructField("message_id", T.LongType()),
        T.StructField("message_from", T.LongType()),
        T.StructField("message_to", T.LongType()),
        T.StructField("message", T.StringType()),
        T.StructField("reaction_from", T.StringType()),
        T.StructField("subscription_user", T.StringType()),
        T.StructField("subscription_channel", T.LongType()),
    ]
)

# The raw event log: one nested payload per row.
EVENTS = T.StructType(
    [
        T.StructField("event_type", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("event", EVENT_PAYLOAD),
    ]
)

# The city file holds four text fields, named here by position.
CITY_FIELDS = ("id", "city", "lat", "lng")
CITY_TEXT = T.StructType([T.StructField(name, T.StringType()) for name in CITY_FIELDS])

ENRICHED_COLUMNS = (
    "message_id",
    "user_id",
    "event_time",
    "lat_msg",
    "lon_msg",
    "city_id",
    "city_name",
    "timezone",
    "message_to",
    "message_text",
)

USER_MART_COLUMNS = (
    "user_id",
    "act_city",
    "act_city_name",
    "local_time",
    "travel_count",
    "travel_array",
    "home_city_id",
    "home_city_name",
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

RECOMMENDATION_COLUMNS = ("user_left", "user_right", "processed_dttm", "zone_id", "local_time")
