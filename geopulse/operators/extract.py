"""From the raw nested log to typed, flat rows.

Every function here is a narrow transformation (project and filter) and
keeps the Parquet scan's pushed-down filters and nested-field pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.functions.columns import city_timezone, id_text, parse_decimal_comma
from geopulse.functions.timeparse import action_time, message_time_of, message_time_source
from geopulse.sources.schemas import EVENT_PAYLOAD

MESSAGE = "message"
REACTION = "reaction"
SUBSCRIPTION = "subscription"


def flatten_events(events: DataFrame) -> DataFrame:
    """One row per event with every payload field as a top-level column.

    Values are unchanged; a NULL payload gives NULL in every payload column.
    """
    return events.select(
        "event_type",
        "lat",
        "lon",
        *[F.col(f"event.{f.name}").alias(f.name) for f in EVENT_PAYLOAD.fields],
    )


def of_type(events: DataFrame, kind: str) -> DataFrame:
    """Rows whose ``event_type`` equals ``kind`` exactly (case-sensitive)."""
    return events.where(F.col("event_type") == F.lit(kind))


def clean_cities(raw: DataFrame, timezones: dict[str, str] | None = None) -> DataFrame:
    """Type the raw city list and add each city's time zone.

    Rows whose coordinates do not read as numbers (after ',' becomes '.') are
    dropped, which also removes a header line read as data. A bad id becomes
    NULL and the row stays. Names are kept exactly as written.
    """
    return (
        raw.select(
            F.col("id").try_cast("int").alias("id"),
            F.col("city"),
            parse_decimal_comma("lat").alias("lat"),
            parse_decimal_comma("lng").alias("lng"),
        )
        .where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
        .withColumn("timezone", city_timezone("city", timezones))
    )


def drop_incomplete(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every listed column (top-level or nested, such as ``event.x``) is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _message_candidates(events: DataFrame) -> DataFrame:
    return drop_incomplete(of_type(events, MESSAGE), ["event.message_from", "lat", "lon"])


def message_event_time() -> Column:
    return message_time_of("event.datetime", "event.message_ts")


def message_time_parse(events: DataFrame) -> DataFrame:
    """Every raw message with the time read from its two stamps and which one gave it."""
    return of_type(events, MESSAGE).select(
        F.col("event.datetime").alias("datetime"),
        F.col("event.message_ts").alias("message_ts"),
        message_event_time().alias("event_time"),
        message_time_source("event.datetime", "event.message_ts").alias("time_source"),
    )


def action_time_parse(events: DataFrame) -> DataFrame:
    """Every raw reaction and subscription with the time read from its stamp."""
    return events.where(F.col("event_type").isin(REACTION, SUBSCRIPTION)).select(
        "event_type",
        F.col("event.datetime").alias("datetime"),
        action_time("event.datetime").alias("event_time"),
    )


def parsed_messages(events: DataFrame) -> DataFrame:
    """Usable messages: a sender, both coordinates and a readable time.

    Repeats and repeated ids stay; ids become decimal text.
    """
    return (
        _message_candidates(events)
        .select(
            id_text("event.message_id").alias("message_id"),
            id_text("event.message_from").alias("user_id"),
            message_event_time().alias("event_time"),
            F.col("lat").alias("lat_msg"),
            F.col("lon").alias("lon_msg"),
            id_text("event.message_to").alias("message_to"),
            F.col("event.message").alias("message_text"),
        )
        .where(F.col("event_time").isNotNull())
    )


def parsed_reactions(events: DataFrame) -> DataFrame:
    """(user, time) of reactions with a user and a readable time; user text as written."""
    return (
        of_type(events, REACTION)
        .where(F.col("event.reaction_from").isNotNull())
        .select(
            F.col("event.reaction_from").alias("user_id"),
            action_time("event.datetime").alias("event_time"),
        )
        .where(F.col("event_time").isNotNull())
    )


def parsed_subscription_events(events: DataFrame) -> DataFrame:
    """(user, channel, time) of subscriptions with a user and a readable time.

    Repeats stay and the channel may be NULL; nothing ever unsubscribes.
    """
    return (
        of_type(events, SUBSCRIPTION)
        .where(F.col("event.subscription_user").isNotNull())
        .select(
            F.col("event.subscription_user").alias("user_id"),
            F.col("event.subscription_channel").alias("channel_id"),
            action_time("event.datetime").alias("event_time"),
        )
        .where(F.col("event_time").isNotNull())
    )


def message_audit(events: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row: candidate messages, those without a readable time, and stored rows.

    The log rows and the stored rows are tagged and summed in one global
    aggregate (partial sums per task, one tiny final merge): no join needed.
    """
    log = _message_candidates(events).select(
        F.lit(1).alias("c"),
        message_event_time().isNull().cast("int").alias("u"),
        F.lit(0).alias("e"),
    )
    stored = enriched.select(F.lit(0).alias("c"), F.lit(0).alias("u"), F.lit(1).alias("e"))
    return log.unionByName(stored).agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("candidate_messages"),
        F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("untimed_messages"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("bigint").alias("enriched_messages"),
    )
