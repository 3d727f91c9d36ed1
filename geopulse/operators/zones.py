"""Zone activity: a zone is the id of the nearest city.

Reactions and subscriptions carry no trusted place of their own; each is
credited to the zone of its user's latest message. Weekly counts are the only
aggregate over the activity rows; monthly counts are re-aggregated from the
(much smaller) weekly table, so the activity is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.columns import event_day, indicator
from geopulse.operators.joins import join_on_hot_keys
from geopulse.operators.mobility import city_at

KINDS = (("message", "message"), ("reaction", "reaction"), ("subscription", "subscription"), ("user", "registration"))


def located_actions(reactions: DataFrame, subscriptions: DataFrame, latest: DataFrame) -> DataFrame:
    """Reactions and subscriptions with the zone of their user's latest message.

    Actions of users without a located message (or whose latest city id is
    NULL) are dropped. One join for both kinds.
    """
    actions = reactions.select("user_id", "event_time", F.lit("reaction").alias("event_type")).unionByName(
        subscriptions.select("user_id", "event_time", F.lit("subscription").alias("event_type"))
    )
    zones = latest.where(F.col("city_id").isNotNull()).select("user_id", F.col("city_id").alias("zone_id"))
    return join_on_hot_keys(actions, zones, ["user_id"]).select("user_id", "event_time", "event_type", "zone_id")


def as_activity(df: DataFrame, kind: str, zone: str = "zone_id") -> DataFrame:
    """Shape rows as activity: (user_id, event_time, event_type = ``kind``, zone_id)."""
    return df.select("user_id", "event_time", F.lit(kind).alias("event_type"), F.col(zone).alias("zone_id"))


def zone_activity(enriched: DataFrame, regs: DataFrame, actions: DataFrame) -> DataFrame:
    """Messages, registrations and located actions as (user_id, event_time, event_type, zone_id)."""
    return (
        as_activity(enriched, "message", "city_id")
        .unionByName(as_activity(regs, "registration"))
        .unionByName(actions.select("user_id", "event_time", "event_type", "zone_id"))
    )


def _calendar(by_year: bool):
    keys = [F.month("event_time").alias("month"), F.weekofyear("event_time").alias("week")]
    if by_year:
        keys.insert(0, F.year("event_time").alias("year"))
    return keys


def zone_weekly(activity: DataFrame, by_year: bool = False) -> DataFrame:
    """Per (month, ISO week, zone): counts of the four kinds, 0 when absent. No year unless asked."""
    return activity.groupBy(*_calendar(by_year), "zone_id").agg(
        *[
            F.sum(indicator(F.col("event_type") == kind)).cast("bigint").alias(f"week_{name}")
            for name, kind in KINDS
        ]
    )


def zone_monthly(weekly: DataFrame, by_year: bool = False) -> DataFrame:
    """Per (month, zone): the weekly counts summed over the month's weeks."""
    keys = (["year"] if by_year else []) + ["month", "zone_id"]
    return weekly.groupBy(*keys).agg(
        *[F.sum(f"week_{name}").cast("bigint").alias(f"month_{name}") for name, _ in KINDS]
    )


def zone_mart(weekly: DataFrame, by_year: bool = False) -> DataFrame:
    """Weekly rows with their month's totals alongside; month totals are NULL for a NULL zone."""
    keys = (["year"] if by_year else []) + ["month", "zone_id"]
    month = Window.partitionBy(*keys)
    cols = [
        F.when(F.col("zone_id").isNotNull(), F.sum(f"week_{name}").over(month)).cast("bigint").alias(f"month_{name}")
        for name, _ in KINDS
    ]
    lead = (["year"] if by_year else []) + ["month", "week", "zone_id"]
    return weekly.select(*lead, *[f"week_{name}" for name, _ in KINDS], *cols)


def zone_local_hour_activity(local: DataFrame) -> DataFrame:
    """Messages and distinct senders per (zone, local hour)."""
    return local.groupBy(F.col("city_id").alias("zone_id"), "local_hour").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users")
    )


def city_daily_activity(enriched: DataFrame) -> DataFrame:
    """Messages and distinct senders per (city id, UTC day)."""
    return enriched.groupBy("city_id", event_day("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("users")
    )


def zone_current_users(latest: DataFrame) -> DataFrame:
    """Users per zone of their latest message."""
    return latest.groupBy(F.col("city_id").alias("zone_id")).agg(F.count(F.lit(1)).alias("current_users"))


def city_assignment_stats(nearest: DataFrame) -> DataFrame:
    """Per city id: messages, distinct users, mean and max distance to the centre."""
    return nearest.groupBy("city_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("users"),
        F.avg("distance_km").alias("mean_distance_km"),
        F.max("distance_km").alias("max_distance_km"),
    )


def channel_zone_reach(edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct subscribers per (channel, zone of their latest message); unknown zone is NULL."""
    zones = latest.select("user_id", F.col("city_id").alias("zone_id"))
    return (
        edges.join(zones, "user_id", "left")
        .groupBy("channel_id", "zone_id")
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )


def channel_spread(subscriptions: DataFrame, enriched: DataFrame) -> DataFrame:
    """When each channel gained its first subscriber in a zone, and how many joined there.

    A user joins a channel once, where their latest message until then was sent; NULL if there is none.
    """
    joined = subscriptions.where("channel_id IS NOT NULL").groupBy("user_id", "channel_id").agg(F.min("event_time").alias("event_time"))
    return city_at(joined, enriched).groupBy(F.col("channel_id").cast("string").alias("channel_id"), F.col("city_id").alias("zone_id")).agg(
        F.min("event_time").alias("first_time"), F.count(F.lit(1)).alias("subscribers")
    )
