"""Jobs over one snapshot folder of input tables.

Every function takes ``(spark, folder)``: ``folder`` holds ``geo_events``,
``late_events`` and ``city_centres`` (see ``geopulse.sources.readers.InputFolder``).
Each returns a lazy DataFrame, except the publishing jobs (the four marts,
the refresh, the merge, the rewrites and the quarantine), which write their
table under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import geopulse
from geopulse.functions.columns import id_text
from geopulse.functions.timeparse import action_time, message_time_of
from geopulse.operators import approx, conversations, enrichment, extract, graph, mobility, quality, social, spatial, tiles, zones
from geopulse.sources.readers import InputFolder
from geopulse.sources.sinks import source_fingerprint
from geopulse.sources.workspace import tune, use_utc


class Snapshot:
    """Lazily built, shared intermediate tables of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        tune(spark)
        self.spark = spark
        self.folder = folder
        self.inputs = InputFolder(spark, folder)

    def events(self) -> DataFrame:
        return self.inputs.events()

    def late_events(self) -> DataFrame:
        return self.inputs.late_events()

    def cities(self) -> DataFrame:
        return extract.clean_cities(self.inputs.cities())

    def placed(self) -> DataFrame:
        return enrichment.placed_messages(self.events(), self.cities())

    def enriched(self) -> DataFrame:
        """The enriched messages, computed from the log."""
        return enrichment.enriched_messages(self.events(), self.cities())

    def positions(self) -> DataFrame:
        """The enriched messages without receiver and text."""
        return enrichment.message_positions(self.events(), self.cities())

    def fingerprint(self) -> str:
        """Digest of the input files' listing and of the library version that reads them."""
        files = source_fingerprint(self.spark, [self.inputs.path(self.inputs.EVENTS), self.inputs.path(self.inputs.CITIES)])
        return f"{geopulse.__version__}:{files}"

    def latest(self) -> DataFrame:
        return mobility.latest_location(self.positions())

    def edges(self) -> DataFrame:
        return social.subscription_edges(self.events())

    def contacts(self) -> DataFrame:
        return social.contact_pairs(self.events())

    def located_actions(self) -> DataFrame:
        ev = self.events()
        return zones.located_actions(
            extract.parsed_reactions(ev), extract.parsed_subscription_events(ev), self.latest()
        )

    def activity(self) -> DataFrame:
        messages = self.positions()
        return zones.zone_activity(messages, mobility.registrations(messages), self.located_actions())


# ---- reading and cleaning -------------------------------------------------


def events_flat(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log with its payload flattened into top-level columns."""
    return extract.flatten_events(Snapshot(spark, folder).events())


def clean_cities(spark: SparkSession, folder: str) -> DataFrame:
    """The typed city list with each city's time zone."""
    return Snapshot(spark, folder).cities()


def message_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Time of every raw message from its two stamps."""
    return extract.message_time_parse(Snapshot(spark, folder).events())


def action_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Time of every raw reaction and subscription."""
    return extract.action_time_parse(Snapshot(spark, folder).events())


def parsed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Usable raw messages, flattened and typed."""
    return extract.parsed_messages(Snapshot(spark, folder).events())


def parsed_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Reactions with a user and a readable time."""
    return extract.parsed_reactions(Snapshot(spark, folder).events())


def parsed_subscription_events(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriptions with a user and a readable time; repeats kept."""
    return extract.parsed_subscription_events(Snapshot(spark, folder).events())


def message_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate, untimed and stored message counts."""
    s = Snapshot(spark, folder)
    return extract.message_audit(s.events(), s.enriched())


def event_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event type: rows, missing payloads and positions, unreadable times, repeats."""
    return quality.event_quality_report(Snapshot(spark, folder).events())


def duplicate_message_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids on two or more raw rows."""
    return quality.duplicate_message_ids(Snapshot(spark, folder).events())


def late_delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of the later delivery against the loaded log."""
    s = Snapshot(spark, folder)
    return quality.late_delivery_profile(s.events(), s.late_events())


def late_event_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long after their event time rows arrive, per delivery and event type."""
    return quality.late_event_lag(Snapshot(spark, folder).inputs.receipts())


# ---- placement ----------------------------------------------------------------


def enriched_messages_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched messages as a lazy DataFrame (not written)."""
    return Snapshot(spark, folder).enriched()


def nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages with their city and the distance to its centre."""
    s = Snapshot(spark, folder)
    return enrichment.nearest_city(s.events(), s.cities())


def nearest_city_all_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable message row in its nearest city, ids not collapsed."""
    return Snapshot(spark, folder).placed().select(
        "message_id", "user_id", "event_time", "lat_msg", "lon_msg", "city_id", "city_name", "timezone", "distance_km"
    )


def message_city_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable message row against every city."""
    s = Snapshot(spark, folder)
    return spatial.message_city_distances(extract.parsed_messages(s.events()), s.cities())


def message_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Stored messages with local wall-clock time, date and hour."""
    return enrichment.message_local_time(Snapshot(spark, folder).enriched())


def city_assignment_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: messages, users and distances of assigned messages."""
    return zones.city_assignment_stats(nearest_city(spark, folder))


# ---- users --------------------------------------------------------------------


def latest_location(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last message."""
    return Snapshot(spark, folder).latest()


def registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first message and its zone."""
    return mobility.registrations(Snapshot(spark, folder).enriched())


def current_city_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current city and the local time of the last message."""
    return mobility.current_city_local_time(Snapshot(spark, folder).latest())


def visits(spark: SparkSession, folder: str) -> DataFrame:
    """Visit starts along each user's trail."""
    return mobility.visits(Snapshot(spark, folder).enriched())


def travel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Visit count and visited cities per user."""
    return mobility.travel_history(visits(spark, folder))


def city_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between consecutive visits."""
    return mobility.city_transitions(visits(spark, folder))


def monthly_zone_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between zones per month of arrival, from consecutive visits."""
    return mobility.monthly_zone_transitions(visits(spark, folder))


def daily_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per user, day and city."""
    return mobility.daily_presence(Snapshot(spark, folder).enriched()).drop("last_time")


def daily_stay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of active days in one city."""
    return mobility.daily_stay_runs(mobility.daily_presence(Snapshot(spark, folder).enriched()))


def city_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stays: active days, first and last day per (user, run, city)."""
    return mobility.city_stays(daily_stay_runs(spark, folder))


def long_stays(spark: SparkSession, folder: str, min_days: int = 27) -> DataFrame:
    """Stays of at least ``min_days`` active days."""
    return mobility.long_stays(city_stays(spark, folder), min_days)


def home_city(spark: SparkSession, folder: str, min_days: int = 27) -> DataFrame:
    """Each user's most recently ended long stay."""
    return mobility.home_from_messages(Snapshot(spark, folder).enriched(), min_days)


def home_city_consecutive(spark: SparkSession, folder: str, min_days: int = 27) -> DataFrame:
    """Home city where a stay is consecutive calendar days."""
    return mobility.home_from_messages(Snapshot(spark, folder).enriched(), min_days, consecutive=True)


def users_away_from_home(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose last message is not from their home city."""
    s = Snapshot(spark, folder)
    enriched = s.enriched()
    return mobility.users_away_from_home(mobility.home_from_messages(enriched), mobility.latest_location(enriched))


def home_city_population(spark: SparkSession, folder: str) -> DataFrame:
    """Users per home city."""
    return mobility.home_city_population(home_city(spark, folder))


def user_mart_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The user mart as a lazy DataFrame (not written)."""
    return mobility.user_mart(Snapshot(spark, folder).enriched())


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per user across all event kinds."""
    s = Snapshot(spark, folder)
    ev = s.events()
    raw = ev.select(
        F.when(F.col("event_type") == "message", F.col("event.message_from").try_cast("string"))
        .when(F.col("event_type") == "reaction", F.col("event.reaction_from"))
        .when(F.col("event_type") == "subscription", F.col("event.subscription_user"))
        .alias("user_id"),
        (F.col("event_type") == "message").cast("long").alias("raw_messages"),
        (F.col("event_type") == "reaction").cast("long").alias("reactions"),
        (F.col("event_type") == "subscription").cast("long").alias("subscriptions"),
        F.when(F.col("event_type") == "subscription", F.col("event.subscription_channel")).alias("channel"),
        F.lit(0).cast("long").alias("stored_messages"),
        F.lit(None).cast("timestamp_ntz").alias("event_time"),
    ).where(F.col("user_id").isNotNull())
    stored = s.enriched().select(
        "user_id",
        *[F.lit(0).cast("long").alias(c) for c in ("raw_messages", "reactions", "subscriptions")],
        F.lit(None).cast("long").alias("channel"),
        F.lit(1).cast("long").alias("stored_messages"),
        "event_time",
    )
    return raw.unionByName(stored).groupBy("user_id").agg(
        F.sum("raw_messages").cast("bigint").alias("raw_messages"),
        F.sum("reactions").cast("bigint").alias("reactions"),
        F.sum("subscriptions").cast("bigint").alias("subscriptions"),
        F.count_distinct("channel").alias("channels"),
        F.sum("stored_messages").cast("bigint").alias("stored_messages"),
        F.min("event_time").alias("first_message_time"),
        F.max("event_time").alias("last_message_time"),
    )


def implausible_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Messages over 100 km and 1,000 km/h from their user's previous one."""
    return mobility.implausible_moves(Snapshot(spark, folder).enriched())


def registration_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users still writing in each month after that of their registration, per month and zone."""
    enriched = Snapshot(spark, folder).enriched()
    return mobility.registration_retention(mobility.registrations(enriched), enriched)


# ---- zones -----------------------------------------------------------------------


def located_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Reactions and subscriptions in the zone of their user's latest message."""
    return Snapshot(spark, folder).located_actions()


def zone_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, registrations and located actions with their zone."""
    return Snapshot(spark, folder).activity()


def zone_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Activity counts per month, ISO week and zone."""
    return zones.zone_weekly(zone_activity(spark, folder))


def zone_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Activity counts per month and zone."""
    return zones.zone_monthly(zone_weekly(spark, folder))


def zone_mart_frame(spark: SparkSession, folder: str, by_year: bool = False) -> DataFrame:
    """The zone mart as a lazy DataFrame (not written)."""
    return zones.zone_mart(zones.zone_weekly(zone_activity(spark, folder), by_year), by_year)


def zone_mart_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The zone mart keyed by calendar year as well."""
    return zone_mart_frame(spark, folder, by_year=True)


def zone_local_hour_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and senders per zone and local hour."""
    return zones.zone_local_hour_activity(message_local_time(spark, folder))


def city_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and senders per city and day."""
    return zones.city_daily_activity(Snapshot(spark, folder).enriched())


def zone_current_users(spark: SparkSession, folder: str) -> DataFrame:
    """Users per zone of their latest message."""
    return zones.zone_current_users(Snapshot(spark, folder).latest())


def channel_zone_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers per channel and zone of their latest message."""
    s = Snapshot(spark, folder)
    return zones.channel_zone_reach(s.edges(), s.latest())


def channel_spread(spark: SparkSession, folder: str) -> DataFrame:
    """When each channel gained its first subscriber in a zone, and how many joined there."""
    s = Snapshot(spark, folder)
    return zones.channel_spread(extract.parsed_subscription_events(s.events()), s.enriched())


def zone_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words per month and zone that people elsewhere use least in comparison."""
    return conversations.zone_keywords(Snapshot(spark, folder).enriched())


def activity_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and users per map tile at zoom levels 0 to 14."""
    return tiles.activity_map_tiles(Snapshot(spark, folder).enriched())


# ---- social graph ------------------------------------------------------------------


def subscription_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct user-to-channel edges."""
    return Snapshot(spark, folder).edges()


def channel_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Events, subscribers and pair counts per channel."""
    return social.channel_sizes(Snapshot(spark, folder).events())


def shared_channel_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Co-subscriber pairs, once per shared channel."""
    return social.shared_channel_pairs(Snapshot(spark, folder).edges())


def distinct_channel_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Co-subscriber pairs with their number of shared channels."""
    return social.distinct_channel_pairs(Snapshot(spark, folder).edges())


def contact_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs that messaged each other, with the message count."""
    return Snapshot(spark, folder).contacts()


def uncontacted_channel_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Channel pairs with no message between them."""
    s = Snapshot(spark, folder)
    return social.distinct_channel_pairs(s.edges(), s.contacts())


def located_channel_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Uncontacted channel pairs with both latest positions and their distance."""
    s = Snapshot(spark, folder)
    return social.distinct_channel_pairs(s.edges(), s.contacts(), s.latest())


def nearby_pairs(spark: SparkSession, folder: str, radius_km: float = 1.0) -> DataFrame:
    """User pairs whose latest positions are within ``radius_km``."""
    return spatial.nearby_pairs(Snapshot(spark, folder).latest(), radius_km)


def encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of users who wrote within a kilometre and an hour of each other."""
    return spatial.encounters(Snapshot(spark, folder).enriched())


def friend_recommendations_frame(
    spark: SparkSession, folder: str, radius_km: float = 1.0, at: dt.datetime | None = None
) -> DataFrame:
    """The recommendations as a lazy DataFrame (not written)."""
    s = Snapshot(spark, folder)
    return social.friend_recommendations(s.latest(), s.edges(), s.contacts(), radius_km, at)


def channel_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten channels most similar to those each user subscribes to."""
    return social.channel_recommendations(Snapshot(spark, folder).edges())


def recommendation_outcomes(
    spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2022, 10, 1), radius_km: float = 1.0
) -> DataFrame:
    """Pairs recommended at ``cutoff`` (UTC), and when they first wrote to each other afterwards."""
    s = Snapshot(spark, folder)
    is_message = F.coalesce(F.col("event_type") == extract.MESSAGE, F.lit(False))
    time = F.when(is_message, message_time_of("event.datetime", "event.message_ts")).otherwise(action_time("event.datetime"))
    dated = s.events().withColumn("event_time", time)
    at = F.lit(cutoff).cast("timestamp_ntz")
    past, later = dated.where(F.col("event_time") < at).drop("event_time"), dated.where(is_message & (F.col("event_time") >= at))
    latest = mobility.latest_location(enrichment.message_positions(past, s.cities()))
    pairs = social.friend_recommendations(latest, social.subscription_edges(past), social.contact_pairs(past), radius_km, cutoff)
    written = social.first_contacts(
        later.select(id_text("event.message_from").alias("sender"), id_text("event.message_to").alias("receiver"), "event_time")
    )
    return pairs.join(written, ["user_left", "user_right"], "left").select("user_left", "user_right", "zone_id", "first_contact")


def recommendations_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations per user, both sides counted."""
    return social.recommendations_per_user(friend_recommendations_frame(spark, folder))


def contact_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Distance between the latest positions of users in contact."""
    s = Snapshot(spark, folder)
    return social.contact_distances(s.contacts(), s.latest())


def chat_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations of two users, ended by a day of silence: who starts them and when the other answers."""
    return conversations.chat_sessions(Snapshot(spark, folder).events())


def user_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Users ranked by the attention that reaches them through messages."""
    return graph.user_influence(Snapshot(spark, folder).events())


def contact_components(spark: SparkSession, folder: str) -> DataFrame:
    """Communities linked by chains of messages."""
    return graph.contact_components(Snapshot(spark, folder).contacts())


def co_subscription_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of users linked through shared channels."""
    return graph.co_subscription_components(Snapshot(spark, folder).edges())


# ---- sketches and samples ----------------------------------------------------------


def approx_zone_weekly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct active users per month, week and zone."""
    return approx.approx_zone_weekly_active_users(zone_activity(spark, folder))


def approx_nearest_city_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distance quantiles per city."""
    return approx.approx_distance_quantiles(nearest_city(spark, folder))


def approx_user_message_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of stored messages per user."""
    return approx.approx_user_message_count_quantiles(Snapshot(spark, folder).enriched())


def approx_heavy_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channels with at least 1% of subscription events."""
    return approx.heavy_channels(Snapshot(spark, folder).events())


def sampled_messages_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """A one-percent stratified sample of stored messages per city."""
    return approx.sampled_by_zone(Snapshot(spark, folder).enriched())


def message_hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspots learned by k-means over message positions."""
    return approx.message_hotspots(Snapshot(spark, folder).enriched())
