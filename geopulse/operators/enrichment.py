"""Messages placed in their nearest city: the table every mart reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.functions.columns import id_text, local_time
from geopulse.operators.extract import MESSAGE, of_type, parsed_messages
from geopulse.operators.joins import repeated_hashes, split_by_hash
from geopulse.operators.spatial import MAX_INLINE_CITIES, fits_inline, keep_nearest_per_id, nearest_city_all_rows
from geopulse.sources.schemas import ENRICHED_COLUMNS

# Tie-breakers after (distance, city id) when two rows of one id are equally near.
TIE_ORDER = ["user_id", "event_time", "lat_msg", "lon_msg", "message_to", "message_text", "city_name", "timezone"]


def placed_messages(
    events: DataFrame, cities: DataFrame, max_inline_cities: int = MAX_INLINE_CITIES
) -> DataFrame:
    """Every usable message row with its nearest city and ``distance_km``; ids not collapsed."""
    return nearest_city_all_rows(parsed_messages(events), cities, max_inline_cities=max_inline_cities)


def nearest_per_message(placed: DataFrame) -> DataFrame:
    """One row per message id (NULL ids as one): the row nearest its city, distance kept."""
    return keep_nearest_per_id(placed, "message_id", [c for c in TIE_ORDER if c in placed.columns])


def enriched_messages(
    events: DataFrame, cities: DataFrame, max_inline_cities: int = MAX_INLINE_CITIES
) -> DataFrame:
    """Located, timed messages with their nearest city and its time zone, one row per id."""
    return nearest_per_message(placed_messages(events, cities, max_inline_cities)).select(
        *ENRICHED_COLUMNS
    )


def messages_to_store(
    events: DataFrame, cities: DataFrame, counted: DataFrame | None = None, sort_by: tuple[str, ...] = ()
) -> DataFrame:
    """The rows of :func:`nearest_per_message` over all events, without a shuffle to find those of one id.

    Only rows whose id may occur again are compared. The ids are counted first, so the events are
    read more than once: worth it for a table that is written. ``counted`` are the same events for that
    count, which reads each of them once. Rows are sorted by ``sort_by``, if a short list of cities
    allows it before they are placed, when they are smaller.
    """
    rows = parsed_messages(events)
    ids = of_type(events if counted is None else counted, MESSAGE).select(id_text("event.message_id").alias("message_id"))
    # one more hash, so that adaptive execution never finds the list empty and leaves the count out
    hashes = repeated_hashes(ids, ["message_id"]).union(events.sparkSession.range(1).select(F.lit(0).cast("long")))
    shared, single = split_by_hash(rows, hashes, ["message_id"])
    place = lambda part: nearest_city_all_rows(part, cities)
    decided = single.unionByName(nearest_per_message(place(shared)).select(*single.columns))
    if not sort_by:
        return place(decided)
    return place(decided.orderBy(*sort_by)) if fits_inline(cities) else place(decided).orderBy(*sort_by)


def message_positions(events: DataFrame, cities: DataFrame) -> DataFrame:
    """The enriched messages without receiver and text, which then needn't be shuffled.

    Rows of one id that differ in these two alone have the same sender, time and place, so it doesn't
    matter which of them is kept.
    """
    texts = ("message_to", "message_text")
    rows = nearest_per_message(placed_messages(events, cities).drop(*texts))
    return rows.select(*[c for c in ENRICHED_COLUMNS if c not in texts])


def nearest_city(events: DataFrame, cities: DataFrame) -> DataFrame:
    """The enriched rows with the distance to their chosen city."""
    return nearest_per_message(placed_messages(events, cities)).select(
        "message_id", "user_id", "event_time", "city_id", "city_name", "timezone", "distance_km"
    )


def message_local_time(enriched: DataFrame) -> DataFrame:
    """Each stored message with wall-clock time, date and hour in its city's zone."""
    lt = local_time("event_time", "timezone")
    return enriched.select(
        "message_id",
        "user_id",
        "event_time",
        "city_id",
        "timezone",
        lt.alias("local_time"),
    ).select(
        "*",
        F.to_date("local_time").alias("local_date"),
        F.hour("local_time").alias("local_hour"),
    )
