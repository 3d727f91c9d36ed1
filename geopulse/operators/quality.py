"""Data-quality views of the raw log: profiles, quarantines, repeats and deliveries.

Whole-row comparisons ("rows equal on all columns, NULLs equal") are done by
grouping on every column, including the payload struct: Spark groups NULLs
together and hashes the struct, so exact repeats meet in one group whose
size is the repeat count. No group can grow beyond one row's copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.timeparse import action_time, message_time_of
from geopulse.operators.extract import MESSAGE, of_type
from geopulse.operators.joins import same_keys
from geopulse.operators.spatial import MAX_INLINE_CITIES

RAW_MESSAGE_FIELDS = ("message_id", "message_from", "message_to", "datetime", "message_ts", "lat", "lon", "message")
ROW = ("event_type", "lat", "lon", "event")


def event_quality_report(events: DataFrame) -> DataFrame:
    """Per event_type as written: rows, NULL payloads, missing positions, unreadable times, repeats."""
    untimed = F.when(
        F.col("event_type") == F.lit(MESSAGE),
        message_time_of("event.datetime", "event.message_ts").isNull(),
    ).otherwise(action_time("event.datetime").isNull())
    distinct_rows = events.groupBy(*ROW).agg(F.count(F.lit(1)).alias("n"))
    flagged = distinct_rows.select(
        "event_type",
        "n",
        (F.col("event").isNull().cast("long") * F.col("n")).alias("null_payload"),
        ((F.col("lat").isNull() | F.col("lon").isNull()).cast("long") * F.col("n")).alias("missing_position"),
        (untimed.cast("long") * F.col("n")).alias("untimed"),
    )
    return flagged.groupBy("event_type").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum("null_payload").cast("bigint").alias("null_payload"),
        F.sum("missing_position").cast("bigint").alias("missing_position"),
        F.sum("untimed").cast("bigint").alias("untimed"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("exact_repeats"),
    )


def _raw_message_fields(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("event.message_id").alias("message_id"),
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_to").alias("message_to"),
        F.col("event.datetime").alias("datetime"),
        F.col("event.message_ts").alias("message_ts"),
        "lat",
        "lon",
        F.col("event.message").alias("message"),
    )


def row_level_reason():
    """First row-level failure of a raw message, or NULL when the row is usable."""
    return (
        F.when(F.col("event.message_from").isNull(), F.lit("no_sender"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("no_position"))
        .when(message_time_of("event.datetime", "event.message_ts").isNull(), F.lit("no_time"))
    )


def row_level_rejects(events: DataFrame) -> DataFrame:
    """Raw messages failing a row-level check, with the first reason."""
    rows = of_type(events, MESSAGE).withColumn("reason", row_level_reason())
    return _with_reason(rows.where(F.col("reason").isNotNull()))


def _with_reason(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.col("event.message_id").alias("message_id"),
        F.col("event.message_from").alias("message_from"),
        F.col("event.message_to").alias("message_to"),
        F.col("event.datetime").alias("datetime"),
        F.col("event.message_ts").alias("message_ts"),
        "lat",
        "lon",
        F.col("event.message").alias("message"),
        "reason",
    )


def rejected_messages(events: DataFrame, cities: DataFrame, max_inline_cities: int = MAX_INLINE_CITIES) -> DataFrame:
    """Every raw message that does not become an enriched row, with the reason.

    Usable rows that lost the one-row-per-id rule: identical rows are first
    collapsed with their count (pre-aggregated per task), the winner of each
    id is a grouped ``min`` over those distinct rows, and every distinct row
    contributes its copies minus one if it is the winner. No group (not even
    the NULL id) has to sit in one task, and the placement runs once.
    """
    from geopulse.operators.enrichment import TIE_ORDER
    from geopulse.operators.spatial import nearest_city_all_rows

    raw = of_type(events, MESSAGE).withColumn("reason", row_level_reason())
    early = _with_reason(raw.where(F.col("reason").isNotNull()))
    usable = raw.where(F.col("reason").isNull())
    if cities.isEmpty():
        return early.unionByName(_with_reason(usable.withColumn("reason", F.lit("no_city"))))
    fields = list(RAW_MESSAGE_FIELDS)
    placed = nearest_city_all_rows(
        _raw_message_fields(usable).select(
            *fields,
            F.col("message_id").try_cast("string").alias("message_key"),
            F.col("message_from").try_cast("string").alias("user_id"),
            message_time_of("datetime", "message_ts").alias("event_time"),
            F.col("lat").alias("lat_msg"),
            F.col("lon").alias("lon_msg"),
            F.col("message_to").try_cast("string").alias("message_to_text"),
            F.col("message").alias("message_text"),
        ),
        cities,
        max_inline_cities=max_inline_cities,
    )
    order = [c if c not in ("message_to",) else "message_to_text" for c in TIE_ORDER]
    # Identical rows collapse with their count, so the placement runs once and
    # the per-id winner is chosen among distinct rows; a winner's extra copies
    # and every other row of its id are the duplicates.
    distinct = placed.groupBy(*placed.columns).agg(F.count(F.lit(1)).alias("_n"))
    rank = F.struct(
        F.col("distance_km").alias("_d"),
        F.col("city_id").isNull().alias("_id_missing"),
        F.col("city_id").alias("_cid"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(f"_f{i}") for i, c in enumerate(fields)],
    )
    best = distinct.groupBy(F.col("message_key").alias("_k")).agg(F.min(rank).alias("_b"))
    joined = distinct.join(best, distinct["message_key"].eqNullSafe(best["_k"]), "inner")
    winner = F.lit(True)
    for i, c in enumerate(fields):
        winner = winner & F.col(c).eqNullSafe(F.col(f"_b._f{i}"))
    copies = (F.col("_n") - winner.cast("long")).cast("int")
    losers = joined.where(copies > 0).select(*fields, F.explode(F.array_repeat(F.lit(1), copies)).alias("_copy"))
    return early.unionByName(losers.select(*fields).withColumn("reason", F.lit("duplicate_id")))


def duplicate_message_ids(events: DataFrame) -> DataFrame:
    """Message ids carried by two or more raw message rows, and how many distinct rows."""
    rows = of_type(events, MESSAGE).where(F.col("event.message_id").isNotNull())
    per_row = rows.groupBy(*ROW).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy(F.col("event.message_id").alias("message_id"))
        .agg(F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("occurrences") >= 2)
    )


def late_delivery_profile(events: DataFrame, late: DataFrame) -> DataFrame:
    """Rows of a later delivery per class ('repeat', 'known_id', 'new') and event_type."""
    seen_rows = events.select(*ROW).distinct().withColumn("_seen", F.lit(True))
    seen_ids = (
        of_type(events, MESSAGE)
        .select(F.col("event.message_id").alias("_mid"))
        .where(F.col("_mid").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    l = late.alias("l")
    s = seen_rows.alias("s")
    cond = [F.col(f"l.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ROW]
    tagged = l.join(s, cond, "left").select(*[F.col(f"l.{c}").alias(c) for c in ROW], F.col("s._seen").alias("_seen"))
    tagged = tagged.join(seen_ids, tagged["event.message_id"] == seen_ids["_mid"], "left")
    cls = (
        F.when(F.col("_seen"), F.lit("repeat"))
        .when((F.col("event_type") == F.lit(MESSAGE)) & F.col("_known").isNotNull(), F.lit("known_id"))
        .otherwise(F.lit("new"))
    )
    return tagged.groupBy(cls.alias("delivery_class"), "event_type").agg(F.count(F.lit(1)).alias("rows"))


def deduplicated_events(*logs: DataFrame) -> DataFrame:
    """The union of the logs with exact repeated rows removed (NULLs equal)."""
    union = logs[0]
    for more in logs[1:]:
        union = union.unionByName(more)
    return union.select(*ROW).distinct()


def late_event_lag(receipts: DataFrame, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """How long after their event time rows arrive, per delivery and event type, in whole seconds.

    Percentiles are exact: the smallest lag that so many percent of the rows don't exceed. Rows
    are counted per lag; running totals go over the hours of a group and then over the seconds
    of an hour, so no task sorts a whole group.
    """
    group = ["delivery", "event_type"]
    time = F.when(F.coalesce(F.col("event_type") == "message", F.lit(False)), message_time_of("datetime", "message_ts")).otherwise(
        action_time("datetime")
    )
    late = F.col("received_ms") * 1000 - F.unix_micros(time.cast("timestamp"))
    lags = receipts.select(*group, late.alias("late")).select(*group, F.expr("(late - pmod(late, 1000000)) div 1000000").alias("lag"))
    counts = lags.groupBy(*group, "lag").agg(F.count(F.lit(1)).alias("n"))
    hour = F.floor(F.col("lag") / 3600).alias("hour")
    timed = counts.where("lag IS NOT NULL").select("*", hour)
    by_hour = Window.partitionBy(*group).orderBy("hour")
    hours = timed.groupBy(*group, "hour").agg(F.sum("n").alias("in_hour")).select(
        *group, "hour",
        (F.sum("in_hour").over(by_hour) - F.col("in_hour")).alias("before"),
        F.sum("in_hour").over(Window.partitionBy(*group)).alias("timed"),
    )
    within = F.sum("n").over(Window.partitionBy(*group, "hour").orderBy("lag"))
    totals = timed.withColumn("within", within).alias("t").join(hours.alias("h"), same_keys("t", "h", [*group, "hour"]))
    reached = totals.select(*[F.col(f"t.{c}") for c in group], "lag", (F.col("before") + F.col("within")).alias("upto"), "timed")
    lag_at = reached.groupBy(*group).agg(
        *[F.min(F.when(100 * F.col("upto") >= p * F.col("timed"), F.col("lag"))).alias(f"p{p}_seconds") for p in percents],
        F.max("lag").alias("max_seconds"),
    )
    sizes = counts.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("receipts"),
        F.coalesce(F.sum(F.when(F.col("lag").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("untimed"),
    )
    return sizes.alias("s").join(lag_at.alias("l"), same_keys("s", "l", group), "left").select(
        *[F.col(f"s.{c}") for c in group], "receipts", "untimed", *[f"p{p}_seconds" for p in percents], "max_seconds"
    )
