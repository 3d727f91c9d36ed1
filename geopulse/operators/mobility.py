"""Trajectories: latest and first positions, visits, stays and home cities.

A few users are very active (one account sends about a tenth of all
messages), so nothing here partitions a user's whole message trail into one
task:

* first and last message are grouped ``min``/``max`` over a struct, which
  pre-aggregates in every task before the shuffle;
* visits use a two-level window: per (user, hour) for the order within an
  hour, then per user over one summary row per active hour;
* stays and home cities work on one row per (user, day, city), which is
  bounded by the calendar, not by the activity.

Message order within a user is (event_time, message_id) with message_id
compared as text and a NULL id first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.columns import event_day, local_time
from geopulse.functions.geo import haversine_km

_LATEST_FIELDS = ("message_id", "event_time", "lat_msg", "lon_msg", "city_id", "city_name", "timezone")


def _trail_key():
    return F.struct(F.col("event_time").alias("t"), F.col("message_id").alias("m"))


def latest_location(enriched: DataFrame) -> DataFrame:
    """Each user's message with the greatest (event_time, message_id)."""
    best = enriched.groupBy("user_id").agg(
        F.max(F.struct(_trail_key().alias("k"), *[F.col(c) for c in _LATEST_FIELDS])).alias("b")
    )
    return best.select("user_id", *[F.col(f"b.{c}").alias(c) for c in _LATEST_FIELDS])


def registrations(enriched: DataFrame) -> DataFrame:
    """Each user's first message (least (event_time, message_id)) and its zone."""
    first = enriched.groupBy("user_id").agg(
        F.min(F.struct(_trail_key().alias("k"), "message_id", "event_time", "city_id")).alias("b")
    )
    return first.select(
        "user_id",
        F.col("b.message_id").alias("message_id"),
        F.col("b.event_time").alias("event_time"),
        F.col("b.city_id").alias("zone_id"),
    )


def current_city_local_time(latest: DataFrame) -> DataFrame:
    """Current city per user and the wall-clock time of the last message there."""
    return latest.select(
        "user_id",
        F.col("city_id").alias("act_city"),
        F.col("city_name").alias("act_city_name"),
        "timezone",
        local_time("event_time", "timezone").alias("local_time"),
    )


def visits(enriched: DataFrame) -> DataFrame:
    """Visit starts along each user's trail: the city name changed from the previous row.

    A row starts a visit when it is the user's first, when the previous row's
    name is NULL, or when its own name is non-NULL and differs. Columns:
    user_id, visit_no (1, 2, ...), city_name, city_id, event_time.

    Two-level plan over hour slots: the previous row is found within (user,
    hour) partitions; the first row of an hour looks up the last name of the
    user's previous active hour from a one-row-per-hour summary, and visit
    numbers are offset by the starts of earlier hours. So even the busiest
    account's trail is split into hour-sized tasks, while the per-user summary
    stays bounded by the calendar.
    """
    rows = enriched.select(
        "user_id", "event_time", "message_id", "city_name", "city_id",
        F.date_trunc("hour", "event_time").alias("slot"),
    ).where("user_id IS NOT NULL AND slot IS NOT NULL")  # said here, both uses of the rows share one shuffle
    in_slot = Window.partitionBy("user_id", "slot").orderBy(
        F.col("event_time").asc(), F.col("message_id").asc_nulls_first()
    )
    local = rows.select(
        "*",
        F.row_number().over(in_slot).alias("pos"),
        F.lag("city_name").over(in_slot).alias("prev_name"),
    ).withColumn(
        "local_start",
        F.col("prev_name").isNull()
        | (F.col("city_name").isNotNull() & (F.col("city_name") != F.col("prev_name"))),
    )
    slots = local.groupBy("user_id", "slot").agg(
        F.max(F.struct(_trail_key().alias("k"), F.col("city_name").alias("n"))).alias("last"),
        F.min(F.struct(_trail_key().alias("k"), F.col("city_name").alias("n"))).alias("first"),
        F.count_if((F.col("pos") > 1) & F.col("local_start")).alias("later_starts"),
    )
    by_slot = Window.partitionBy("user_id").orderBy("slot")
    prev_last = F.lag(F.col("last.n")).over(by_slot)
    first_name = F.col("first.n")
    slots = slots.select(
        "user_id",
        "slot",
        (prev_last.isNull() | (first_name.isNotNull() & (first_name != prev_last))).alias("first_start"),
        "later_starts",
    ).select(
        "user_id",
        "slot",
        "first_start",
        (
            F.sum(F.col("first_start").cast("long") + F.col("later_starts")).over(
                by_slot.rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("offset"),
    )
    starts = (
        local.join(slots, ["user_id", "slot"], "inner")
        .where(F.when(F.col("pos") == 1, F.col("first_start")).otherwise(F.col("local_start")))
    )
    return starts.select(
        "user_id",
        (
            F.coalesce(F.col("offset"), F.lit(0))
            + F.row_number().over(in_slot)
        ).cast("bigint").alias("visit_no"),
        "city_name",
        "city_id",
        "event_time",
    )


def travel_history(visit_rows: DataFrame) -> DataFrame:
    """Per user: number of visits and the named cities in visit order (NULL names left out)."""
    return visit_rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("travel_count"),
        F.collect_list(F.struct("visit_no", "city_name")).alias("v"),
    ).select(
        "user_id",
        "travel_count",
        F.filter(F.transform(F.array_sort("v"), lambda x: x["city_name"]), lambda n: n.isNotNull()).alias(
            "travel_array"
        ),
    )


def city_transitions(visit_rows: DataFrame) -> DataFrame:
    """Moves between consecutive visits: one row per (from_city, to_city).

    Consecutive visits are matched by an equi-join on (user, visit_no + 1), so
    no window has to hold a user's whole trail.
    """
    a = visit_rows.select("user_id", "visit_no", F.col("city_name").alias("from_city"))
    b = visit_rows.select(
        "user_id", (F.col("visit_no") - 1).alias("visit_no"), F.col("city_name").alias("to_city")
    )
    return (
        a.join(b, ["user_id", "visit_no"], "inner")
        .groupBy("from_city", "to_city")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def monthly_zone_transitions(visit_rows: DataFrame) -> DataFrame:
    """Moves between consecutive visits per month of arrival and (from, to) zone.

    One row per (year, month, from_zone, to_zone) with the number of moves and
    of distinct users; zones are city ids (NULL a value of its own). Like
    ``city_transitions``, consecutive visits meet in an equi-join on
    (user, visit_no + 1).
    """
    a = visit_rows.select("user_id", "visit_no", F.col("city_id").alias("from_zone"))
    b = visit_rows.select(
        "user_id",
        (F.col("visit_no") - 1).alias("visit_no"),
        F.col("city_id").alias("to_zone"),
        F.year("event_time").alias("year"),
        F.month("event_time").alias("month"),
    )
    return (
        a.join(b, ["user_id", "visit_no"], "inner")
        .groupBy("year", "month", "from_zone", "to_zone")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("user_id").alias("users"))
    )


def daily_presence(enriched: DataFrame) -> DataFrame:
    """Messages per user, UTC day and city; also keeps the day's last message time there."""
    return enriched.groupBy(
        "user_id", event_day("event_time").alias("day"), "city_id", "city_name"
    ).agg(F.count(F.lit(1)).alias("messages"), F.max("event_time").alias("last_time"))


def daily_stay_runs(presence: DataFrame, consecutive: bool = False) -> DataFrame:
    """Number each user's runs of active days in one city.

    Rows are ordered by day, the day's last message time there, city_id and
    city_name. ``changed`` is 1 when this and the previous row both have a
    city id and they differ. ``run_id`` sums ``changed`` over all rows up to
    this row's day (a RANGE frame), so all rows of one day share it and a
    two-city day starts a new run. With ``consecutive`` a calendar gap also
    starts a new run.
    """
    order = Window.partitionBy("user_id").orderBy(
        "day", "last_time", F.col("city_id").asc_nulls_first(), F.col("city_name").asc_nulls_first()
    )
    prev_city = F.lag("city_id").over(order)
    change = prev_city.isNotNull() & F.col("city_id").isNotNull() & (prev_city != F.col("city_id"))
    if consecutive:
        prev_day = F.lag("day").over(order)
        change = change | (prev_day.isNotNull() & (F.datediff("day", prev_day) > 1))
    upto_day = (
        Window.partitionBy("user_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return presence.withColumn("changed", F.when(change, 1).otherwise(0)).select(
        "user_id",
        "day",
        "city_id",
        "city_name",
        "changed",
        F.sum("changed").over(upto_day).cast("bigint").alias("run_id"),
    )


def city_stays(runs: DataFrame) -> DataFrame:
    """Per (user, run, city): active days, first and last day."""
    return runs.groupBy("user_id", "run_id", "city_id", "city_name").agg(
        F.count(F.lit(1)).alias("days_count"),
        F.min("day").alias("start_day"),
        F.max("day").alias("end_day"),
    )


def long_stays(stays: DataFrame, min_days: int = 27) -> DataFrame:
    """Stays with at least ``min_days`` active days."""
    return stays.where(F.col("days_count") >= F.lit(min_days))


def home_city(stays: DataFrame, min_days: int = 27) -> DataFrame:
    """The city of each user's most recently ended long stay (not the longest)."""
    pick = Window.partitionBy("user_id").orderBy(
        F.col("end_day").desc(), F.col("city_id").asc_nulls_last(), F.col("city_name").asc_nulls_last()
    )
    return (
        long_stays(stays, min_days)
        .withColumn("rn", F.row_number().over(pick))
        .where(F.col("rn") == 1)
        .select(
            "user_id",
            F.col("city_id").alias("home_city_id"),
            F.col("city_name").alias("home_city_name"),
            "days_count",
            "start_day",
            "end_day",
        )
    )


def home_from_messages(enriched: DataFrame, min_days: int = 27, consecutive: bool = False) -> DataFrame:
    """Home city straight from the enriched messages."""
    return home_city(city_stays(daily_stay_runs(daily_presence(enriched), consecutive)), min_days)


def user_mart(enriched: DataFrame, min_days: int = 27) -> DataFrame:
    """Per user: current city, local time of the last message, travel history, home city."""
    current = current_city_local_time(latest_location(enriched))
    travel = travel_history(visits(enriched))
    home = home_from_messages(enriched, min_days)
    return (
        current.join(travel, "user_id", "left")
        .join(home.select("user_id", "home_city_id", "home_city_name"), "user_id", "left")
        .select(
            "user_id",
            "act_city",
            "act_city_name",
            "local_time",
            "travel_count",
            "travel_array",
            "home_city_id",
            "home_city_name",
        )
    )


def users_away_from_home(home: DataFrame, latest: DataFrame) -> DataFrame:
    """Users with a home whose last message came from another city (NULL is a value)."""
    return (
        home.join(latest.select("user_id", F.col("city_id").alias("act_city"), F.col("city_name").alias("act_city_name")), "user_id", "inner")
        .where(~F.col("home_city_id").eqNullSafe(F.col("act_city")))
        .select("user_id", "home_city_id", "home_city_name", "act_city", "act_city_name")
    )


def home_city_population(home: DataFrame) -> DataFrame:
    """Users per home city."""
    return home.groupBy("home_city_id").agg(F.count(F.lit(1)).alias("users"))


def with_previous(enriched: DataFrame, columns: list[str]) -> DataFrame:
    """Every message with ``previous``: these columns of the same user's message before it, NULL for the first.

    As in :func:`visits`, the row before is found within the hour, or is the last one of the
    user's previous active hour, so no task holds a whole trail.
    """
    rows = enriched.withColumn("_slot", F.date_trunc("hour", "event_time")).withColumn("_own", F.struct(*columns))
    in_slot = Window.partitionBy("user_id", "_slot").orderBy(F.col("event_time").asc(), F.col("message_id").asc_nulls_first())
    local = rows.withColumn("_before", F.lag("_own").over(in_slot))
    slots = rows.groupBy("user_id", "_slot").agg(F.max(F.struct(_trail_key().alias("k"), "_own")).alias("_last"))
    earlier = slots.select(
        "user_id", "_slot", F.lag("_last._own").over(Window.partitionBy("user_id").orderBy("_slot")).alias("_earlier")
    )
    return local.join(earlier, ["user_id", "_slot"]).select(
        *enriched.columns, F.coalesce("_before", "_earlier").alias("previous")
    )


def implausible_moves(enriched: DataFrame, least_km: float = 100.0, most_kmh: float = 1000.0) -> DataFrame:
    """Messages so far from their user's previous one that nobody travels that fast.

    The distance is over ``least_km`` and the speed over ``most_kmh``, or NULL where no time passed.
    """
    pairs = with_previous(enriched, ["message_id", "event_time", "lat_msg", "lon_msg"]).where("previous IS NOT NULL")
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("event_time", "previous.event_time")]
    hours = (micros[0] - micros[1]) / F.lit(3_600_000_000.0)
    moves = pairs.select(
        "user_id",
        "message_id",
        F.col("previous.message_id").alias("previous_message_id"),
        "event_time",
        haversine_km("previous.lat_msg", "previous.lon_msg", "lat_msg", "lon_msg").alias("distance_km"),
        hours.alias("hours"),
    )
    speed = F.when(F.col("hours") > 0, F.col("distance_km") / F.col("hours"))
    moves = moves.withColumn("speed_kmh", speed).drop("hours")
    return moves.where((F.col("distance_km") > least_km) & (F.col("speed_kmh").isNull() | (F.col("speed_kmh") > most_kmh)))


def registration_retention(registered: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per month and zone of registration, how many users write in each later month."""
    month = F.to_date(F.trunc("event_time", "month"))
    cohorts = registered.select("user_id", month.alias("cohort_month"), "zone_id")
    active = enriched.select("user_id", month.alias("active_month")).distinct()
    since = F.round(F.months_between("active_month", "cohort_month")).cast("int")
    counts = cohorts.join(active, "user_id").groupBy("cohort_month", "zone_id", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # everyone writes in the month of their registration
    whole = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month", "zone_id"))
    return counts.withColumn("cohort_users", whole)


def city_at(moments: DataFrame, enriched: DataFrame) -> DataFrame:
    """``moments`` (user_id, event_time and others) with ``city_id``: that of the user's latest message until then.

    NULL if there is none. As in :func:`visits`, messages and moments meet within the hour, and earlier hours
    are looked up in one row an hour, so no task holds a whole trail.
    """
    names = moments.columns
    seen = F.struct(_trail_key().alias("k"), "city_id")
    rows = enriched.select("user_id", "event_time", "message_id", seen.alias("_seen")).unionByName(
        moments.select("user_id", "event_time", F.struct(*names).alias("_moment")), allowMissingColumns=True
    ).withColumn("_slot", F.date_trunc("hour", "event_time"))
    in_slot = Window.partitionBy("user_id", "_slot").orderBy(
        "event_time", F.col("_moment").isNotNull(), F.col("message_id").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy("user_id", "_slot").agg(F.max("_seen").alias("_last"))
    earlier = slots.select("user_id", "_slot", F.last("_last", ignorenulls=True).over(before).alias("_earlier"))
    found = rows.withColumn("_seen", F.last("_seen", ignorenulls=True).over(in_slot)).where("_moment IS NOT NULL")
    return found.join(earlier, ["user_id", "_slot"]).select("_moment.*", F.coalesce("_seen", "_earlier")["city_id"].alias("city_id"))


def user_mart_history(enriched: DataFrame, min_days: int = 27) -> DataFrame:
    """Each user's current and home city on every past day, as periods in which they stay the same.

    A day counts the messages up to its end (UTC). ``valid_to`` is NULL for the period that still lasts.
    Both cities change only on days with messages, so one row for each of these is enough: the day's
    last message, and the stays that are long by then and have that day as their latest.
    """
    day = event_day("event_time").alias("day")
    current = enriched.groupBy("user_id", day).agg(F.max(F.struct(_trail_key().alias("k"), "city_id", "city_name")).alias("last"))
    stay = Window.partitionBy("user_id", "run_id", "city_id", "city_name").orderBy("day")
    long = daily_stay_runs(daily_presence(enriched)).withColumn("days", F.row_number().over(stay)).where(F.col("days") >= min_days)
    first = F.struct(F.col("city_id").isNull(), "city_id", F.col("city_name").isNull(), "city_name")
    homes = long.groupBy("user_id", "day").agg(F.min_by(F.struct("city_id", "city_name"), first).alias("home"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    home = F.last("home", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    states = current.join(homes, ["user_id", "day"], "left").withColumn("home", home).select(
        "user_id",
        F.col("day").alias("valid_from"),
        F.struct(
            F.col("last.city_id").alias("act_city"), F.col("last.city_name").alias("act_city_name"),
            F.col("home.city_id").alias("home_city_id"), F.col("home.city_name").alias("home_city_name"),
        ).alias("state"),
    )
    by_start = Window.partitionBy("user_id").orderBy("valid_from")
    changed = states.withColumn("before", F.lag("state").over(by_start)).where("NOT state <=> before")
    return changed.select("user_id", "valid_from", F.date_sub(F.lead("valid_from").over(by_start), 1).alias("valid_to"), "state.*")
