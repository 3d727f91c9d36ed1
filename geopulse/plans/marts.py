"""Publishing jobs: they write tables and return what they wrote.

Tables go under ``<spark.checkpoint.dir>/geopulse/<source tag>/<table>``
(``geopulse.sources.workspace.table_dir``) unless a path is passed. Every
write replaces its table, so a retried or repeated run on unchanged inputs
leaves the same rows.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions.timeparse import action_time, message_time_of
from geopulse.operators import enrichment, erasure, extract, mobility, quality, social, zones
from geopulse.plans.jobs import Snapshot
from geopulse.sources.readers import read_table
from geopulse.sources.schemas import (
    ENRICHED_COLUMNS,
    EVENTS,
    RECOMMENDATION_COLUMNS,
    USER_MART_COLUMNS,
    ZONE_MART_COLUMNS,
)
from geopulse.sources.sinks import VersionedTable, read_marker, source_fingerprint, write_marker, write_table
from geopulse.sources.workspace import table_dir

log = logging.getLogger(__name__)

# The tables of the daily run, in the order in which they are built.
DAILY = ("enriched_messages", "user_mart", "zone_mart", "friend_recommendations")


def _where(spark: SparkSession, folder: str, name: str, path: str | None) -> str:
    return path or table_dir(spark, folder, name)


def _candidates(snapshot: Snapshot) -> DataFrame:
    """The messages that the enrichment considers."""
    return snapshot.events().where(
        (F.col("event_type") == "message")
        & F.col("event.message_from").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    )


def _audit_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("candidate_messages"),
        F.count_if(message_time_of("event.datetime", "event.message_ts").isNull()).alias("untimed_messages"),
    ]


def _observed_enriched(snapshot: Snapshot) -> tuple[DataFrame, Observation]:
    """The enriched messages in order of time and id, with the audit counts observed on the log side of the plan.

    The candidate and untimed counts are collected where the message ids are
    counted, so they cost no extra scan. They are taken after the filters, which
    thus still reach the scan.
    """
    obs = Observation("message_audit")
    watched = _candidates(snapshot).observe(obs, *_audit_counts())
    rows = enrichment.messages_to_store(snapshot.events(), snapshot.cities(), watched, sort_by=("event_time", "message_id"))
    return rows.select(*ENRICHED_COLUMNS), obs


def publish_enriched(snapshot: Snapshot, path: str) -> dict:
    """Overwrite ``path`` with the enriched messages sorted by (event_time, message_id).

    Returns the audit counts (candidate and untimed messages).
    """
    enriched, obs = _observed_enriched(snapshot)
    write_table(enriched, path)
    # adaptive execution drops what leads to an empty result, the observed part too
    empty = enriched.sparkSession.read.schema(enriched.schema).parquet(path).isEmpty()
    counts = _candidates(snapshot).agg(*_audit_counts()).first().asDict() if empty else dict(obs.get)
    log.info("enriched messages written to %s; audit %s", path, counts)
    return counts


def enriched_messages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Rebuild and overwrite the enriched message table; return it as stored.

    The table records a fingerprint of its inputs (``_source.json``, ignored
    by Parquet readers) so that marts and jobs can tell whether it is current.
    """
    s = Snapshot(spark, folder)
    out = _where(spark, folder, "enriched_messages", path)
    _publish_current(s, out)
    return read_table(spark, out).select(*ENRICHED_COLUMNS)


def _publish_current(s: Snapshot, out: str) -> None:
    now = s.fingerprint()
    publish_enriched(s, out)
    write_marker(s.spark, out, now)


def _user_mart_from(stored: DataFrame) -> DataFrame:
    return mobility.user_mart(stored).select(*USER_MART_COLUMNS)


def _zone_mart_from(snapshot: Snapshot, stored: DataFrame) -> DataFrame:
    ev = snapshot.events()
    latest = mobility.latest_location(stored)
    actions = zones.located_actions(extract.parsed_reactions(ev), extract.parsed_subscription_events(ev), latest)
    activity = zones.zone_activity(stored, mobility.registrations(stored), actions)
    return zones.zone_mart(zones.zone_weekly(activity)).select(*ZONE_MART_COLUMNS)


def _recommendations_from(
    snapshot: Snapshot, stored: DataFrame, radius_km: float, at: dt.datetime | None
) -> DataFrame:
    ev = snapshot.events()
    recs = social.friend_recommendations(
        mobility.latest_location(stored), social.subscription_edges(ev), social.contact_pairs(ev), radius_km, at
    )
    return recs.select(*RECOMMENDATION_COLUMNS)


def _stored_enriched(spark: SparkSession, s: Snapshot, folder: str, path: str | None) -> DataFrame:
    """The stored enriched table, rebuilt unless it was written from the current inputs.

    The check compares a digest of the inputs' file names, sizes and
    modification times (a listing, no data read) with the one recorded when
    the table was written.
    """
    out = _where(spark, folder, "enriched_messages", path)
    if read_marker(spark, out) != s.fingerprint():
        _publish_current(s, out)
    return read_table(spark, out)


def user_mart(spark: SparkSession, folder: str, path: str | None = None, enriched_path: str | None = None) -> DataFrame:
    """Build the user mart from the stored enriched table and overwrite it."""
    s = Snapshot(spark, folder)
    stored = _stored_enriched(spark, s, folder, enriched_path)
    out = _where(spark, folder, "user_mart", path)
    write_table(_user_mart_from(stored), out)
    return read_table(spark, out)


def user_mart_history(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write each user's current and home city on every past day, as periods; return the table."""
    out = _where(spark, folder, "user_mart_history", path)
    write_table(mobility.user_mart_history(Snapshot(spark, folder).enriched()), out)
    return read_table(spark, out)


def zone_mart(spark: SparkSession, folder: str, path: str | None = None, enriched_path: str | None = None) -> DataFrame:
    """Build the zone mart from the stored enriched table and the raw log; overwrite it."""
    s = Snapshot(spark, folder)
    stored = _stored_enriched(spark, s, folder, enriched_path)
    out = _where(spark, folder, "zone_mart", path)
    write_table(_zone_mart_from(s, stored), out)
    return read_table(spark, out)


def friend_recommendations(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    enriched_path: str | None = None,
    radius_km: float = 1.0,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Build the recommendations from the stored enriched table and the raw log; overwrite them.

    They are stamped with ``at``, by default the instant of this call.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    s = Snapshot(spark, folder)
    stored = _stored_enriched(spark, s, folder, enriched_path)
    out = _where(spark, folder, "friend_recommendations", path)
    write_table(_recommendations_from(s, stored, radius_km, at), out)
    return read_table(spark, out)


def _with_retries(step, attempts: int, wait_s: float):
    for attempt in range(1, attempts + 1):
        try:
            return step()
        except Exception:
            if attempt == attempts:
                raise
            log.warning("step failed (attempt %d of %d); retrying in %ss", attempt, attempts, wait_s, exc_info=True)
            time.sleep(wait_s)


def daily_mart_refresh(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    at: dt.datetime | None = None,
    attempts: int = 3,
    retry_wait_s: float = 300.0,
) -> DataFrame:
    """The daily run: enriched messages first, then the three marts from that same table.

    Each step overwrites its table and is retried on failure (by default
    twice, five minutes apart); since every step replaces its output, a retry
    cannot duplicate rows. One run instant serves all recommendations.
    The tables are those that the single jobs write, in ``root`` if it is given.
    Returns (table_name, row_count) per written table.
    """
    s = Snapshot(spark, folder)
    paths = {name: _where(spark, folder, name, root and os.path.join(root, name)) for name in DAILY}
    at = at or dt.datetime.now(dt.timezone.utc)
    _publish_all(s, paths, at, attempts, retry_wait_s)
    return spark.createDataFrame([(name, read_table(spark, p).count()) for name, p in paths.items()], "table_name string, row_count bigint")


def _publish_all(s: Snapshot, paths: dict[str, str], at: dt.datetime, attempts: int = 1, retry_wait_s: float = 0) -> None:
    """Overwrite the enriched messages, then the three marts built from that same table."""
    _with_retries(lambda: _publish_current(s, paths["enriched_messages"]), attempts, retry_wait_s)
    stored = read_table(s.spark, paths["enriched_messages"])
    builders = {
        "user_mart": lambda: _user_mart_from(stored),
        "zone_mart": lambda: _zone_mart_from(s, stored),
        "friend_recommendations": lambda: _recommendations_from(s, stored, 1.0, at),
    }
    for name, build in builders.items():
        _with_retries(lambda b=build, n=name: write_table(b(), paths[n]), attempts, retry_wait_s)


def erase_user(spark: SparkSession, folder: str, user: int = 4242, root: str | None = None) -> DataFrame:
    """Erase one account from both logs and all marts; returns (table_name, rows_before, rows_after).

    The cleaned logs and the city list form a new input folder, ``<root>/inputs``, to be read in place
    of ``folder``, which stays as it is; delete it to finish the erasure. The marts in
    ``<root>/marts`` are first written from the log as it was and then overwritten, so that no
    older version of them is left.
    """
    at = dt.datetime.now(dt.timezone.utc)
    root = root or table_dir(spark, folder, "without_user")
    s, cleaned = Snapshot(spark, folder), Snapshot(spark, os.path.join(root, "inputs"))
    paths = {name: os.path.join(root, "marts", name) for name in DAILY}
    count = lambda: [read_table(spark, p).count() for p in paths.values()]
    _publish_all(s, paths, at)
    marts_before = count()
    logs = {s.inputs.EVENTS: s.events(), s.inputs.LATE_EVENTS: s.late_events()}
    for name, log_rows in logs.items():
        write_table(erasure.without_user(log_rows, user), cleaned.inputs.path(name))
    write_table(s.inputs.cities(), cleaned.inputs.path(s.inputs.CITIES))
    _publish_all(cleaned, paths, at)
    before = [df.count() for df in logs.values()] + marts_before
    after = [cleaned.events().count(), cleaned.late_events().count(), *count()]
    names = [os.path.splitext(name)[0] for name in logs] + list(DAILY)
    return spark.createDataFrame(list(zip(names, before, after)), "table_name string, rows_before bigint, rows_after bigint")


def enriched_messages_incremental(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep the enriched table current by merging the later delivery into it.

    The stored versions keep each row's distance to its city, so a merge is
    "union the delivery's placed rows with the table, keep the nearest row per
    id" -- the same rule as a full rebuild, and the same total order, so the
    result equals a rebuild over both deliveries. Deliveries already absorbed
    are skipped, and a merge only counts once its version is committed.
    """
    s = Snapshot(spark, folder)
    # stored rows were placed in the cities of their time, so another list starts another table
    listed = source_fingerprint(spark, [s.inputs.path(s.inputs.CITIES)])[:12]
    table = VersionedTable(spark, root or table_dir(spark, folder, f"enriched_incremental/{listed}"))
    cities = s.cities()
    deliveries = [("geo_events", s.events), ("late_events", s.late_events)]
    for name, load in deliveries:
        # a delivery is known by its files, so a new one under the same name is merged as well
        delivery = f"{name} {source_fingerprint(spark, [os.path.join(folder, name + '.parquet')])}"
        if delivery in table.applied():
            continue
        placed = enrichment.placed_messages(load(), cities)
        if table.current_version() is not None:
            placed = table.read().unionByName(placed)
        table.commit(enrichment.nearest_per_message(placed), delivery, sort_by=["event_time", "message_id"])
    return table.read().select(*ENRICHED_COLUMNS)


def raw_events_partitioned(
    spark: SparkSession, folder: str, path: str | None = None, rows_per_file: int = 5_000_000
) -> DataFrame:
    """Rewrite the log partitioned by event_type and UTC event_date; return it read back.

    Each (type, day) folder is spread over ceil(rows / ``rows_per_file``) hash
    buckets, counted first with a small aggregate, so files come out about the
    same size whether a day is quiet or huge. NULL types and dates land in the
    default partition, and so do empty types; the files therefore keep the type as
    it was in ``stated_type``. A rerun replaces the folder.
    """
    s = Snapshot(spark, folder)
    out = _where(spark, folder, "raw_events_partitioned", path)
    rows = s.events().withColumn("event_date", F.to_date(action_time("event.datetime")))
    sizes = rows.groupBy(F.col("event_type").alias("_t"), F.col("event_date").alias("_d")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).cast("long").alias("_b")
    )
    keyed = rows.join(
        sizes, rows["event_type"].eqNullSafe(sizes["_t"]) & rows["event_date"].eqNullSafe(sizes["_d"]), "inner"
    )
    salt = F.pmod(F.xxhash64("event_type", "lat", "lon", "event"), F.col("_b"))
    spread = keyed.repartition("event_type", "event_date", salt).select(
        "event_type", "lat", "lon", "event", "event_date", F.col("event_type").alias("stated_type")
    )
    write_table(spread, out, partition_by=["event_type", "event_date"])
    schema = T.StructType(EVENTS.fields + [T.StructField("stated_type", T.StringType()), T.StructField("event_date", T.DateType())])
    stored = spark.read.schema(schema).parquet(out)
    return stored.select(F.col("stated_type").alias("event_type"), "lat", "lon", "event", "event_date")


def deduplicated_events(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the union of both deliveries without exact repeats; return it read back."""
    s = Snapshot(spark, folder)
    out = _where(spark, folder, "deduplicated_events", path)
    write_table(quality.deduplicated_events(s.events(), s.late_events()), out)
    return spark.read.schema(EVENTS).parquet(out)


def rejected_messages(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the quarantine of raw messages that are not stored, with reasons; return it."""
    s = Snapshot(spark, folder)
    out = _where(spark, folder, "rejected_messages", path)
    write_table(quality.rejected_messages(s.events(), s.cities()), out)
    return read_table(spark, out)
