"""Publishing jobs: reruns, interrupted merges, retries and round trips."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from geopulse.plans import jobs, marts
from geopulse.sources import sinks
from geopulse.sources.sinks import VersionedTable
from tests.conftest import assert_same_rows, folder


def test_incremental_merge_is_idempotent_and_survives_an_interrupted_version(spark):
    src = folder("sf0.001")
    root = tempfile.mkdtemp(prefix="merge-")
    first = marts.enriched_messages_incremental(spark, src, root=root).collect()
    table = VersionedTable(spark, root)
    assert [delivery.split()[0] for delivery in table.applied()] == ["geo_events", "late_events"]
    again = marts.enriched_messages_incremental(spark, src, root=root).collect()
    assert_same_rows(again, first, "reapplied")
    assert table.current_version() == 1

    # A merge that stopped after writing its files but before committing leaves
    # an uncommitted version folder behind; the next run must ignore and redo it.
    root3 = tempfile.mkdtemp(prefix="merge-redo-")
    redo = VersionedTable(spark, root3)
    spark.range(3).write.mode("overwrite").parquet(os.path.join(root3, "v=0"))
    assert redo.current_version() is None
    got = marts.enriched_messages_incremental(spark, src, root=root3).collect()
    assert_same_rows(got, first, "after interruption")


def test_daily_refresh_retries_a_failed_step(spark, monkeypatch):
    src = folder("sf0.001")
    root = tempfile.mkdtemp(prefix="daily-")
    calls = {"n": 0}
    real = marts.write_table

    def flaky(df, path, **kw):
        if path.endswith("zone_mart") and calls["n"] == 0:
            calls["n"] += 1
            raise RuntimeError("lost executor (simulated)")
        return real(df, path, **kw)

    monkeypatch.setattr(marts, "write_table", flaky)
    counts = {r.table_name: r.row_count for r in marts.daily_mart_refresh(spark, src, root=root, retry_wait_s=0).collect()}
    assert calls["n"] == 1
    again = {r.table_name: r.row_count for r in marts.daily_mart_refresh(spark, src, root=root, retry_wait_s=0).collect()}
    assert counts == again
    assert counts["enriched_messages"] == jobs.enriched_messages_frame(spark, src).count()
    assert counts["user_mart"] == jobs.latest_location(spark, src).count()


def test_partitioned_rewrite_round_trip(spark):
    src = folder("odd")
    path = os.path.join(tempfile.mkdtemp(prefix="parts-"), "log")
    back = marts.raw_events_partitioned(spark, src, path=path)
    raw = jobs.Snapshot(spark, src).events()
    assert_same_rows(back.drop("event_date").collect(), raw.collect(), "round trip")
    assert back.where(F.col("event_type").isNull()).count() == raw.where(F.col("event_type").isNull()).count()
    assert any(d.startswith("event_type=") for d in os.listdir(path))
    again = marts.raw_events_partitioned(spark, src, path=path)
    assert again.count() == raw.count()


def test_partitioned_rewrite_keeps_empty_types(spark, tmp_path):
    raw = jobs.Snapshot(spark, folder("odd")).events().limit(3)
    raw.withColumn("event_type", F.lit("")).write.parquet(str(tmp_path / "geo_events.parquet"))
    back = marts.raw_events_partitioned(spark, str(tmp_path), path=str(tmp_path / "log"))
    assert [r.event_type for r in back.collect()] == ["", "", ""]


def test_versioned_table_keeps_old_readers_working(spark):
    root = tempfile.mkdtemp(prefix="versions-")
    t = VersionedTable(spark, root)
    t.commit(spark.range(5), "a")
    old = t.read()
    t.commit(spark.range(7), "b")
    assert old.count() == 5 and t.read().count() == 7 and t.last_applied() == "b"


def test_fingerprint_follows_the_files(spark):
    d = tempfile.mkdtemp(prefix="fp-")
    spark.range(3).write.parquet(os.path.join(d, "t"))
    a = sinks.source_fingerprint(spark, [os.path.join(d, "t")])
    assert a == sinks.source_fingerprint(spark, [os.path.join(d, "t")])
    spark.range(4).write.mode("overwrite").parquet(os.path.join(d, "t"))
    assert a != sinks.source_fingerprint(spark, [os.path.join(d, "t")])


def test_an_erased_user_is_nowhere_left(spark):
    src, root = folder("odd"), tempfile.mkdtemp(prefix="erased-")
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in marts.erase_user(spark, src, root=root).collect()}

    def names(event):
        texts = [str(x or "").strip().removesuffix(".0") for x in (event.reaction_from, event.subscription_user)]
        return 4242 in (event.message_from, event.message_to) or "4242" in texts

    cleaned = os.path.join(root, "inputs")
    for log in ("geo_events", "late_events"):
        raw = spark.read.parquet(f"{src}/{log}.parquet").collect()
        kept = [r for r in raw if r.event is None or not names(r.event)]
        assert counts[log] == (len(raw), len(kept)) and len(kept) < len(raw)
        assert_same_rows(spark.read.parquet(f"{cleaned}/{log}.parquet").collect(), kept, log)
    for name, job in (("enriched_messages", jobs.enriched_messages_frame), ("user_mart", jobs.user_mart_frame), ("zone_mart", jobs.zone_mart_frame)):
        want = job(spark, cleaned)
        stored = spark.read.parquet(os.path.join(root, "marts", name)).select(*want.columns)
        assert_same_rows(stored.collect(), want.collect(), name)
        assert counts[name] == (job(spark, src).count(), stored.count())
