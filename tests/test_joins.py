"""Rows picked by hashed keys: the same rows as by plain joins, and no shuffle of the others."""

from __future__ import annotations

import tempfile
from types import SimpleNamespace

from pyspark.sql import functions as F

from geopulse.operators import enrichment, joins
from geopulse.plans import marts
from geopulse.sources.changes import ChangeLog
from geopulse.sources.schemas import EVENTS
from tests.conftest import assert_same_rows


def _log(spark, ids):
    """A log with a message for each id, made up for the test, and two cities."""
    payload = lambda i, n: {"datetime": f"2022-05-01 10:00:{n:02d}", "message_id": i, "message_from": n, "message_to": 1, "message": f"text {n}"}
    events = spark.createDataFrame([("message", -30.0 - n / 10, 150.0, payload(i, n)) for n, i in enumerate(ids)], EVENTS)
    cities = spark.createDataFrame(
        [(1, "Sydney", -33.865, 151.2094, "Australia/Sydney"), (2, "Perth", -31.9522, 115.8589, "Australia/Perth")],
        "id int, city string, lat double, lng double, timezone string",
    )
    return events, cities


def test_only_messages_with_a_repeated_id_are_compared(spark):
    events, cities = _log(spark, [5, 6, 5, None, 7, None, 8])
    want = enrichment.nearest_per_message(enrichment.placed_messages(events, cities))
    got = enrichment.messages_to_store(events, cities)
    assert_same_rows(got.select(*want.columns).collect(), want.collect())
    ids = events.select(F.col("event.message_id").alias("id"))
    shared, single = joins.split_by_hash(ids, joins.repeated_hashes(ids, ["id"]), ["id"])
    assert [sorted(map(str, (r.id for r in part.collect()))) for part in (shared, single)] == [["5", "5", "None", "None"], ["6", "7", "8"]]


def test_messages_are_shuffled_once_to_be_stored(spark):
    events, cities = _log(spark, [5, 6, 5])
    stored, _ = marts._observed_enriched(SimpleNamespace(events=lambda: events, cities=lambda: cities))
    lines = stored._jdf.queryExecution().executedPlan().toString().split("Union", 1)[0].splitlines()
    assert sum("Exchange" in line for line in lines) == 1


def test_audit_counts_hold_without_repeated_ids(spark):
    events, cities = _log(spark, [5, 6, 7])
    path = tempfile.mkdtemp(prefix="stored-")
    counts = marts.publish_enriched(SimpleNamespace(events=lambda: events, cities=lambda: cities), path)
    assert counts == {"candidate_messages": 3, "untimed_messages": 0}
    assert [r.message_id for r in spark.read.parquet(path).orderBy("event_time").collect()] == ["5", "6", "7"]
    counts = marts.publish_enriched(SimpleNamespace(events=lambda: events, cities=lambda: cities.limit(0)), path)
    assert counts == {"candidate_messages": 3, "untimed_messages": 0}


def test_rows_are_found_by_listed_keys(spark):
    rows = spark.createDataFrame([("1", "a"), ("1", None), (None, "a"), (None, None), ("2", "a"), ("1", "a")], "x string, y string")
    listed = spark.createDataFrame([("1", None), (None, None), ("2", "a"), ("2", "a")], "x string, y string")
    among, others = joins.rows_among(rows, listed, ["x", "y"]), joins.rows_not_among(rows, listed, ["x", "y"])
    assert_same_rows(among.collect(), [("1", None), (None, None), ("2", "a")])
    assert_same_rows(others.collect(), [("1", "a"), ("1", "a"), (None, "a")])


def test_stored_rows_are_not_shuffled_to_find_the_changed_ones(spark):
    table = ChangeLog(spark, f"{tempfile.mkdtemp(prefix='table-')}/t", ["k"])
    table.start(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string"))
    table.append(spark.createDataFrame([(2, "new"), (None, "new")], "k int, v string"), 0)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        now = table.current()
        first = now._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange", 1)[0]
        assert "BroadcastHashJoin" in first and "Exchange" not in first
        assert_same_rows(now.collect(), [(1, "a"), (2, "new"), (None, "new")])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
