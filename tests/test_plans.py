"""Physical plans: no pair explosions, no Python in the hot path, filters reach the scan."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from geopulse.functions.timeparse import action_time
from geopulse.operators import mobility
from geopulse.plans import jobs, marts
from tests.conftest import assert_same_rows, folder

LAZY = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    and name not in {"message_hotspot_clusters", "contact_components", "co_subscription_components", "approx_heavy_channels"}
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_no_pair_explosion_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, folder("sf0.001")))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_filters_and_nested_pruning_reach_the_scan(spark):
    plan = _plan(jobs.subscription_edges(spark, folder("sf0.001")))
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    for f in ("EqualTo(event_type,subscription)", "IsNotNull(event.subscription_user)", "IsNotNull(event.subscription_channel)"):
        assert f in pushed
    assert "ReadSchema: struct<event_type:string,event:struct<subscription_user:string,subscription_channel:bigint>>" in plan


def test_parsed_messages_read_only_message_fields(spark):
    plan = _plan(jobs.parsed_messages(spark, folder("sf0.001")))
    assert "EqualTo(event_type,message)" in plan
    assert "reaction_from" not in plan and "subscription_user" not in plan


def test_counting_while_writing_leaves_the_filters_in_the_scan(spark):
    enriched, _ = marts._observed_enriched(jobs.Snapshot(spark, folder("sf0.001")))
    assert "EqualTo(event_type,message)" in _plan(enriched)


def test_visits_shuffle_the_messages_once(spark):
    rows = spark.createDataFrame([("1", "2", None, 3, "Perth")], "message_id string, user_id string, event_time timestamp_ntz, city_id int, city_name string")
    # without adaptive execution the plan shows from the start which shuffles are reused
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        plan = _plan(mobility.travel_history(mobility.visits(rows)))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "ReusedExchange" in plan


def test_plain_action_stamps_are_cast_as_they_are(spark):
    # stamps made up for the test; with a blank behind they are read the long way
    stamps = ["2022-05-01 10:00:00", "2022-5-1 7:48", "2022-05-01", "2022-05-01T10:00:00.123456789", "2022-02-30", "2022-05-01 10:00:00\n"]
    rows = spark.createDataFrame([(s,) for s in stamps], "stamp string").repartition(1)
    read = rows.select("stamp", action_time("stamp").alias("plain"))
    assert "try_cast(stamp" in _plan(read)
    assert_same_rows(read.select("plain").collect(), rows.select(action_time(F.concat("stamp", F.lit(" "))).alias("plain")).collect())
