"""Queries without a fixed answer: held against exact values or independent plans."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geopulse.operators import social
from geopulse.plans import jobs
from tests.conftest import folder

WHERE = "sf0.01"


@pytest.fixture(scope="module")
def src():
    return folder(WHERE)


def _exact_rank(values, q):
    values = sorted(values)
    return values[max(1, math.ceil(q * len(values))) - 1]


def test_active_users_within_five_percent(spark, src):
    got = {(r.month, r.week, r.zone_id): r.active_users for r in jobs.approx_zone_weekly_active_users(spark, src).collect()}
    act = jobs.zone_activity(spark, src)
    exact = act.groupBy(F.month("event_time").alias("m"), F.weekofyear("event_time").alias("w"), "zone_id").agg(
        F.count_distinct("user_id").alias("n"))
    want = {(r.m, r.w, r.zone_id): r.n for r in exact.collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_distance_quantiles_within_one_percent(spark, src):
    by_city = defaultdict(list)
    for r in jobs.nearest_city(spark, src).select("city_id", "distance_km").collect():
        by_city[r.city_id].append(r.distance_km)
    for r in jobs.approx_nearest_city_distance_quantiles(spark, src).collect():
        vals = by_city[r.city_id]
        assert r.messages == len(vals)
        for q, got in ((0.5, r.p50_km), (0.9, r.p90_km), (0.99, r.p99_km)):
            want = _exact_rank(vals, q)
            assert math.isclose(got, want, rel_tol=0.01, abs_tol=1e-9)


def test_user_message_quantiles_within_one_percent(spark, src):
    counts = [r[1] for r in jobs.enriched_messages_frame(spark, src).groupBy("user_id").count().collect()]
    got = {r.q: r.messages_per_user for r in jobs.approx_user_message_count_quantiles(spark, src).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999}
    for q, v in got.items():
        assert math.isclose(v, _exact_rank(counts, q), rel_tol=0.01)


def test_heavy_channels_thresholds(spark, src):
    ev = jobs.Snapshot(spark, src).events()
    rows = ev.where((F.col("event_type") == "subscription") & F.col("event.subscription_user").isNotNull()
                    & F.col("event.subscription_channel").isNotNull())
    n = rows.count()
    exact = {r[0]: r[1] for r in rows.groupBy(F.col("event.subscription_channel").cast("string")).count().collect()}
    got = {r.channel_id: r.events for r in jobs.approx_heavy_channels(spark, src).collect()}
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(exact[c] >= 0.009 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_stratified_sample_sizes(spark, src):
    enriched = jobs.enriched_messages_frame(spark, src)
    sizes = {r.city_id: r["count"] for r in enriched.groupBy("city_id").count().collect()}
    sample = jobs.sampled_messages_by_zone(spark, src)
    got = {r.city_id: r["count"] for r in sample.groupBy("city_id").count().collect()}
    assert got == {c: max(1, int(math.floor(n / 100 + 0.5))) for c, n in sizes.items()}
    assert sample.select("message_id").distinct().count() == sample.count()
    assert sample.exceptAll(enriched).count() == 0


def test_hotspots_cover_every_message(spark, src):
    spots = jobs.message_hotspot_clusters(spark, src).collect()
    assert 0 < len(spots) <= 24
    assert sum(r.messages for r in spots) == jobs.enriched_messages_frame(spark, src).count()


def test_recommendations_equal_channel_first_plan(spark, src):
    at = dt.datetime(2022, 7, 15)
    recs = jobs.friend_recommendations_frame(spark, src, at=at)
    s = jobs.Snapshot(spark, src)
    plain = social.locate_pairs(
        social.without_contacts(social.distinct_channel_pairs(social.shared_channel_pairs(s.edges())), s.contacts()),
        s.latest(),
    ).where(F.col("distance_km") <= 1.0)
    got = {(r.user_left, r.user_right, r.zone_id) for r in recs.collect()}
    want = {(r.user_left, r.user_right, r.left_zone) for r in plain.collect()}
    assert got == want
    times = {(r.processed_dttm, r.local_time) for r in recs.collect()}
    assert times <= {(at, dt.datetime(2022, 7, 15, 10))}
