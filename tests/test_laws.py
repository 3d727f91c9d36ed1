"""Invariants that hold between the jobs, on real tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geopulse.functions.geo import haversine_km
from geopulse.operators import enrichment, extract
from geopulse.plans import jobs
from tests.conftest import assert_same_rows, folder


@pytest.fixture(scope="module")
def src():
    return folder("sf0.01")


def _rows(df):
    return df.collect()


def test_weeks_sum_to_months(spark, src):
    weekly = jobs.zone_weekly(spark, src)
    summed = weekly.groupBy("month", "zone_id").agg(*[F.sum(f"week_{k}").alias(k) for k in ("message", "reaction", "subscription", "user")])
    monthly = {(r.month, r.zone_id): (r.month_message, r.month_reaction, r.month_subscription, r.month_user) for r in _rows(jobs.zone_monthly(spark, src))}
    assert {(r.month, r.zone_id): (r.message, r.reaction, r.subscription, r.user) for r in _rows(summed)} == monthly


def test_registrations_equal_users_and_moves_sum(spark, src):
    enriched = jobs.enriched_messages_frame(spark, src)
    users = enriched.select("user_id").distinct().count()
    assert jobs.registrations(spark, src).count() == users
    travel = _rows(jobs.travel_history(spark, src))
    assert len(travel) == users
    moves = sum(r.moves for r in _rows(jobs.city_transitions(spark, src)))
    assert moves == sum(r.travel_count - 1 for r in travel)


def test_recommendations_are_never_contacts(spark, src):
    recs = jobs.friend_recommendations_frame(spark, src, at=dt.datetime(2022, 6, 1))
    contacts = jobs.contact_pairs(spark, src)
    assert recs.join(contacts, ["user_left", "user_right"], "inner").count() == 0
    n = recs.count()
    assert sum(r.recommendations for r in _rows(jobs.recommendations_per_user(spark, src))) == 2 * n


def test_reach_sums_to_subscribers(spark, src):
    reach = jobs.channel_zone_reach(spark, src).groupBy("channel_id").agg(F.sum("subscribers").alias("n"))
    sizes = jobs.channel_sizes(spark, src).select("channel_id", F.col("subscribers").alias("n"))
    assert sorted(_rows(reach)) == sorted(_rows(sizes))


def test_audit_laws(spark, src):
    a = jobs.message_audit(spark, src).first()
    assert a.untimed_messages <= a.candidate_messages
    assert a.enriched_messages <= a.candidate_messages - a.untimed_messages
    assert jobs.nearest_city_all_rows(spark, src).count() == jobs.parsed_messages(spark, src).count()


def test_enrichment_survives_repartitioning(spark, src):
    s = jobs.Snapshot(spark, src)
    shuffled = s.events().repartition(13, F.rand(seed=3))
    got = enrichment.enriched_messages(shuffled, s.cities())
    assert_same_rows(_rows(got), _rows(enrichment.enriched_messages(s.events(), s.cities())), "repartitioned")


lat = st.floats(min_value=-90, max_value=90, allow_nan=False)
lon = st.floats(min_value=-180, max_value=180, allow_nan=False)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(lat, lon, lat, lon), min_size=1, max_size=20))
def test_distance_is_a_bounded_symmetric_metric(spark, pts):
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    rows = df.select(
        haversine_km("a", "b", "c", "d").alias("ab"),
        haversine_km("c", "d", "a", "b").alias("ba"),
        haversine_km("a", "b", "a", "b").alias("aa"),
    ).collect()
    for r in rows:
        assert math.isclose(r.ab, r.ba, rel_tol=1e-9, abs_tol=1e-9)
        assert r.aa == 0.0
        assert 0.0 <= r.ab <= math.pi * 6371.0 + 1e-6


def test_clean_cities_drop_only_unreadable_rows(spark, src):
    raw = extract.clean_cities(jobs.Snapshot(spark, src).inputs.cities())
    assert raw.where(F.col("lat").isNull() | F.col("lng").isNull()).count() == 0
    assert raw.where(F.col("timezone").isNull()).count() == 0
