"""Distance joins stay exact, and are shared out to many tasks, when most rows stand in one place."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geopulse.operators import joins, social
from geopulse.operators.joins import join_within_keys
from geopulse.operators.spatial import encounters, nearby_pairs
from tests.conftest import assert_same_rows

START = dt.datetime(2022, 12, 31, 22)


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


@pytest.fixture
def places():
    """Two thirds within a block, others along a road, at the date line and around a pole."""
    draw = random.Random(12)
    spots = [(-33.87 + draw.uniform(0, 0.004), 151.2 + draw.uniform(0, 0.004)) for _ in range(200)]
    spots += [(-33.87, 151.2 + i * 0.005) for i in range(50)]
    spots += [(draw.uniform(-0.01, 0.01), draw.choice([-180, 180]) - draw.uniform(-0.005, 0.005)) for _ in range(25)]
    return spots + [(89.997, draw.uniform(-180, 180)) for _ in range(25)]


@pytest.mark.parametrize("rows_per_task", [2000, 30])
def test_crowded_places(spark, places, monkeypatch, rows_per_task):
    monkeypatch.setattr(joins.join_within_keys, "__defaults__", (rows_per_task,))
    users = [(str(i), lat, lon, i % 7) for i, (lat, lon) in enumerate(places)]
    positions = spark.createDataFrame(users, "user_id string, lat_msg double, lon_msg double, city_id int")
    want = [(a[0], b[0], km(a[1:3], b[1:3]), a[3]) for a in users for b in users if a[0] < b[0] and km(a[1:3], b[1:3]) <= 1]
    assert len(want) > 15_000
    assert_same_rows(nearby_pairs(positions).collect(), want)
    some = positions.where("user_id IN ('7', '30', '210', '299')")
    touching = [r for r in want if {r[0], r[1]} & {"7", "30", "210", "299"}]
    assert_same_rows(nearby_pairs(positions, touching=some).collect(), touching)


@pytest.mark.parametrize("rows_per_task", [2000, 30])
def test_crowded_encounters(spark, places, monkeypatch, rows_per_task):
    monkeypatch.setattr(joins.join_within_keys, "__defaults__", (rows_per_task,))
    draw = random.Random(13)
    rows = [(str(i), str(draw.randint(1, 60)), START + dt.timedelta(minutes=draw.randint(0, 300)), *p) for i, p in enumerate(places)]
    found = defaultdict(list)
    for a in rows:
        for b in rows:
            if a[1] < b[1] and abs(a[2] - b[2]) <= dt.timedelta(hours=1) and km(a[3:], b[3:]) <= 1:
                found[a[1], b[1]].append((a[2], b[2]))
    want = [(*pair, len(t), min(map(min, t)), max(map(max, t))) for pair, t in found.items()]
    messages = spark.createDataFrame(rows, "message_id string, user_id string, event_time timestamp_ntz, lat_msg double, lon_msg double")
    assert_same_rows(encounters(messages).collect(), want)
    assert encounters(messages.limit(0)).collect() == []


def test_no_task_holds_most_pairs_of_a_crowded_key(spark):
    left = spark.range(3000).select(F.when(F.col("id") < 2800, 1).otherwise(F.col("id")).alias("k"), F.col("id").alias("a"))
    right = left.withColumnRenamed("a", "b")
    joined = join_within_keys(left, right, ["k"], rows_per_task=300)
    assert joined.agg(F.count("*"), F.count_distinct("k", "a", "b")).first() == (2800**2 + 200,) * 2
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        shares = [r["count"] for r in join_within_keys(left, right, ["k"], 300).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(shares) < 0.3 * sum(shares)


def test_channel_recommendations_with_equal_scores(spark):
    # a and b share everything with c and d: both channels score the same and go by their names
    edges = [("u", "a"), ("v", "a"), ("v", "d"), ("v", "c"), ("w", "10"), ("x", "a"), ("x", "c"), ("x", "d")]
    df = spark.createDataFrame(edges, "user_id string, channel_id string")
    got = [(r.user_id, r["rank"], r.channel_id, round(r.score, 6)) for r in social.channel_recommendations(df).collect()]
    score = round(2 / math.sqrt(6), 6)
    assert sorted(got) == [("u", 1, "c", score), ("u", 2, "d", score)]
    assert [r.channel_id for r in social.channel_recommendations(df, most=1).collect()] == ["c"]


@pytest.mark.parametrize("pairs_per_task", [2_000_000, 20])
def test_pairs_counted_in_blocks_equal_the_joins(spark, pairs_per_task):
    # made-up users, who share up to seven channels
    draw = random.Random(6)
    edges = sorted({(str(draw.randint(1, 60)), str(c)) for c in range(1, 8) for _ in range(draw.randint(1, 50))})
    edges = spark.createDataFrame(edges, "user_id string, channel_id string")
    met = sorted({tuple(sorted((str(draw.randint(1, 70)), str(draw.randint(1, 70))))) for _ in range(400)})
    contacts = spark.createDataFrame(met, "user_left string, user_right string")
    places = [(str(i), draw.uniform(-40, -30), 151.0, i % 3 or None) for i in range(5, 65)]
    latest = spark.createDataFrame(places, "user_id string, lat_msg double, lon_msg double, city_id int")
    shared = social.shared_channel_pairs(edges)
    for known in ((), (contacts,), (contacts, latest)):
        got = social.distinct_channel_pairs(edges, *known, pairs_per_task=pairs_per_task)
        want = social.distinct_channel_pairs(shared, *known)
        assert got.columns == want.columns
        assert_same_rows(got.collect(), want.collect())
    assert social.distinct_channel_pairs(edges.limit(0), contacts, latest).collect() == []


def test_pairs_are_spread_over_tasks_and_never_shuffled(spark):
    # made-up: one channel of 1,500 users, a few kilobytes that make a million pairs
    edges = spark.createDataFrame([(str(i), "1") for i in range(1500)], "user_id string, channel_id string")
    for pairs in (social.shared_channel_pairs(edges, 100_000), social.distinct_channel_pairs(edges, pairs_per_task=100_000)):
        shares = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(shares) == 1500 * 1499 // 2
        assert max(shares) < 0.5 * sum(shares)
    plan = social.distinct_channel_pairs(edges)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("FlatMapGroupsInArrow")]


def test_channel_recommendations_in_blocks_equal_the_plain_sums(spark):
    # made-up subscriptions: 90 users, 40 channels, one user in all but three
    draw = random.Random(8)
    edges = {(str(draw.randint(1, 90)), str(int(40 * draw.random() ** 2))) for _ in range(400)} | {("0", str(c)) for c in range(3, 40)}
    users, channels = defaultdict(set), defaultdict(set)
    for u, c in edges:
        users[u].add(c), channels[c].add(u)
    alike = lambda c, d: len(channels[c] & channels[d]) / math.sqrt(len(channels[c]) * len(channels[d]))
    want = []
    for u, own in users.items():
        scores = sorted((-round(sum(alike(c, d) for d in own), 9), c) for c in channels.keys() - own)
        want += [(u, i + 1, c, -s) for i, (s, c) in enumerate(x for x in scores[:10] if x[0] < 0)]
    df = spark.createDataFrame(sorted(edges), "user_id string, channel_id string")
    for sizes in ({}, {"similarities_per_task": 300, "edges_per_task": 100}):
        assert_same_rows(social.channel_recommendations(df, **sizes).collect(), want)
    assert social.channel_recommendations(df.limit(0)).collect() == []
    plan = social.channel_recommendations(df)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[: plan.index("FlatMapGroupsInArrow")]  # no table of all scores


def test_pairs_with_a_user_in_all_channels(spark):
    # made-up: "all" subscribes to 3,000 channels, the 200 users near them to one each, half of them to one of their own
    edges = [("all", str(c)) for c in range(3000)] + [(str(u), str(u) if u % 2 else f"own {u}") for u in range(200)]
    edges = spark.createDataFrame(edges, "user_id string, channel_id string")
    pairs = spark.createDataFrame([(*sorted(("all", str(u))), u) for u in range(201)], "user_left string, user_right string, zone_id int")
    shared = social.share_a_channel(pairs, edges)
    assert sorted(r.zone_id for r in shared.collect()) == list(range(1, 200, 2))


def test_recommendations_pair_only_users_of_a_common_channel(spark, monkeypatch):
    # made-up: 300 users on one spot, each in a channel of their own; 1 and 2 share two more, 2 and 3 one and have met
    edges = [(str(u), f"own {u}") for u in range(300)] + [("1", "a"), ("2", "a"), ("1", "b"), ("2", "b"), ("2", "c"), ("3", "c")]
    edges = spark.createDataFrame(edges, "user_id string, channel_id string")
    latest = spark.createDataFrame([(str(u), -33.87, 151.2, u) for u in range(300)], "user_id string, lat_msg double, lon_msg double, city_id int")
    contacts = spark.createDataFrame([("2", "3")], "user_left string, user_right string")
    paired = []
    monkeypatch.setattr(social, "nearby_pairs", lambda *a, **k: paired.append(nearby_pairs(*a, **k)) or paired[-1])
    recommended = social.friend_recommendations(latest, edges, contacts).collect()
    assert [(r.user_left, r.user_right, r.zone_id) for r in recommended] == [("1", "2", 1)]
    assert paired[0].count() == 3
