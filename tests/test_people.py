"""Influence, the history of users' cities and a changed city list, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from geopulse.operators import graph, mobility
from geopulse.sources.schemas import EVENTS
from tests.conftest import assert_same_rows, folder


def sent(spark, pairs):
    """Messages without place or time between these users."""
    rows = [("message", None, None, {"message_from": a, "message_to": b}) for a, b in pairs]
    return spark.createDataFrame(rows, EVENTS)


def test_influence_solves_its_equation(spark):
    draw = random.Random(3)
    pairs = [(draw.randint(1, 30), draw.randint(1, 60)) for _ in range(150)] + [(n, 7) for n in range(1, 60)]
    pairs += [(99, 99), (7, 99), (5, None), (None, 5)]
    edges = {(a, b) for a, b in pairs if a and b and a != b}
    users = sorted({u for p in pairs if None not in p for u in p})
    move = np.zeros((len(users),) * 2)
    for a, b in edges:
        move[users.index(b), users.index(a)] = 1 / sum(e[0] == a for e in edges)
    move[:, move.sum(axis=0) == 0] = 1 / len(users)
    exact = np.linalg.solve(np.eye(len(users)) - 0.85 * move, np.full(len(users), 0.15 / len(users)))
    got = {int(r.user_id): r for r in graph.user_influence(sent(spark, pairs)).collect()}
    assert sorted(got) == users
    for user, value in zip(users, exact):
        assert got[user].influence == pytest.approx(value, rel=1e-4)
        assert (got[user].senders, got[user].recipients) == (sum(b == user for _, b in edges), sum(a == user for a, _ in edges))
    assert graph.user_influence(sent(spark, pairs).limit(0)).collect() == []


def test_history_is_what_each_day_showed(spark):
    draw = random.Random(4)
    start, cities = dt.datetime(2022, 2, 25), [(1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, None)]
    rows = []
    for n in range(90):  # each user stays in a city for some days, now and then with a trip
        user, day = draw.randint(0, 4), draw.choice([0, 1, 2, 4, 5, 6, 9, 10, 11, 12])
        city = cities[(user + day // 4) % 5] if n % 12 else draw.choice(cities)
        time = start + dt.timedelta(days=day, hours=draw.randint(0, 23))
        rows.append((f"u{user}", None if n % 9 == 0 else str(n), time, -30.0, 150.0, *city, "UTC"))
    messages = spark.createDataFrame(
        rows, "user_id string, message_id string, event_time timestamp_ntz, lat_msg double, lon_msg double, city_id int, city_name string, timezone string"
    ).persist()
    periods = mobility.user_mart_history(messages, min_days=2).collect()
    seen = []
    last_day = max(r[2] for r in rows).date()
    for back in range((last_day - start.date()).days + 1):
        day = start.date() + dt.timedelta(days=back)
        past = messages.where(F.to_date("event_time") <= F.lit(day))
        homes = {r.user_id: (r.home_city_id, r.home_city_name) for r in mobility.home_from_messages(past, 2).collect()}
        for r in mobility.latest_location(past).collect():
            seen.append((r.user_id, day, r.city_id, r.city_name, *homes.get(r.user_id, (None, None))))
    shown = []
    for p in periods:
        for n in range(((p.valid_to or last_day) - p.valid_from).days + 1):
            shown.append((p.user_id, p.valid_from + dt.timedelta(days=n), *tuple(p)[3:]))
    assert len({s[4:] for s in seen}) > 3
    assert_same_rows(shown, seen)
    follow = {(p.user_id, p.valid_from): tuple(p)[3:] for p in periods}
    assert all(follow.get((p.user_id, p.valid_to + dt.timedelta(days=1)), tuple(p)[3:]) != tuple(p)[3:] for p in periods if p.valid_to)
