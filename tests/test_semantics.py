"""Hand-made cases for the rules the marts depend on."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from geopulse.functions.geo import haversine_km
from geopulse.functions.timeparse import action_time, message_time
from geopulse.operators import enrichment, extract, mobility, social, spatial, zones
from geopulse.sources.schemas import EVENTS

T = dt.datetime


def test_time_readers(spark):
    cases = [
        ("2022-05-01 10:00:00", T(2022, 5, 1, 10), T(2022, 5, 1, 10)),
        ("2022-05-01 10:00:00.123456789", T(2022, 5, 1, 10), T(2022, 5, 1, 10, 0, 0, 123456)),
        ("2022-05-01 10:00:00+10:00", T(2022, 5, 1, 10), T(2022, 5, 1, 0)),
        ("2022-05-01T10:00:00Z", None, T(2022, 5, 1, 10)),
        ("2022-05-01T10:00:00", None, T(2022, 5, 1, 10)),
        ("2022-05-01", None, T(2022, 5, 1)),
        ("2022-5-1 1:2:3", T(2022, 5, 1, 1, 2, 3), T(2022, 5, 1, 1, 2, 3)),
        ("2022-02-30 10:00:00", None, None),
        ("2022-05-01 10:00:60", None, None),
        ("  2022-05-01 10:00 ", None, T(2022, 5, 1, 10)),
        ("2022-05-01 10:00:00-09:30", T(2022, 5, 1, 10), T(2022, 5, 1, 19, 30)),
        ("n/a", None, None),
        ("", None, None),
        ("0000-00-00 00:00:00", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select("s", message_time("s").alias("m"), action_time("s").alias("a")).collect()
    assert [(r.s, r.m, r.a) for r in got] == cases


def test_distances(spark):
    cases = [
        ((0, 0), (0, 0), 0.0),
        ((0, 0), (0, 1), 111.194927),
        ((-33.865, 151.2094), (-37.8136, 144.9631), 713.704668),
        ((0, 179.999), (0, -179.999), 0.222390),
        ((89.999, 0), (89.999, 180), 0.222390),
        ((0, 0), (0, 180), 20015.086796),
    ]
    df = spark.createDataFrame([tuple(float(v) for v in (*a, *b)) for a, b, _ in cases], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    for g, (_, _, want) in zip(got, cases):
        assert math.isclose(g, want, abs_tol=1e-5)
    nul = spark.createDataFrame([(None, 0.0, 0.0, 0.0)], "a double, b double, c double, d double")
    assert nul.select(haversine_km("a", "b", "c", "d")).first()[0] is None


def _enriched(spark, rows):
    return spark.createDataFrame(
        rows,
        "message_id string, user_id string, event_time timestamp_ntz, lat_msg double, lon_msg double, "
        "city_id int, city_name string, timezone string, message_to string, message_text string",
    )


def _trail(spark, cities_by_day, start=T(2022, 1, 1, 12)):
    """One made-up user's messages: for each day, the list of (city_id, name) visited in order."""
    rows, n = [], 0
    for day, stops in enumerate(cities_by_day):
        for k, (cid, name) in enumerate(stops):
            n += 1
            rows.append((str(n), "u", start + dt.timedelta(days=day, minutes=k), 0.0, 0.0, cid, name, "Australia/Sydney", None, None))
    return _enriched(spark, rows)


def test_visits_and_travel(spark):
    e = _trail(spark, [[(1, "A")], [(1, "A")], [(2, "B")], [(2, "B"), (1, "A")], [(3, None)], [(1, "A")]])
    v = mobility.visits(e).orderBy("visit_no").collect()
    assert [(r.visit_no, r.city_name) for r in v] == [(1, "A"), (2, "B"), (3, "A"), (4, "A")]
    t = mobility.travel_history(mobility.visits(e)).first()
    assert t.travel_count == 4 and t.travel_array == ["A", "B", "A", "A"]


@pytest.mark.parametrize(
    "days, home, consecutive_home",
    [
        ([[(1, "A")]] * 26, None, None),
        ([[(1, "A")]] * 27, "A", "A"),
        ([[(1, "A")]] * 40 + [[(2, "B")]] * 27, "B", "B"),
        ([[(1, "A")]] * 20 + [[(2, "B")]] + [[(1, "A")]] * 20, None, None),
        ([[(1, "A")]] * 26 + [[(1, "A"), (2, "B")]], None, None),
        ([[(2, "B"), (1, "A")]] + [[(1, "A")]] * 26, "A", "A"),
        (sum(([[(1, "A")], []] for _ in range(27)), []), "A", None),
    ],
)
def test_home_city(spark, days, home, consecutive_home):
    e = _trail(spark, days)
    got = mobility.home_from_messages(e).collect()
    assert (got[0].home_city_name if got else None) == home
    got = mobility.home_from_messages(e, consecutive=True).collect()
    assert (got[0].home_city_name if got else None) == consecutive_home


def test_latest_and_first_order_ids_as_text(spark):
    e = _enriched(spark, [
        ("9", "u", T(2022, 1, 1), 0.0, 0.0, 1, "A", "Australia/Sydney", None, None),
        ("10", "u", T(2022, 1, 1), 0.0, 0.0, 2, "B", "Australia/Sydney", None, None),
        (None, "u", T(2022, 1, 1), 0.0, 0.0, 3, "C", "Australia/Sydney", None, None),
    ])
    assert mobility.latest_location(e).first().message_id == "9"
    assert mobility.registrations(e).first().message_id is None


def _events(spark, rows):
    return spark.createDataFrame(rows, EVENTS)


# The events, trails and messages below are made up for the tests.
def _msg(mid, frm, to, when, lat=-33.87, lon=151.21, text="hi"):
    return ("message", lat, lon, (when, None, mid, frm, to, text, None, None, None))


def _sub(user, channel, when="2022-05-01 10:00:00"):
    return ("subscription", None, None, (when, None, None, None, None, None, None, user, channel))


def test_nearest_row_per_id_and_null_ids(spark):
    cities = extract.clean_cities(spark.createDataFrame(
        [("id", "city", "lat", "lng"), ("1", "Sydney", "-33,869", "151,207"), ("2", "Perth", "-31.953", "115.859"),
         ("3", "perth", "-31.953", "115.859"), ("4", "Broken", "abc", "1")], "id string, city string, lat string, lng string"))
    assert cities.count() == 3
    ev = _events(spark, [
        _msg(1, 10, 11, "2022-05-01 10:00:00", -33.87, 151.21),
        _msg(1, 10, 11, "2022-05-01 11:00:00", -33.80, 151.30),
        _msg(None, 12, 11, "2022-05-01 10:00:00", -31.95, 115.86),
        _msg(None, 13, 11, "2022-05-01 10:00:00", -31.00, 115.00),
        _msg(None, 14, None, "2022-05-01 10:00:00", -32.00, 116.00),
    ])
    from geopulse.operators import enrichment

    got = {r.message_id: r for r in enrichment.enriched_messages(ev, cities).collect()}
    assert set(got) == {"1", None}
    assert got["1"].event_time == T(2022, 5, 1, 10)
    assert got[None].user_id == "12" and got[None].city_id == 2 and got[None].timezone == "Australia/Perth"


def test_channel_pairs_split_matches_plain_self_join(spark):
    rng = random.Random(5)
    edges = {(str(rng.randint(1, 60)), str(c)) for c in range(1, 8) for _ in range(rng.randint(1, 50))}
    edf = spark.createDataFrame(sorted(edges), "user_id string, channel_id string")
    split = social.shared_channel_pairs(edf, pairs_per_task=3)
    a, b = edf.alias("a"), edf.alias("b")
    plain = a.join(b, (F.col("a.channel_id") == F.col("b.channel_id")) & (F.col("a.user_id") < F.col("b.user_id"))).select(
        F.col("a.user_id"), F.col("b.user_id"), F.col("a.channel_id"))
    assert sorted(split.collect()) == sorted(tuple(r) for r in plain.collect())


def test_pairs_use_text_order_and_contacts_exclude(spark):
    ev = _events(spark, [
        _sub("9", 1), _sub("10", 1), _sub("9", 2), _sub("10", 2), _sub("11", 1),
        _msg(1, 9, 10, "2022-05-01 10:00:00", -33.8700, 151.2100),
        _msg(2, 10, 11, None, None, None),
        _msg(3, 11, 12, "2022-05-01 10:00:00", -33.8705, 151.2100),
        _msg(4, 9, 12, "2022-05-01 10:00:00", -33.8710, 151.2100),
    ])
    pairs = {(r.user_left, r.user_right, r.shared_channels) for r in social.distinct_channel_pairs(social.shared_channel_pairs(social.subscription_edges(ev))).collect()}
    assert pairs == {("10", "9", 2), ("10", "11", 1), ("11", "9", 1)}
    contacts = social.contact_pairs(ev)
    cities = extract.clean_cities(spark.createDataFrame([("1", "Sydney", "-33.869", "151.207")], "id string, city string, lat string, lng string"))
    from geopulse.operators import enrichment

    latest = mobility.latest_location(enrichment.enriched_messages(ev, cities))
    recs = social.friend_recommendations(latest, social.subscription_edges(ev), contacts, 1.0, at=T(2022, 1, 15))
    got = [(r.user_left, r.user_right, r.zone_id, r.local_time) for r in recs.collect()]
    assert got == [("11", "9", 1, T(2022, 1, 15, 11))]


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(11)
    pts = []
    for i in range(400):
        kind = i % 4
        if kind == 0:
            lat, lon = -33.87 + rng.uniform(-0.01, 0.01), 151.21 + rng.uniform(-0.01, 0.01)
        elif kind == 1:
            lat, lon = rng.uniform(-0.005, 0.005), 180 - rng.uniform(0, 0.01) if rng.random() < 0.5 else -180 + rng.uniform(0, 0.01)
        elif kind == 2:
            lat, lon = 89.995 + rng.uniform(0, 0.005), rng.uniform(-180, 180)
        else:
            lat, lon = rng.uniform(-60, 60), rng.uniform(-180, 180)
        pts.append((f"u{i}", lat, lon, i % 5))
    df = spark.createDataFrame(pts, "user_id string, lat_msg double, lon_msg double, city_id int")
    got = {(r.user_left, r.user_right) for r in spatial.nearby_pairs(df, 1.0).collect()}
    a, b = df.alias("a"), df.alias("b")
    d = haversine_km("a.lat_msg", "a.lon_msg", "b.lat_msg", "b.lon_msg")
    brute = a.join(b, F.col("a.user_id") < F.col("b.user_id")).where(d <= 1.0).select("a.user_id", "b.user_id")
    want = {tuple(r) for r in brute.collect()}
    assert got == want and len(want) > 50


def test_positions_equal_the_enriched_messages_without_texts(spark):
    # made-up: rows of one id, or of none, that differ in text, receiver, time or place
    rows = [
        ("message", lat, 151.2, (stamp, None, i, 7, to, text, None, None, None))
        for i in (1, 2, None) for lat in (-33.9, -33.8) for stamp in ("2022-05-01 10:00:00", "2022-05-01 09:00:00")
        for to, text in ((8, "b"), (9, "a"), (None, None))
    ]
    events = spark.createDataFrame(rows, EVENTS)
    cities = spark.createDataFrame([(1, "Sydney", -33.87, 151.2, "Australia/Sydney")], "id int, city string, lat double, lng double, timezone string")
    positions = enrichment.message_positions(events, cities)
    assert not {"message_to", "message_text"} & set(positions.columns)
    got, want = positions.collect(), enrichment.enriched_messages(events, cities).select(*positions.columns).collect()
    assert len(got) == 3 and sorted(map(str, got)) == sorted(map(str, want))


def test_nearest_city_fallback_equals_inline(spark):
    rng = random.Random(3)
    rows = [(str(i), f"C{i}", str(rng.uniform(-40, -10)), str(rng.uniform(113, 154))) for i in range(1, 21)]
    rows.append(("21", "C21", rows[0][2], rows[0][3]))
    cities = extract.clean_cities(spark.createDataFrame(rows, "id string, city string, lat string, lng string"))
    msgs = spark.createDataFrame(
        [(str(i), rng.uniform(-45, -5), rng.uniform(100, 160)) for i in range(300)] + [("far", 50.0, -30.0)],
        "message_id string, lat_msg double, lon_msg double")
    inline = spatial.nearest_city_all_rows(msgs, cities)
    shuffled = spatial.nearest_city_all_rows(msgs, cities, max_inline_cities=3)
    key = lambda r: r.message_id
    a = sorted(inline.collect(), key=key)
    b = sorted(shuffled.collect(), key=key)
    assert [(r.message_id, r.city_id) for r in a] == [(r.message_id, r.city_id) for r in b]
    assert all(math.isclose(x.distance_km, y.distance_km, rel_tol=1e-9) for x, y in zip(a, b))


def test_zone_weeks_without_year(spark):
    e = _enriched(spark, [
        ("1", "u", T(2022, 1, 31, 10), 0.0, 0.0, 1, "A", "Australia/Sydney", None, None),
        ("2", "u", T(2022, 2, 1, 10), 0.0, 0.0, 1, "A", "Australia/Sydney", None, None),
        ("3", "v", T(2023, 2, 1, 10), 0.0, 0.0, 1, "A", "Australia/Sydney", None, None),
        ("4", "w", T(2022, 1, 1, 10), 0.0, 0.0, None, None, "Australia/Sydney", None, None),
    ])
    empty = spark.createDataFrame([], "user_id string, event_time timestamp_ntz")
    act = zones.zone_activity(e, mobility.registrations(e), zones.located_actions(empty, empty, mobility.latest_location(e)))
    rows = {(r.month, r.week, r.zone_id): r for r in zones.zone_mart(zones.zone_weekly(act)).collect()}
    assert set(rows) == {(1, 5, 1), (2, 5, 1), (1, 52, None)}
    assert rows[(2, 5, 1)].week_message == 2 and rows[(2, 5, 1)].week_user == 1
    assert rows[(1, 52, None)].month_message is None
    by_year = zones.zone_mart(zones.zone_weekly(act, by_year=True), by_year=True)
    assert by_year.count() == 4


def test_city_text_file_reads_by_position(spark, tmp_path):
    from geopulse.sources.readers import read_cities

    path = tmp_path / "cities.csv"
    # a made-up city file in the source layout: header line, decimal commas, a bad id
    path.write_text("id;city;lat;lng\n1;Perth;-31,95;115,86\n2;Cairns;-16.92;145.78\n3;perth;-31,95;115,86\n"
                    "4;Broken;abc;150,0\nx;Hobart;-42,88;147,32\n")
    got = [tuple(r) for r in extract.clean_cities(read_cities(spark, str(path))).collect()]
    assert got == [
        (1, "Perth", -31.95, 115.86, "Australia/Perth"),
        (2, "Cairns", -16.92, 145.78, "Australia/Brisbane"),
        (3, "perth", -31.95, 115.86, "Australia/Sydney"),
        (None, "Hobart", -42.88, 147.32, "Australia/Hobart"),
    ]


def test_visits_match_a_plain_walk_across_hours(spark):
    rng = random.Random(23)
    rows = []
    for u in ("u1", "u2", "u3"):
        for n in range(150):
            when = T(2022, 3, 1) + dt.timedelta(minutes=rng.randint(0, 3 * 24 * 60))
            name = rng.choice(["A", "B", "C", None])
            mid = None if n % 37 == 0 else str(rng.randint(1, 10**6))
            rows.append((mid, u, when, 0.0, 0.0, {"A": 1, "B": 2, "C": 3, None: None}[name], name, "Australia/Sydney", None, None))
    e = _enriched(spark, rows)
    want = set()
    for u in ("u1", "u2", "u3"):
        trail = sorted((r for r in rows if r[1] == u), key=lambda r: (r[2], r[0] is not None, r[0] or ""))
        prev, no = None, 0
        for i, r in enumerate(trail):
            if i == 0 or prev is None or (r[6] is not None and r[6] != prev):
                no += 1
                want.add((u, no, r[6], r[2]))
            prev = r[6]
    got = {(r.user_id, r.visit_no, r.city_name, r.event_time) for r in mobility.visits(e).collect()}
    assert got == want


def test_coordinates_must_be_plain_decimals(spark):
    from geopulse.functions.columns import parse_decimal_comma

    texts = ["-31,95", " 115.86 ", "abc", "", "NaN", "Infinity", "1e5", "-.5", "12.", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal_comma("t")).collect()]
    assert got == [-31.95, 115.86, None, None, None, None, None, -0.5, 12.0, None]


def test_long_city_list_matches_brute_force_worldwide(spark):
    import numpy as np

    rng = np.random.default_rng(19)
    n_cities = 3000
    clat = np.degrees(np.arcsin(rng.uniform(-1, 1, n_cities)))
    clon = rng.uniform(-180, 180, n_cities)
    clat[:3] = [89.9, -89.9, 0.0]
    clon[:3] = [10.0, -170.0, 179.99]
    rows = [(str(i + 1), f"C{i + 1}", repr(float(a)), repr(float(b))) for i, (a, b) in enumerate(zip(clat, clon))]
    rows.append((str(n_cities + 1), "Twin", rows[5][2], rows[5][3]))
    cities = extract.clean_cities(spark.createDataFrame(rows, "id string, city string, lat string, lng string"))
    mlat = np.degrees(np.arcsin(rng.uniform(-1, 1, 1500)))
    mlon = rng.uniform(-180, 180, 1500)
    mlat[:4] = [89.99, -89.99, 0.5, float(clat[5])]
    mlon[:4] = [0.0, 100.0, -179.999, float(clon[5])]
    msgs = spark.createDataFrame([(str(i), float(a), float(b)) for i, (a, b) in enumerate(zip(mlat, mlon))],
                                 "message_id string, lat_msg double, lon_msg double")
    got = {r.message_id: (r.city_id, r.distance_km) for r in spatial.nearest_city_all_rows(msgs, cities).collect()}

    lat_all = np.radians(np.append(clat, clat[5]))
    lon_all = np.radians(np.append(clon, clon[5]))
    for i, (a, b) in enumerate(zip(np.radians(mlat), np.radians(mlon))):
        h = np.sin((lat_all - a) / 2) ** 2 + np.cos(a) * np.cos(lat_all) * np.sin((lon_all - b) / 2) ** 2
        d = 2 * 6371.0 * np.arctan2(np.sqrt(np.minimum(h, 1)), np.sqrt(1 - np.minimum(h, 1)))
        best = int(np.argmin(d))
        cid, dist = got[str(i)]
        assert math.isclose(dist, d[best], rel_tol=1e-9, abs_tol=1e-9)
        if best == n_cities:
            best = 5
        assert cid == best + 1 or math.isclose(d[cid - 1], d[best], rel_tol=1e-12)
