"""Placing messages in cities and finding nearby users.

Nearest city
    The city list is a small dimension. When it has at most
    ``max_inline_cities`` rows (a bound checked by fetching at most that many
    plus one), it is inlined into the plan as constants: every message takes
    the least squared chord to the cities, the first city in tie order that
    reaches it, and the exact haversine distance to that city. No join, no
    shuffle of messages, and the work is generated code. For a longer list the
    cities that can be nearest are listed for each cell of a grid, and a message
    joins the list of its cell. Both give the same city, in batches and streams.

Nearby users
    ``nearby_pairs`` and ``encounters`` are distance joins: one side of the join
    stands in a cube of a grid, the other visits the few cubes that it reaches,
    and an equi-join on the cube finds every candidate exactly once. The sender's
    time is a fourth dimension of the grid for encounters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.geo import EARTH_RADIUS_KM, chord_for_km, haversine_km, unit_xyz
from geopulse.operators.joins import join_within_keys
from geopulse.sources.workspace import ensure_checkpoint_dir

# Most city rows inlined into a plan; longer lists are joined by grid cell.
MAX_INLINE_CITIES = 2048


def _inline_cities(cities: DataFrame, limit: int) -> list | None:
    """The city rows if there are at most ``limit`` of them, else None."""
    rows = cities.select("id", "city", "lat", "lng", "timezone").limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def fits_inline(cities: DataFrame, limit: int = MAX_INLINE_CITIES) -> bool:
    """Whether messages are placed row by row, which keeps their order."""
    return _inline_cities(cities, limit) is not None


def _city_literal(rows) -> Column:
    structs = [
        F.struct(
            F.lit(i).alias("idx"),
            F.lit(r["id"]).cast("int").alias("city_id"),
            F.lit(r["city"]).cast("string").alias("city_name"),
            F.lit(r["timezone"]).cast("string").alias("timezone"),
            F.lit(float(r["lat"])).alias("city_lat"),
            F.lit(float(r["lng"])).alias("city_lng"),
        )
        for i, r in enumerate(rows)
    ]
    return F.array(*structs)


def nearest_city_all_rows(
    messages: DataFrame,
    cities: DataFrame,
    lat: str = "lat_msg",
    lon: str = "lon_msg",
    max_inline_cities: int = MAX_INLINE_CITIES,
) -> DataFrame:
    """Every message row with its nearest city: city_id, city_name, timezone, distance_km.

    Ties go to the smaller city id. No distance limit; no rows at all when the
    city list is empty. Row count equals that of ``messages``.
    """
    rows = _inline_cities(cities, max_inline_cities)
    if rows is None:
        return _nearest_by_cells(messages, cities, lat, lon)
    if not rows:
        return messages.where(F.lit(False)).select(
            "*",
            F.lit(None).cast("int").alias("city_id"),
            F.lit(None).cast("string").alias("city_name"),
            F.lit(None).cast("string").alias("timezone"),
            F.lit(None).cast("double").alias("distance_km"),
        )
    found = with_nearest_index(messages, rows, lat, lon)
    found = found.select("*", F.element_at(_city_table(rows), F.col("_idx") + 1).alias("_city"))
    return found.select(
        *[F.col(f"`{c}`") for c in messages.columns],
        F.col("_city.city_id").alias("city_id"),
        F.col("_city.city_name").alias("city_name"),
        F.col("_city.timezone").alias("timezone"),
        haversine_km(F.col(lat), F.col(lon), F.col("_city.city_lat"), F.col("_city.city_lng")).alias("distance_km"),
    )


def _sql_text(v) -> str:
    if v is None:
        return "CAST(NULL AS STRING)"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(v: float) -> str:
    return f"CAST({float(v)!r} AS DOUBLE)"


def _sql_int(v) -> str:
    return "CAST(NULL AS INT)" if v is None else f"CAST({int(v)} AS INT)"


def _city_table(rows) -> Column:
    """The inlined cities as a constant array of structs, indexed by list position."""
    return F.expr(
        "array("
        + ", ".join(
            f"named_struct('city_id', {_sql_int(r['id'])}, 'city_lat', {_sql_double(r['lat'])}, "
            f"'city_lng', {_sql_double(r['lng'])}, 'city_name', {_sql_text(r['city'])}, "
            f"'timezone', {_sql_text(r['timezone'])})"
            for r in rows
        )
        + ")"
    )


def _unit(lat: float, lng: float) -> tuple[float, float, float]:
    la, lo = math.radians(lat), math.radians(lng)
    return math.cos(la) * math.cos(lo), math.cos(la) * math.sin(lo), math.sin(la)


def _tie_order(rows) -> list[int]:
    """List positions in tie-break order: smaller city id first, NULL ids last."""
    return sorted(range(len(rows)), key=lambda i: (rows[i]["id"] is None, rows[i]["id"] or 0, i))


def _chord2(row) -> str:
    cx, cy, cz = _unit(float(row["lat"]), float(row["lng"]))
    return (
        f"((`_x` - {_sql_double(cx)}) * (`_x` - {_sql_double(cx)}) + (`_y` - {_sql_double(cy)}) * "
        f"(`_y` - {_sql_double(cy)}) + (`_z` - {_sql_double(cz)}) * (`_z` - {_sql_double(cz)}))"
    )


def with_nearest_index(messages: DataFrame, rows, lat: str, lon: str) -> DataFrame:
    """Adds ``_idx``: list position of the nearest inlined city (ties to the smaller id).

    Three narrow projections, each kept separate by Catalyst because its
    values are reused: the message as a unit vector; the least squared chord
    to any city (six flops per city, no trigonometry, and ordered exactly as
    the great-circle distance); the first city in tie order reaching it.
    """
    x, y, z = unit_xyz(F.col(lat), F.col(lon))
    unit = messages.select("*", x.alias("_x"), y.alias("_y"), z.alias("_z"))
    chords = [_chord2(r) for r in rows]
    best = chords[0] if len(chords) == 1 else "least(" + ", ".join(chords) + ")"
    ranked = unit.select("*", F.expr(best).alias("_c2"))
    pick = "CASE " + " ".join(f"WHEN {chords[i]} = `_c2` THEN {i}" for i in _tie_order(rows)) + " END"
    return ranked.select(*[F.col(f"`{c}`") for c in messages.columns], F.expr(pick).alias("_idx"))


def _cell(value: Column, reach: float) -> Column:
    """The cell of a value on a line; cells are four times as long as ``reach``."""
    return F.floor(value / F.lit(4 * reach)).cast("long")


def _cells_in_reach(value: Column, reach: float) -> Column:
    """The one or two cells that hold every value within ``reach``."""
    wide = reach * (1 + 1e-9)
    return F.sequence(_cell(value - F.lit(wide), reach), _cell(value + F.lit(wide), reach))


def candidates_by_cell(cities: DataFrame) -> tuple[DataFrame, float]:
    """For every cell of a grid over the globe, the cities that are nearest to some point in it.

    Returns the table (``_row``, ``_col``, ``_cities``) and the side of a cell in
    degrees. No point of a cell is farther than its radius from the centre, so
    its nearest city lies within the distance from the centre to the city nearest
    there plus twice that radius. Cells are cut into 16 and their lists thinned
    again until there are twice as many cells as cities.
    """
    points = cities.groupBy("lat", "lng").agg(
        F.min(F.struct(F.col("id").isNull().alias("id_missing"), F.col("id").cast("int").alias("city_id"), "city", "timezone")).alias("c")
    )
    cuts = max(0, math.ceil(math.log(max(points.count(), 1) / 4, 16)))
    side = 90.0
    found = points.withColumn("_row", F.explode(F.array(*map(F.lit, range(2))))).withColumn(
        "_col", F.explode(F.array(*map(F.lit, range(4))))
    )
    for cut in range(cuts + 1):
        if cut:
            side /= 4
            quarters = F.array(*map(F.lit, range(4)))
            found = found.withColumn("a", F.explode(quarters)).withColumn("b", F.explode(quarters))
            found = found.select("lat", "lng", "c", (F.col("_row") * 4 + F.col("a")).alias("_row"), (F.col("_col") * 4 + F.col("b")).alias("_col"))
        middle = (F.col("_row") + 0.5) * side - 90, (F.col("_col") + 0.5) * side - 180
        reach = 2 * EARTH_RADIUS_KM * math.radians(side / math.sqrt(2)) + 1e-6
        found = (
            found.withColumn("far", haversine_km(*middle, "lat", "lng"))
            .withColumn("least", F.min("far").over(Window.partitionBy("_row", "_col")))
            .where(F.col("far") <= F.col("least") + reach)
            .drop("far", "least")
        )
    lists = found.groupBy("_row", "_col").agg(F.collect_list(F.struct("lat", "lng", "c.*")).alias("_cities"))
    return lists, side


def _nearest_by_cells(messages: DataFrame, cities: DataFrame, lat: str, lon: str) -> DataFrame:
    """Nearest city for a list too large to inline: each message meets the candidates of its own cell.

    One equi-join without state, so it serves batches and streams alike. The
    candidates are computed once, from the city list alone.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    lookup, side = candidates_by_cell(cities)
    x, y, z = unit_xyz(F.col(lat), F.col(lon))
    row = F.least(F.floor((F.degrees(F.asin(z)) + 90) / side), F.lit(round(180 / side) - 1)).cast("int")
    col = F.least(F.floor((F.degrees(F.atan2(y, x)) + 180) / side), F.lit(round(360 / side) - 1)).cast("int")
    nearest = F.array_min(
        F.transform(
            "_cities",
            lambda c: F.struct(
                haversine_km(F.col(lat), F.col(lon), c.lat, c.lng).alias("distance_km"),
                c.id_missing.alias("id_missing"), c.city_id.alias("city_id"), c.city.alias("city_name"), c.timezone.alias("timezone"),
            ),
        )
    )
    return (
        messages.withColumn("_row", row)
        .withColumn("_col", col)
        .join(lookup.checkpoint(), ["_row", "_col"], "left")
        .withColumn("_city", nearest)
        .select(*[F.col(f"`{c}`") for c in messages.columns], *[f"_city.{c}" for c in ("city_id", "city_name", "timezone", "distance_km")])
    )


def _distances_by_parts(messages: DataFrame, cities: DataFrame, most: int) -> DataFrame:
    parts = -(-cities.count() // most)
    listed = (
        cities.withColumn("part", F.pmod(F.xxhash64("id", "city", "lat", "lng"), F.lit(parts)).cast("int"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("id", "city", "lat", "lng")).alias("cities"))
    )
    own = ["message_id", "user_id", "event_time", "lat_msg", "lon_msg"]
    return (
        messages.select(*own, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        .join(listed, "part")
        .select(*own, F.explode("cities").alias("c"))
        .select(
            *own,
            F.col("c.id").cast("int").alias("city_id"),
            F.col("c.city").alias("city_name"),
            haversine_km("lat_msg", "lon_msg", "c.lat", "c.lng").alias("distance_km"),
        )
    )


def message_city_distances(
    messages: DataFrame, cities: DataFrame, max_inline_cities: int = MAX_INLINE_CITIES
) -> DataFrame:
    """Every message row against every city: the full distance table.

    The output is messages x cities by definition. A small city list is inlined
    (bounded as above) and exploded per message, which keeps the work in one
    narrow stage. A larger list is cut into parts of that size, and every message
    meets each part.
    """
    rows = _inline_cities(cities, max_inline_cities)
    if rows is None:
        return _distances_by_parts(messages, cities, max_inline_cities)
    if not rows:
        return messages.where(F.lit(False)).select(
            "message_id", "user_id", "event_time", "lat_msg", "lon_msg",
            F.lit(None).cast("int").alias("city_id"),
            F.lit(None).cast("string").alias("city_name"),
            F.lit(None).cast("double").alias("distance_km"),
        )
    return (
        messages.select(
            "message_id", "user_id", "event_time", "lat_msg", "lon_msg",
            F.explode(_city_literal(rows)).alias("c"),
        )
        .select(
            "message_id", "user_id", "event_time", "lat_msg", "lon_msg",
            F.col("c.city_id").alias("city_id"),
            F.col("c.city_name").alias("city_name"),
            haversine_km("lat_msg", "lon_msg", "c.city_lat", "c.city_lng").alias("distance_km"),
        )
    )


def keep_nearest_per_id(placed: DataFrame, key: str = "message_id", order: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (all NULL keys together): the row nearest its city.

    Done as a grouped ``min`` over a struct led by the distance, so each task
    pre-aggregates before the shuffle: a hot key (such as the NULL id) costs
    one row per task, not one task for all its rows. Ties fall to the smaller
    city id, then to the remaining columns, so the choice is deterministic.
    """
    order = order or []
    cols = [c for c in placed.columns if c != key]
    lead = ["distance_km"]
    rest = [c for c in cols if c not in lead and c not in order and c != "city_id"]
    rank = F.struct(
        F.col("distance_km").alias("_d"),
        F.col("city_id").isNull().alias("_id_missing"),
        F.col("city_id").alias("_cid"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(f"_p_{c}") for c in rest],
    )
    best = placed.groupBy(key).agg(F.min(rank).alias("_best"))
    return best.select(
        key,
        *[
            F.col("_best._d").alias(c)
            if c == "distance_km"
            else F.col("_best._cid").alias(c)
            if c == "city_id"
            else F.col(f"_best._o{order.index(c)}").alias(c)
            if c in order
            else F.col(f"_best._p_{c}").alias(c)
            for c in cols
        ],
    )


def pairs_in_reach(left: DataFrame, right: DataFrame, reach: dict[str, float], equal: Sequence[str] = ()) -> DataFrame:
    """Rows of ``left`` and ``right`` whose coordinates may all lie within reach of each other.

    ``reach`` names the coordinates, columns ``l_<name>`` and ``r_<name>``, and how far apart they
    may be; the caller tests the pairs exactly. ``equal`` names columns of both that have the same
    value in a pair. Each left row has one cell of a grid, and each
    right row visits the few cells that it reaches, so a pair comes up once. Crowded cells are
    shared out to several tasks.
    """
    cells = [f"_cell_{name}" for name in reach]
    for cell, (name, far) in zip(cells, reach.items()):
        left = left.withColumn(cell, _cell(F.col(f"l_{name}"), far))
        right = right.withColumn(cell, F.explode(_cells_in_reach(F.col(f"r_{name}"), far)))
    return join_within_keys(left, right, [*cells, *equal]).drop(*cells)


def nearby_pairs(
    positions: DataFrame,
    radius_km: float = 1.0,
    user: str = "user_id",
    lat: str = "lat_msg",
    lon: str = "lon_msg",
    zone: str = "city_id",
    touching: DataFrame | None = None,
    common: str | None = None,
) -> DataFrame:
    """All user pairs (text order ``user_left < user_right``) within ``radius_km``.

    A grid join on the unit sphere, then the exact haversine test: correct across the
    antimeridian and at the poles, and each pair is produced once. Adds ``distance_km``
    and ``zone_id`` (the left user's ``zone``). ``touching`` (one row for each user, column
    ``user``) keeps the pairs with at least one of these users, and looks at no others.
    ``common`` names a column in which both must agree, and which is added: with a row for each user
    and channel, a pair comes once for each channel that the two share, and no other users are compared.
    """
    located = positions.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    marked = located.withColumn("_own", F.lit(True))
    if touching is not None:
        named = touching.select(user).distinct().withColumn("_named", F.lit(True))
        marked = located.join(named, user, "left").withColumn("_own", F.col("_named").isNotNull())
    x, y, z = unit_xyz(F.col(lat), F.col(lon))
    equal = [common] if common else []
    points = marked.select(
        F.col(user).alias("user"), F.col(lat).alias("lat"), F.col(lon).alias("lon"), F.col(zone).alias("zone"),
        F.col("_own").alias("own"), x.alias("x"), y.alias("y"), z.alias("z"), *equal,
    )
    left, right = (points.select(*[F.col(c).alias(f"{side}_{c}") for c in points.columns if c not in equal], *equal) for side in "lr")
    near = pairs_in_reach(left.where("l_own"), right, dict.fromkeys("xyz", chord_for_km(radius_km)), equal)
    # of two users looked for, the smaller one finds the pair
    near = near.where((F.col("l_user") < F.col("r_user")) | ((F.col("l_user") > F.col("r_user")) & ~F.col("r_own")))
    candidates = near.select(
        F.least("l_user", "r_user").alias("user_left"),
        F.greatest("l_user", "r_user").alias("user_right"),
        haversine_km("l_lat", "l_lon", "r_lat", "r_lon").alias("distance_km"),
        F.when(F.col("l_user") < F.col("r_user"), F.col("l_zone")).otherwise(F.col("r_zone")).alias("zone_id"),
        *equal,
    )
    return within_radius(candidates, radius_km)


def encounters(messages: DataFrame, radius_km: float = 1.0, span_seconds: int = 3600) -> DataFrame:
    """Pairs of users who wrote from the same place at the same time.

    An encounter is two messages of different users at most ``radius_km`` and
    ``span_seconds`` apart. One row for each pair, ``user_left < user_right`` in text order,
    with the number of ``encounters`` and the first and last time of a message in them.
    """
    x, y, z = unit_xyz(F.col("lat_msg"), F.col("lon_msg"))
    points = messages.where("lat_msg IS NOT NULL AND lon_msg IS NOT NULL AND event_time IS NOT NULL").select(
        F.col("user_id").alias("user"), F.col("event_time").alias("time"), F.col("lat_msg").alias("lat"),
        F.col("lon_msg").alias("lon"), x.alias("x"), y.alias("y"), z.alias("z"),
        F.unix_micros(F.col("event_time").cast("timestamp")).alias("t"), F.col("message_id").alias("id"),
    )
    left, right = (points.select(*[F.col(c).alias(f"{side}_{c}") for c in points.columns]) for side in "lr")
    span = span_seconds * 1_000_000
    near = pairs_in_reach(left, right, {**dict.fromkeys("xyz", chord_for_km(radius_km)), "t": span}).where(
        (F.col("l_user") < F.col("r_user"))
        & (F.abs(F.col("l_t") - F.col("r_t")) <= span)
        & (haversine_km("l_lat", "l_lon", "r_lat", "r_lon") <= F.lit(float(radius_km)))
    )
    return near.groupBy(F.col("l_user").alias("user_left"), F.col("r_user").alias("user_right")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.min(F.least("l_time", "r_time")).alias("first_time"),
        F.max(F.greatest("l_time", "r_time")).alias("last_time"),
    )


def within_radius(pairs: DataFrame, km: float = 1.0, distance: str = "distance_km") -> DataFrame:
    """Pairs whose distance is at most ``km``, inclusive."""
    return pairs.where(F.col(distance) <= F.lit(float(km)))

