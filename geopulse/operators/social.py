"""Subscription and contact graphs, and friend recommendations.

User ids compare as text everywhere ('10' < '9'); a pair is always stored as
(user_left, user_right) with user_left < user_right, so pairs from different
sources line up in joins.

Channel pairs are quadratic in channel size and a handful of channels hold a
large share of all subscriptions. ``shared_channel_pairs`` therefore splits
each channel's subscribers into hash buckets sized from the channel's own
subscriber count and joins bucket pairs (i <= j): every task builds at most
about ``pairs_per_task`` pairs however big the channel.

Neither all channel pairs nor all nearby pairs are built for recommendations, since both
grow with the square of the users: subscribers meet in a grid cell and a
channel at once, and only what is found there goes on to the contact anti-join.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.columns import id_text, local_time, ordered_pair
from geopulse.functions.geo import haversine_km
from geopulse.operators.extract import MESSAGE, SUBSCRIPTION, of_type
from geopulse.operators.joins import join_on_hot_keys
from geopulse.operators.spatial import nearby_pairs

# Upper bound on pairs one join task builds for a single channel.
PAIRS_PER_TASK = 2_000_000


def subscription_edges(events: DataFrame) -> DataFrame:
    """Distinct (user_id, channel_id) edges; user as written, channel as decimal text."""
    return (
        of_type(events, SUBSCRIPTION)
        .select(
            F.col("event.subscription_user").alias("user_id"),
            id_text("event.subscription_channel").alias("channel_id"),
        )
        .where(F.col("user_id").isNotNull() & F.col("channel_id").isNotNull())
        .distinct()
    )


def channel_sizes(events: DataFrame) -> DataFrame:
    """Per channel: subscription events, distinct subscribers and the pairs it yields."""
    rows = of_type(events, SUBSCRIPTION).select(
        F.col("event.subscription_user").alias("user_id"),
        id_text("event.subscription_channel").alias("channel_id"),
    ).where(F.col("user_id").isNotNull() & F.col("channel_id").isNotNull())
    per_user = rows.groupBy("channel_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("channel_id").agg(
        F.sum("n").cast("bigint").alias("subscription_events"),
        F.count(F.lit(1)).alias("subscribers"),
    ).withColumn("channel_pairs", (F.col("subscribers") * (F.col("subscribers") - 1) / 2).cast("bigint"))


def _pairs_to_come(edges: DataFrame) -> int:
    """How many rows :func:`shared_channel_pairs` has."""
    sizes = edges.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"))
    return int(sizes.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0)


def shared_channel_pairs(edges: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """Every pair of co-subscribers, once per shared channel.

    A channel of n subscribers gets b = ceil(n / sqrt(2 * pairs_per_task))
    buckets; a user in bucket k joins as the left of keys (k, j >= k) and as the
    right of keys (i <= k, k). The key (channel, i, j) then holds about
    (n / b)^2 candidate pairs, and each unordered pair meets exactly once.

    The edges are tiny beside the pairs that they make, so the number of tasks follows
    the number of pairs, which is counted first.
    """
    width = max(1, int(math.sqrt(2 * pairs_per_task)))
    tasks = 1 + 2 * _pairs_to_come(edges) // pairs_per_task
    sizes = edges.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n")).select(
        "channel_id", F.ceil(F.col("n") / F.lit(width)).cast("int").alias("b")
    )
    sized = join_on_hot_keys(edges, sizes, ["channel_id"]).select(
        "channel_id", "user_id", "b", F.pmod(F.xxhash64("user_id"), F.col("b")).cast("int").alias("k")
    )
    left = sized.select(
        "channel_id",
        F.col("user_id").alias("ul"),
        F.col("k").alias("i"),
        F.explode(F.sequence(F.col("k"), F.col("b") - 1)).alias("j"),
    )
    right = sized.select(
        "channel_id",
        F.col("user_id").alias("ur"),
        F.explode(F.sequence(F.lit(0), F.col("k"))).alias("i"),
        F.col("k").alias("j"),
    )
    keys = ["channel_id", "i", "j"]
    lo, hi = ordered_pair("ul", "ur")
    return (
        left.repartition(tasks, *keys)
        .join(right.repartition(tasks, *keys).hint("shuffle_hash"), keys, "inner")
        .where((F.col("i") < F.col("j")) | (F.col("ul") < F.col("ur")))
        .select(lo.alias("user_left"), hi.alias("user_right"), "channel_id")
    )


def distinct_channel_pairs(
    links: DataFrame,
    contacts: DataFrame | None = None,
    latest: DataFrame | None = None,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """One row per pair sharing a channel, with the number of shared channels.

    ``links`` are subscription edges, or rows of :func:`shared_channel_pairs`. From edges the pairs
    are counted where they arise and never shuffled: users are dealt out to blocks, and
    every two blocks meet in a task of their own with all channels of their users. What else is
    known of a pair goes to the same task: ``contacts`` leaves out the pairs that it holds, as
    :func:`without_contacts` does, and ``latest`` adds both users' positions, as :func:`locate_pairs` does.
    """
    if "user_left" in links.columns:
        pairs = links.groupBy("user_left", "user_right").agg(F.count(F.lit(1)).alias("shared_channels"))
        pairs = pairs if contacts is None else without_contacts(pairs, contacts)
        return pairs if latest is None else locate_pairs(pairs, latest)
    blocks = 1 + math.isqrt(2 * _pairs_to_come(links) // pairs_per_task)
    block = lambda user: F.pmod(F.xxhash64(user), F.lit(blocks)).cast("int")
    users = links.groupBy("user_id").agg(F.collect_list("channel_id").alias("channels"))
    if latest is not None:
        place = F.struct(F.col("lat_msg").alias("lat"), F.col("lon_msg").alias("lon"), F.col("city_id").cast("int").alias("zone"))
        users = users.join(latest.select("user_id", place.alias("place")), "user_id")
    rows = users.select("*", F.lit(None).cast("string").alias("met"), block("user_id").alias("own")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    if contacts is not None:
        rows = rows.unionByName(
            contacts.select(F.col("user_left").alias("user_id"), F.col("user_right").alias("met"), block("user_left").alias("own"), block("user_right").alias("other")),
            allowMissingColumns=True,
        )
    cell = F.least("own", "other") * blocks + F.greatest("own", "other")
    cells = rows.withColumn("cell", cell).repartition(blocks * (blocks + 1) // 2, "cell")
    sides = "" if latest is None else f", left {_PLACE}, right {_PLACE}"
    pairs = cells.groupBy("cell").applyInArrow(_count_pairs, f"user_left string, user_right string, shared_channels bigint{sides}")
    if latest is None:
        return pairs
    return _with_distance(pairs.select("user_left", "user_right", *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("left", "right") for c in ("lat", "lon", "zone")]))


_PLACE = "struct<lat: double, lon: double, zone: int>"


def _count_pairs(rows: pa.Table) -> pa.Table:
    """The pairs between the users of two blocks, or within one, that share a channel and haven't met."""
    met = rows.filter(pc.is_valid(rows["met"]))
    users = rows.filter(pc.is_valid(rows["channels"])).sort_by("user_id").combine_chunks()
    names, size = users["user_id"], len(users)
    own, other = (users[c].to_numpy() for c in ("own", "other"))
    lists = users["channels"].combine_chunks()
    user = pc.list_parent_indices(lists).to_numpy()
    channel = lists.flatten().dictionary_encode().indices.to_numpy()
    # users of the lower block meet those of the higher one; a block that meets itself is both
    low, high = (own <= other)[user], (own >= other)[user]
    order = np.argsort(channel[high], kind="stable")
    partners, by_channel = user[high][order], channel[high][order]
    first = np.searchsorted(by_channel, channel[low])
    many = np.searchsorted(by_channel, channel[low], side="right") - first
    a = np.repeat(user[low], many).astype(np.int64)
    b = partners[np.arange(len(a)) + np.repeat(first - np.cumsum(many) + many, many)].astype(np.int64)
    once = (a < b) | np.repeat((own != other)[user[low]], many)
    pairs, shared = np.unique((np.minimum(a, b) * size + np.maximum(a, b))[once], return_counts=True)
    if len(met) and size:
        ends = [pc.index_in(met[c], value_set=names).combine_chunks() for c in ("user_id", "met")]
        known = pc.and_(*map(pc.is_valid, ends))
        x, y = (e.filter(known).to_numpy().astype(np.int64) for e in ends)
        fresh = ~np.isin(pairs, np.minimum(x, y) * size + np.maximum(x, y))
        pairs, shared = pairs[fresh], shared[fresh]
    left, right = pairs // max(size, 1), pairs % max(size, 1)
    found = {"user_left": names.take(left), "user_right": names.take(right), "shared_channels": shared.astype(np.int64)}
    if "place" in rows.column_names:
        found |= {"left": users["place"].take(left), "right": users["place"].take(right)}
    return pa.table(found)


def contact_pairs(events: DataFrame) -> DataFrame:
    """Pairs that exchanged a message in either direction, from all raw messages.

    Place and time do not matter; a self-message gives a pair of one user.
    """
    rows = of_type(events, MESSAGE).select(
        id_text("event.message_from").alias("a"), id_text("event.message_to").alias("b")
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    lo, hi = ordered_pair("a", "b")
    return rows.groupBy(lo.alias("user_left"), hi.alias("user_right")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def without_contacts(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Pairs with no message between the two users (anti join on the ordered pair)."""
    return pairs.join(contacts.select("user_left", "user_right"), ["user_left", "user_right"], "left_anti")


def locate_pairs(pairs: DataFrame, latest: DataFrame) -> DataFrame:
    """Adds both users' latest positions and zones and their distance; unlocated pairs drop."""
    left = latest.select(
        F.col("user_id").alias("user_left"),
        F.col("lat_msg").alias("left_lat"),
        F.col("lon_msg").alias("left_lon"),
        F.col("city_id").alias("left_zone"),
    )
    right = latest.select(
        F.col("user_id").alias("user_right"),
        F.col("lat_msg").alias("right_lat"),
        F.col("lon_msg").alias("right_lon"),
        F.col("city_id").alias("right_zone"),
    )
    return _with_distance(pairs.join(left, "user_left", "inner").join(right, "user_right", "inner"))


def _with_distance(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "user_left",
        "user_right",
        "left_lat",
        "left_lon",
        "left_zone",
        "right_lat",
        "right_lon",
        "right_zone",
        haversine_km("left_lat", "left_lon", "right_lat", "right_lon").alias("distance_km"),
    )


def share_a_channel(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """The pairs whose two users share at least one channel (other columns unchanged).

    A pair is looked up by the channels of the user who has fewer, so that a user in nearly
    all channels costs no more than those near them have. Pairs with a ``channel_id`` were found by a
    channel that they share; each is kept once, without it.
    """
    if "channel_id" in pairs.columns:
        return pairs.drop("channel_id").dropDuplicates(["user_left", "user_right"])
    sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    for side in ("left", "right"):
        pairs = pairs.join(sizes.select(F.col("user_id").alias(f"user_{side}"), F.col("n").alias(f"_{side}_n")), f"user_{side}")
    fewer = F.col("_left_n") <= F.col("_right_n")
    asked = pairs.drop("_left_n", "_right_n").columns
    turned = pairs.select(
        *asked,
        F.when(fewer, F.col("user_left")).otherwise(F.col("user_right")).alias("_few"),
        F.when(fewer, F.col("user_right")).otherwise(F.col("user_left")).alias("_many"),
    )
    few = edges.select(F.col("user_id").alias("_few"), "channel_id")
    many = edges.select(F.col("user_id").alias("_many"), "channel_id")
    return (
        turned.join(few, "_few", "inner")
        .join(many, ["_many", "channel_id"], "left_semi")
        .select(*asked)
        .dropDuplicates(["user_left", "user_right"])
    )


def run_instant(at: dt.datetime | None) -> Column:
    """The run's start instant: ``at`` if given (naive means UTC), else the query start."""
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    micros = int(at.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def friend_recommendations(
    latest: DataFrame,
    edges: DataFrame,
    contacts: DataFrame,
    radius_km: float = 1.0,
    at: dt.datetime | None = None,
    tz: str = "Australia/Sydney",
    touching: DataFrame | None = None,
) -> DataFrame:
    """Pairs within ``radius_km`` at their latest positions, sharing a channel, never in contact.

    ``zone_id`` is the left user's latest city id; ``processed_dttm`` is the
    run instant; ``local_time`` is that instant on the wall clock of ``tz``. ``touching``
    keeps the pairs with at least one of the users it lists in ``user_id``.
    """
    subscribers = latest.select("user_id", "lat_msg", "lon_msg", "city_id").join(edges.select("user_id", "channel_id"), "user_id")
    near = nearby_pairs(subscribers, radius_km, touching=touching, common="channel_id")
    shared = share_a_channel(near, edges)
    fresh = without_contacts(shared, contacts)
    instant = run_instant(at)
    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), instant.cast("timestamp_ntz"))
    return fresh.select(
        "user_left",
        "user_right",
        instant.alias("processed_dttm"),
        "zone_id",
        local_time(utc_wall, F.lit(tz)).alias("local_time"),
    )


def recommendations_per_user(recs: DataFrame) -> DataFrame:
    """Recommendations each user appears in, counting both sides."""
    sides = recs.select(F.explode(F.array("user_left", "user_right")).alias("user_id"))
    return sides.groupBy("user_id").agg(F.count(F.lit(1)).alias("recommendations"))


def contact_distances(contacts: DataFrame, latest: DataFrame) -> DataFrame:
    """Distance between the latest positions of users who messaged each other."""
    located = locate_pairs(contacts.where(F.col("user_left") != F.col("user_right")), latest)
    return located.select(
        "user_left",
        "user_right",
        "distance_km",
        F.coalesce(F.col("left_zone") == F.col("right_zone"), F.lit(False)).alias("same_city"),
    )


# Similarities between channels that a task holds at once, and subscriptions that it scores.
SIMILARITIES_PER_TASK = 20_000_000
EDGES_PER_TASK = 100_000


def _similarities(lists: list[np.ndarray], subscribers: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """How alike every channel is to each of ``targets``: common subscribers over the root of the product of their subscribers.

    ``lists`` has the channels of every user who subscribes to one of the targets.
    """
    column = np.full(len(subscribers), -1)
    column[targets] = np.arange(len(targets))
    alike = np.zeros((len(subscribers), len(targets)))
    for channels in lists:
        at = column[channels]
        alike[np.ix_(channels, at[at >= 0])] += 1
    alike /= np.sqrt(subscribers)[:, None]
    alike /= np.sqrt(subscribers[targets])
    return alike


def _leading(scores: np.ndarray, most: int, tie: float, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the scores that may be among the ``most`` best of their row, whatever other columns there are.

    Scores in a chain of steps below ``tie`` are equal and go by column; a chain spans less than ``slack``.
    """
    least = np.partition(scores, -most, axis=1)[:, -most] - slack if scores.shape[1] > most else np.zeros(len(scores))
    row, column = np.nonzero((scores > 0) & (scores >= least[:, None]))
    score = scores[row, column]
    order = np.lexsort((-score, row))
    row, column, score = row[order], column[order], score[order]
    starts = np.ones(len(row), bool)
    starts[1:] = (row[1:] != row[:-1]) | (score[:-1] - score[1:] >= tie)
    place = np.cumsum(starts) - 1
    order = np.lexsort((column, place))
    kept = order[np.arange(len(row)) - np.flatnonzero(starts)[place] < most]
    return row[kept], column[kept]


def channel_recommendations(
    edges: DataFrame, most: int = 10, tie: float = 1e-9, similarities_per_task: int = SIMILARITIES_PER_TASK, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """For each user the ``most`` channels that are most similar to those they already subscribe to.

    A channel scores the sum of its similarities to all of the user's channels. Scores less than
    ``tie`` apart are equal and go by channel id. Nearly every user has a score for nearly every channel, so
    scores are not shuffled: users and channels are dealt out to blocks, and a task scores one block of
    channels for one block of users. It learns the similarities from the users who subscribe to these
    channels and returns only what may be among a user's best.
    """
    sizes = edges.groupBy("channel_id").agg(F.count(F.lit(1)).alias("n"))
    channels, count = sizes.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    parts, crowds = 1 + channels**2 // similarities_per_task, 1 + count // edges_per_task
    deal = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sized = join_on_hot_keys(edges, sizes, ["channel_id"])
    users = sized.groupBy("user_id").agg(F.collect_list(F.struct("channel_id", "n", deal("channel_id", parts).alias("part"))).alias("channels"))
    asking = users.select("user_id", "channels", deal("user_id", crowds).alias("crowd"), every(parts).alias("part"))
    telling = users.select("channels", F.explode(F.array_distinct("channels.part")).alias("part")).select("channels", "part", every(crowds).alias("crowd"))

    def score(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        lists = rows["channels"].combine_chunks()
        flat = lists.flatten()
        coded = flat.field("channel_id").dictionary_encode()
        in_order = pc.sort_indices(coded.dictionary)
        names, code = coded.dictionary.take(in_order), np.argsort(in_order.to_numpy())[coded.indices.to_numpy()]
        subscribers, part = np.zeros(len(names)), np.zeros(len(names), int)
        subscribers[code], part[code] = flat.field("n").to_numpy(), flat.field("part").to_numpy()
        targets = np.flatnonzero(part == rows["part"][0].as_py())
        per_row = np.split(code, np.cumsum(lists.value_lengths().to_numpy())[:-1])
        asks = rows["user_id"].is_valid().to_numpy()
        alike = _similarities([c for c, a in zip(per_row, asks) if not a], subscribers, targets)
        users, best, scores = [], [], []
        asked = np.flatnonzero(asks)
        for some in np.array_split(asked, 1 + len(asked) * len(targets) // 2_000_000):
            if not len(some) or not len(targets):
                continue
            found = np.stack([alike[per_row[u]].sum(axis=0) for u in some])
            for i, u in enumerate(some):
                found[i, np.searchsorted(targets, per_row[u][np.isin(per_row[u], targets)])] = 0
            row, column = _leading(found, most, tie, tie * channels)
            users.append(some[row]), best.append(targets[column]), scores.append(found[row, column])
        users, best = (np.concatenate([np.empty(0, int), *x]) for x in (users, best))
        return pa.table({"user_id": rows["user_id"].take(users), "channel_id": names.take(best), "score": np.concatenate([np.empty(0), *scores])})

    tasks = asking.unionByName(telling, allowMissingColumns=True).repartition(parts * crowds, "part", "crowd")
    new = tasks.groupBy("part", "crowd").applyInArrow(score, "user_id string, channel_id string, score double")
    by_score = Window.partitionBy("user_id").orderBy(F.desc("score"), "channel_id")
    step = F.coalesce(F.lag("score").over(by_score) - F.col("score") >= tie, F.lit(False)).cast("int")
    tied = new.withColumn("_step", step).withColumn("_place", F.sum("_step").over(by_score))
    by_place = Window.partitionBy("user_id").orderBy("_place", "channel_id")
    return tied.withColumn("rank", F.row_number().over(by_place)).where(F.col("rank") <= most).select(
        "user_id", "rank", "channel_id", "score"
    )


def first_contacts(messages: DataFrame) -> DataFrame:
    """When each pair first wrote, in either direction; ``messages`` has ``sender``, ``receiver`` and ``event_time``."""
    lo, hi = ordered_pair("sender", "receiver")
    return messages.groupBy(lo.alias("user_left"), hi.alias("user_right")).agg(F.min("event_time").alias("first_contact"))
