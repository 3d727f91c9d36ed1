"""Sketches, quantiles, heavy hitters, stratified samples and hotspots."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.geo import unit_xyz
from geopulse.operators.zones import _calendar

# Rank accuracy of percentile sketches: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 100_000


def approx_zone_weekly_active_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct active users per (month, week, zone) from a HyperLogLog++ sketch."""
    return activity.groupBy(*_calendar(False), "zone_id").agg(
        F.approx_count_distinct("user_id", rsd).alias("active_users")
    )


def approx_distance_quantiles(nearest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per city id: messages and the p50, p90 and p99 distance to the assigned centre."""
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], accuracy)
    return nearest.groupBy("city_id").agg(F.count(F.lit(1)).alias("messages"), q.alias("q")).select(
        "city_id",
        "messages",
        F.col("q")[0].alias("p50_km"),
        F.col("q")[1].alias("p90_km"),
        F.col("q")[2].alias("p99_km"),
    )


def approx_user_message_count_quantiles(
    enriched: DataFrame, qs=(0.5, 0.9, 0.99, 0.999), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Quantiles of stored messages per user, one row per q."""
    per_user = enriched.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    sketch = per_user.agg(F.percentile_approx("n", list(qs), accuracy).alias("v"))
    return sketch.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("v"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.v").cast("double").alias("messages_per_user"))


def heavy_channels(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Channels holding at least ``min_share`` of all subscription events.

    Per-channel counts are a grouped count (combined in every task before the
    shuffle); the total is summed from those counts, and only that one number
    reaches the Spark driver. Counts are exact, which is within any approximation
    bound.
    """
    rows = events.where(F.col("event_type") == "subscription").select(
        F.col("event.subscription_user").alias("u"),
        F.col("event.subscription_channel").try_cast("string").alias("channel_id"),
    ).where(F.col("u").isNotNull() & F.col("channel_id").isNotNull())
    counts = rows.groupBy("channel_id").agg(F.count(F.lit(1)).alias("events"))
    total = counts.agg(F.sum("events")).first()[0] or 0
    return counts.where(F.col("events") >= F.lit(min_share * total)).select("channel_id", "events")


def sampled_by_zone(enriched: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A stratified sample: from a city of n rows exactly max(1, round(n * fraction)) rows.

    Each row gets a uniform pseudo-random key from a seeded hash; a stratum
    keeps its k smallest keys, so every row is equally likely. Exact without
    ranking whole strata: with p = k/n, rows with a key below p - 6 sd are in
    outright, rows above p + 6 sd are out, and only the O(sqrt(k)) rows of the
    band between are ranked to fill the remaining places. One grouped count
    per stratum checks that the band holds the k-th key; a stratum where it
    does not (about one in a billion) ranks all its rows instead.
    """
    keyed = enriched.withColumn(
        "_u",
        F.pmod(F.xxhash64(F.lit(seed), *enriched.columns), F.lit(1 << 53)) / F.lit(float(1 << 53)),
    )
    sizes = enriched.groupBy(F.col("city_id").alias("_cid")).agg(F.count(F.lit(1)).alias("_n"))
    k = F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction))).cast("long")
    spread = (F.lit(6.0) * F.sqrt(k) + F.lit(6.0)) / F.col("_n")
    bounds = sizes.select(
        "_cid",
        k.alias("_k"),
        F.greatest(F.lit(0.0), k / F.col("_n") - spread).alias("_lo"),
        F.least(F.lit(1.0), k / F.col("_n") + spread).alias("_hi"),
    )

    def tag(b: DataFrame) -> DataFrame:
        return keyed.join(b, keyed["city_id"].eqNullSafe(b["_cid"]), "inner")

    stats = tag(bounds).groupBy("_cid", "_k", "_lo", "_hi").agg(
        F.count_if(F.col("_u") < F.col("_lo")).alias("_below"),
        F.count_if((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi"))).alias("_band"),
    )
    fits = (F.col("_below") <= F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_band"))
    final = stats.select(
        "_cid",
        "_k",
        F.when(fits, F.col("_lo")).otherwise(F.lit(0.0)).alias("_lo"),
        F.when(fits, F.col("_hi")).otherwise(F.lit(2.0)).alias("_hi"),
        F.when(fits, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    )
    rows = tag(final)
    sure = rows.where(F.col("_u") < F.col("_lo"))
    band = rows.where((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    rank = Window.partitionBy("_cid").orderBy("_u", *enriched.columns)
    filled = band.withColumn("_r", F.row_number().over(rank)).where(F.col("_r") <= F.col("_k") - F.col("_below"))
    return sure.select(*enriched.columns).unionByName(filled.select(*enriched.columns))


def message_hotspots(enriched: DataFrame, k: int = 24, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster message positions with k-means on the unit sphere.

    Returns one row per hotspot: its centre (lat, lon), messages, distinct
    users, mean distance of its messages to the centre in km, and the city
    most of its messages were assigned to.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from geopulse.functions.geo import haversine_km

    x, y, z = unit_xyz("lat_msg", "lon_msg")
    pts = enriched.select("user_id", "lat_msg", "lon_msg", "city_id", x.alias("x"), y.alias("y"), z.alias("z"))
    vec = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    # k-means passes over its input once per iteration: keep the vectors
    # (memory, spilling to disk) instead of recomputing the placement each time.
    vec = vec.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="hotspot_id").fit(vec)
    finally:
        vec.unpersist()
    assigned = model.transform(VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts))
    centres = model.clusterCenters()
    rows = [
        (i, float(c[0]), float(c[1]), float(c[2])) for i, c in enumerate(centres)
    ]
    centre_df = enriched.sparkSession.createDataFrame(rows, "hotspot_id int, cx double, cy double, cz double").select(
        "hotspot_id",
        F.degrees(F.atan2("cz", F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2))).alias("centre_lat"),
        F.degrees(F.atan2("cy", "cx")).alias("centre_lon"),
    )
    joined = assigned.join(F.broadcast(centre_df), "hotspot_id")
    per_city = joined.groupBy("hotspot_id", "city_id").agg(F.count(F.lit(1)).alias("c"))
    top_city = per_city.groupBy("hotspot_id").agg(
        F.max(F.struct("c", F.col("city_id").alias("id"))).alias("t")
    ).select("hotspot_id", F.col("t.id").alias("main_city_id"))
    stats = joined.groupBy("hotspot_id", "centre_lat", "centre_lon").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("user_id").alias("users"),
        F.avg(haversine_km("lat_msg", "lon_msg", "centre_lat", "centre_lon")).alias("mean_distance_km"),
    )
    return stats.join(top_city, "hotspot_id", "left")
