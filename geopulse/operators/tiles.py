"""Activity per map tile, for heat maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Web maps end at this latitude, where the world is a square.
MOST_LATITUDE = 85.05112878


def activity_map_tiles(messages: DataFrame, zooms: int = 14) -> DataFrame:
    """Messages and distinct users per web-map tile at every zoom level up to ``zooms``.

    A tile's place at a lower zoom is its place at the highest one without the last binary
    digits. Messages are first added up per user and finest tile; every zoom level starts
    from these sums, so a user counts once in each tile.
    """
    n = 1 << zooms
    limited = F.greatest(F.least(F.col("lat_msg"), F.lit(MOST_LATITUDE)), F.lit(-MOST_LATITUDE))
    across = n * (F.col("lon_msg") + 180) / 360
    down = n * (1 - F.asinh(F.tan(F.radians(limited))) / F.lit(3.141592653589793)) / 2
    tile = [F.greatest(F.least(F.floor(v), F.lit(n - 1)), F.lit(0)).cast("int") for v in (across, down)]
    per_user = messages.groupBy("user_id", tile[0].alias("x"), tile[1].alias("y")).agg(F.count(F.lit(1)).alias("messages"))
    levels = per_user.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(zooms)))).select(
        "zoom", "user_id", "messages", *[F.expr(f"shiftright({v}, {zooms} - zoom)").alias(f"tile_{v}") for v in "xy"]
    )
    keys = ["zoom", "tile_x", "tile_y"]
    return levels.groupBy(*keys, "user_id").agg(F.sum("messages").alias("messages")).groupBy(*keys).agg(
        F.sum("messages").cast("bigint").alias("messages"), F.count("user_id").alias("users")
    )
