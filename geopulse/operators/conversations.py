"""What users write to each other and about: conversations of two users, and the words typical of a zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.functions.columns import id_text, ordered_pair
from geopulse.operators.extract import MESSAGE, message_event_time, of_type
from geopulse.operators.joins import same_keys
from geopulse.sources.workspace import ensure_checkpoint_dir

# A word starts with a letter or decimal digit; combining marks belong to it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*"

# Scores closer than this count as equal.
SAME_SCORE = 1e-9


def chat_sessions(events: DataFrame, silence_hours: int = 24) -> DataFrame:
    """Conversations between two users: their messages up to a silence longer than ``silence_hours``.

    Exact repeats of a raw row count once; messages need no position. Messages of one pair within
    a time slot as long as the silence always belong together, so each slot becomes one row before
    a pair's slots are put in order. However much two users write, their order costs one row a slot.
    """
    # a digest stands for the text, which is only needed to tell repeats
    short = of_type(events, MESSAGE).withColumn("event", F.col("event").withField("message", F.sha2("event.message", 256)))
    low, high = ordered_pair("sender", "receiver")
    messages = (
        short.groupBy("lat", "lon", "event").agg(F.lit(1))
        .select(id_text("event.message_from").alias("sender"), id_text("event.message_to").alias("receiver"), message_event_time().alias("t"))
        .where("sender != receiver AND t IS NOT NULL")
        .select(low.alias("user_left"), high.alias("user_right"), "sender", "t")
    )
    slot = F.floor(F.unix_seconds(F.col("t").cast("timestamp")) / F.lit(silence_hours * 3600))
    firsts = [F.min(F.when(F.col("sender") == F.col(f"user_{side}"), F.col("t"))).alias(side) for side in ("left", "right")]
    slots = messages.groupBy("user_left", "user_right", slot.alias("slot")).agg(*firsts, F.max("t").alias("last"), F.count("t").alias("n"))
    order = Window.partitionBy("user_left", "user_right").orderBy("slot")
    silence = F.make_dt_interval(hours=F.lit(silence_hours))
    starts = (F.least("left", "right") > F.lag("last").over(order) + silence).cast("int")
    sessions = (
        slots.withColumn("starts", F.coalesce(starts, F.lit(0)))
        .withColumn("session", F.sum("starts").over(order))
        .groupBy("user_left", "user_right", "session")
        .agg(F.min("left").alias("left"), F.min("right").alias("right"), F.max("last").alias("end_time"), F.sum("n").alias("messages"))
    )
    by_left = F.col("right").isNull() | (F.col("left") <= F.col("right"))
    return sessions.select(
        "user_left",
        "user_right",
        F.least("left", "right").alias("start_time"),
        "end_time",
        "messages",
        F.when(by_left, F.col("user_left")).otherwise(F.col("user_right")).alias("started_by"),
        F.when(by_left, F.col("right")).otherwise(F.col("left")).alias("first_reply_time"),
    )


def zone_keywords(enriched: DataFrame, most: int = 10) -> DataFrame:
    """The words that set a zone apart from all others in a month, by the users who wrote them.

    The score is the log-likelihood ratio of a word's users here and elsewhere. Only words more common
    here than elsewhere count. Equal scores go by word.
    """
    ensure_checkpoint_dir(enriched.sparkSession)
    zone = ["month", "zone_id"]
    words = F.array_distinct(F.regexp_extract_all(F.lower("message_text"), F.lit(WORD), F.lit(0)))
    written = enriched.select(
        F.to_date(F.trunc("event_time", "month")).alias("month"), F.col("city_id").alias("zone_id"), "user_id", words.alias("words")
    ).where(F.size("words") > 0)
    # the empty word stands for any word, so that writers are counted in the same pass
    each = written.select(*zone, "user_id", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word")).distinct()
    users = each.groupBy(*zone, "word").agg(F.count(F.lit(1)).alias("a"))
    # one row a zone in each partition
    everywhere = F.sum("a").over(Window.partitionBy("month", "word"))
    counts = users.withColumn("b", everywhere - F.col("a")).checkpoint()
    writers = counts.where("word = ''").select(*zone, F.col("a").alias("c"), F.col("b").alias("d"))
    typical = (
        counts.where("word != ''").alias("w").join(writers.alias("z"), same_keys("w", "z", zone))
        .select("w.*", "c", "d").where("a * d > b * c")
    )
    here, there = (F.col(n) * (F.col("a") + F.col("b")) / (F.col("c") + F.col("d")) for n in "cd")
    elsewhere = F.when(F.col("b") > 0, F.col("b") * F.ln(F.col("b") / there)).otherwise(0.0)
    # words with the same counts share their score, so few scores are put in order for each zone
    scores = typical.groupBy(*zone, "a", "b", "c", "d").agg(F.count(F.lit(1)).alias("n")).select(
        *zone, "a", "b", "n", (2 * (F.col("a") * F.ln(F.col("a") / here) + elsewhere)).alias("score")
    )
    falling = Window.partitionBy(*zone).orderBy(F.desc("score"), "a", "b")
    apart = F.coalesce(F.lag("score").over(falling) - F.col("score") >= SAME_SCORE, F.lit(False)).cast("int")
    better = F.sum("n").over(Window.partitionBy(*zone).orderBy("level").rangeBetween(Window.unboundedPreceding, -1))
    levels = scores.withColumn("apart", apart).withColumn("level", F.sum("apart").over(falling)).withColumn("better", better)
    best = levels.where(F.coalesce("better", F.lit(0)) < most)
    found = typical.alias("w").join(best.alias("l"), same_keys("w", "l", [*zone, "a", "b"])).select("w.*", "level", "score")
    rank = F.row_number().over(Window.partitionBy(*zone).orderBy("level", "word"))
    return found.withColumn("rank", rank).where(F.col("rank") <= most).select(*zone, "rank", "word", F.col("a").alias("users"), "score")
