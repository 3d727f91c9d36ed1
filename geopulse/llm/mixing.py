"""Mixing sources: how often each document enters a training mix of given source weights.

Every source gets a target number of words. Each of its documents should appear
``target / size`` times on average, a whole number plus a chance. Pivotal
rounding settles the chances two at a time: one document gains what the other
loses, measured in words, until one of them is in or out. So the words taken
never stray from the target by more than about one document. Groups of each
source are settled in parallel; what is left of a group, one document at most,
is settled in the next level of a reduction tree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import WHITE_SPACE, stored, text_of
from geopulse.operators.joins import join_on_hot_keys

#: Documents that one task settles at a time, about.
GROUP = 20_000
#: Groups whose remainders the next level settles together.
FAN_IN = 256
#: A source appears at most this many times over.
MOST_REPEATS = 3


def word_count(text: str) -> Column:
    """Number of words in a text; 0 for null."""
    return F.size(F.array_remove(F.split(text_of(text), WHITE_SPACE), "")).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (``__no_source``, ``__source``, ``__size``: one row for each document) summed to a target for each source.

    Sources in code-point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on, and
    share all words; no target exceeds ``MOST_REPEATS`` times its source's words.
    The share of a unit of weight is then the largest value among those that
    result from holding back the first 0, 1, 2 ... sources to reach their limit.
    """
    sources = sizes.groupBy("__no_source", "__source").agg(
        F.sum("__size").alias("__source_size"), F.count(F.lit(1)).alias("__rows")
    )
    by_name = Window.orderBy("__no_source", "__source")
    by_limit = Window.orderBy("limit", "__no_source", "__source")
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    return (
        sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("limit", MOST_REPEATS * F.col("__source_size") / F.col("weight"))
        .withColumn("left", F.sum("__source_size").over(everything) - F.coalesce(F.sum(MOST_REPEATS * F.col("__source_size")).over(before), F.lit(0)))
        .withColumn("weights", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
        .withColumn("unit", F.max(F.col("left") / F.col("weights")).over(everything))
        .withColumn(
            "__target", F.least(F.col("weight") * F.col("unit"), (MOST_REPEATS * F.col("__source_size")).cast("double"))
        )
        .select("__no_source", "__source", "__source_size", "__target", "__rows")
    )


def settle(units: pd.DataFrame) -> pd.DataFrame:
    """Pivotal rounding of one group: all ``chance`` values but one at most become 0 or 1."""
    units = units.sort_values(["order", "row"], na_position="last")
    sizes, chances, draws = units["size"].tolist(), units["chance"].tolist(), units["draw"].tolist()
    open_ = -1
    for i, chance in enumerate(chances):
        if not 0 < chance < 1:
            continue
        if open_ < 0:
            open_ = i
            continue
        a, b, p = sizes[open_], sizes[i], chances[open_]
        rise, fall = min((1 - p) * a, chance * b), min(p * a, (1 - chance) * b)
        moved = rise if draws[i] * (rise + fall) < fall else -fall
        p, chance = p + moved / a, chance - moved / b
        p, chance = (0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x for x in (p, chance))
        chances[open_], chances[i] = p, chance
        open_ = open_ if 0 < p < 1 else i if 0 < chance < 1 else -1
    return units.assign(chance=chances)


def mix_rows(rows: DataFrame, seed: int) -> DataFrame:
    """``rows`` (``__row``, ``__order``, ``__no_source``, ``__source``, ``__size``) with the targets and ``__copies``."""
    targets = stored(source_targets(rows), "source-targets")
    most = targets.agg(F.max("__rows")).first()[0] or 0
    share = F.when(F.col("__source_size") > 0, F.col("__target") / F.col("__source_size")).otherwise(0.0)
    share = F.when(F.abs(share - F.round(share)) < 1e-9, F.round(share)).otherwise(share)
    known = join_on_hot_keys(rows, targets, ["__no_source", "__source"]).withColumn("__whole", F.floor(share))
    draw = F.pmod(F.xxhash64("__order", F.lit(seed)), F.lit(2**40)) / 2**40
    units = known.select(
        F.col("__row").alias("row"),
        F.xxhash64("__order", F.lit(seed + 1)).alias("order"),
        F.struct("__no_source", "__source").alias("source"),
        F.floor(F.pmod(F.xxhash64("__order", F.lit(seed + 2)), F.lit(2**40)) / 2**40 * F.ceil(F.col("__rows") / GROUP)).alias("group"),
        F.col("__size").cast("double").alias("size"),
        F.when(F.col("__size") > 0, share - F.col("__whole")).otherwise(0.0).alias("chance"),
        draw.alias("draw"),
    )
    settled, groups = None, -(-most // GROUP)
    while True:
        done = stored(units.groupBy("source", "group").applyInPandas(settle, units.schema), "settled")
        remaining = (F.col("chance") > 0) & (F.col("chance") < 1)
        finished = done.where(~remaining)
        settled = finished if settled is None else settled.unionByName(finished)
        if groups <= 1:
            last = done.where(remaining).withColumn("chance", (F.col("draw") < F.col("chance")).cast("double"))
            settled = settled.unionByName(last).select(F.col("row").alias("__row"), F.col("chance").alias("__more"))
            break
        units = done.where(remaining).withColumn("group", F.floor(F.col("group") / FAN_IN))
        groups = -(-groups // FAN_IN)
    return known.join(settled, "__row").withColumn("__copies", F.col("__whole") + F.col("__more").cast("long"))


def _narrow(rows: DataFrame, source: str, order: str) -> DataFrame:
    return rows.select(
        "__row",
        F.col(order).alias("__order"),
        F.col(source).isNull().alias("__no_source"),
        F.coalesce(source, F.lit("")).alias("__source"),
        "__size",
    )


def plan_mix(df: DataFrame, text: str = "text", source: str = "source", order: str = "doc_id", seed: int = 17) -> DataFrame:
    """For each row of ``df``: ``order``, ``size`` (words), ``source_size``, ``target`` (words of its source) and ``taken``.

    ``taken`` is the words that the mix takes from the row, repeats counted: a
    whole multiple of its size, at most ``MOST_REPEATS``. The same rows give the
    same mix again. Null texts and texts without words have size 0 and take
    nothing; rows without a source form one source; a source without words has
    target 0.
    """
    counted = df.select(F.col(order), F.col(source), word_count(text).alias("__size"))
    rows = stored(counted.withColumn("__row", F.monotonically_increasing_id()), "sizes")
    return mix_rows(_narrow(rows, source, order), seed).select(
        F.col("__order").alias(order),
        F.col("__size").alias("size"),
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        (F.col("__copies") * F.col("__size")).alias("taken"),
    )


def mix(df: DataFrame, text: str = "text", source: str = "source", order: str = "doc_id", seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``df``, each as often as :func:`plan_mix` takes it. Rows without words leave."""
    rows = stored(df.withColumn("__size", word_count(text)).withColumn("__row", F.monotonically_increasing_id()), "sizes")
    copies = mix_rows(_narrow(rows, source, order), seed).where("__copies > 0 AND __size > 0").select("__row", "__copies")
    return rows.join(copies, "__row").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*df.columns)
