"""Exact duplicates: which documents repeat another one's text, and which row stays.

A text copied millions of times would send all its rows to one task. A
Misra-Gries summary of the text digests therefore finds the frequent ones
first. Their winners are counted exactly with map-side aggregation and
broadcast (the summary bounds their number), so the losing copies are decided
where they are read. Everything else, and the frequent texts' winners, goes
through an ordinary shuffle on the digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import text_of

#: Frequent digests whose winners are broadcast, at most.
FREQUENT = 1024
#: Counters of each Misra-Gries summary; a digest with more than about one row in 6,000 is always found.
COUNTERS = 8192
#: Summaries are merged in this many groups before the last merge.
MERGE_GROUPS = 128


def frequent_values(df: DataFrame, column: str, most: int = FREQUENT, counters: int = COUNTERS) -> DataFrame:
    """The most frequent values of a bigint column that occur twice or more: one column, at most ``most`` rows."""
    partial = df.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("g")).agg(
        F.expr(f"approx_top_k_accumulate({column}, {counters})").alias("summary")
    )
    merged = partial.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(summary, {counters}), {most})").alias("top"))
    return merged.select(F.explode("top").alias("t")).where("t.count > 1").select(F.col("t.item").alias(column))


def _with_outcome(df: DataFrame, text: str, order: str, frequent: int) -> DataFrame:
    """``df`` with the columns ``__sha256``, ``__keep``, ``__size`` and ``__kept``."""
    keyed = df.withColumn("__sha256", F.sha2(text_of(text).cast("binary"), 256))
    narrow = keyed.select(F.col(order).alias("__order"), "__sha256", F.xxhash64("__sha256").alias("__digest"))
    winners = (
        narrow.join(F.broadcast(frequent_values(narrow.select("__digest"), "__digest", frequent)), "__digest", "left_semi")
        .groupBy("__sha256")
        .agg(F.max("__order").alias("__top"), F.count(F.lit(1)).alias("__copies"))
    )
    known = keyed.join(F.broadcast(winners), "__sha256", "left")
    loses = F.col("__top").isNotNull() & (F.col(order).isNull() | (F.col(order) < F.col("__top")))
    removed = known.where(loses).select(
        *keyed.columns, F.col("__top").alias("__keep"), F.col("__copies").alias("__size"), F.lit(False).alias("__kept")
    )
    same_text = Window.partitionBy("__sha256")
    shuffled = known.where(~loses).select(
        *keyed.columns,
        F.max(order).over(same_text).alias("__keep"),
        F.coalesce("__copies", F.count(F.lit(1)).over(same_text)).alias("__size"),
        (F.row_number().over(same_text.orderBy(F.col(order).desc_nulls_last())) == 1).alias("__kept"),
    )
    return shuffled.unionByName(removed)


def mark_copies(df: DataFrame, text: str = "text", order: str = "doc_id", frequent: int = FREQUENT) -> DataFrame:
    """Every row of ``df`` with the outcome of removing exact duplicates by ``text``.

    Adds ``text_sha256`` (lowercase hex of the UTF-8 text), ``keep_id`` (the
    ``order`` value of the row that stays), ``group_size`` and ``kept``. Of equal
    texts the row with the largest ``order`` stays.

    A null text equals the empty text. A null ``order`` is smaller than any
    other; if all are null, so is ``keep_id``. Of rows that tie for the largest
    value exactly one is kept. Columns of the input named like an added one are
    replaced. An empty table gives an empty table.
    """
    added = {"text_sha256": "__sha256", "keep_id": "__keep", "group_size": "__size", "kept": "__kept"}
    own = [c for c in df.columns if c not in added]
    return _with_outcome(df, text, order, frequent).select(*own, *(F.col(c).alias(name) for name, c in added.items()))


def drop_copies(df: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """One row of each text of ``df``, with its columns as they were: see :func:`mark_copies`."""
    return _with_outcome(df, text, order, FREQUENT).where("__kept").select(*df.columns)
