"""Joins that stay spread over the cluster when a few keys hold most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on_hot_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join whose hot keys Spark can split over several tasks.

    Adaptive execution splits a large partition only if both sides were
    shuffled for the join itself. A table that was just grouped by the join
    keys is not shuffled again, so a digest of the keys joins as a further key.
    """
    digest = F.xxhash64(*keys, F.lit("join"))
    joined = left.withColumn("__key_digest", digest).join(
        right.withColumn("__key_digest", digest), [*keys, "__key_digest"], how
    )
    return joined.drop("__key_digest")


def same_keys(left: str, right: str, keys: list[str]) -> Column:
    """The join condition that ``keys`` are equal in the relations aliased ``left`` and ``right``, NULL to NULL too."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(f"{left}.{key}").eqNullSafe(F.col(f"{right}.{key}"))
    return condition


# Rows of one side that a task may meet for a single key of :func:`join_within_keys`.
ROWS_PER_TASK = 2000


def join_within_keys(left: DataFrame, right: DataFrame, keys: list[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Equi-join whose keys may hold so many rows that a single one makes too many pairs for a task.

    Both sides of such a key are cut into parts of about ``rows_per_task`` by hash, and every
    two parts meet under a key of their own. Keys with fewer rows join as they are. The sides
    share no column but ``keys``.
    """

    def parts(df: DataFrame, name: str) -> DataFrame:
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows_per_task)
        return sizes.select(*keys, F.ceil(F.col("n") / rows_per_task).cast("int").alias(name))

    cuts = parts(left, "_l").join(parts(right, "_r"), keys, "full_outer").fillna(1, ["_l", "_r"])

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        columns = df.columns
        cut = join_on_hot_keys(df, cuts, keys, "left").fillna(1, ["_l", "_r"])
        placed = cut.withColumn(f"{own}_part", F.pmod(F.xxhash64(*columns), F.col(own)).cast("int"))
        every = F.sequence(F.lit(0), F.col(other) - 1)
        return placed.withColumn(f"{other}_part", F.explode(every)).select(*columns, "_l_part", "_r_part")

    joined = spread(left, "_l", "_r").join(spread(right, "_r", "_l"), [*keys, "_l_part", "_r_part"])
    return joined.drop("_l_part", "_r_part")


# Rows of the table of hashes that every task gets; each row stands for 64 hashes.
HASH_WORDS = 2**18


def key_hashes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The hash of every row's ``keys`` as ``_hash``, for :func:`split_by_hash`."""
    return rows.select(F.xxhash64(*keys).alias("_hash"))


def repeated_hashes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The hashes of ``keys`` that more than one row has."""
    return key_hashes(rows, keys).groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")


def split_by_hash(rows: DataFrame, hashes: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``keys`` may have one of the ``hashes``, and those whose keys certainly have none.

    No row is shuffled. Every task gets the hashes, shortened to bits of a table of ``HASH_WORDS``
    rows at most; the more hashes there are, the more rows count as possible.
    """

    def place(value: Column) -> tuple[Column, Column]:
        short = F.pmod(value, F.lit(64 * HASH_WORDS))
        return F.shiftright(short, 6), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(short, F.lit(64)).cast("int"))

    word, bit = place(F.col("_hash"))
    words = hashes.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    word, bit = place(F.xxhash64(*keys))
    listed = (F.col("_word") == word) & (F.col("_bits").bitwiseAND(bit) != 0)
    return rows.join(F.broadcast(words), listed, "left_semi"), rows.join(F.broadcast(words), listed, "left_anti")


def rows_among(rows: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` are in ``listed``, NULL equal to NULL; few others are shuffled."""
    possible, _ = split_by_hash(rows, key_hashes(listed, keys), keys)
    return possible.alias("r").join(listed.select(*keys).alias("k"), same_keys("r", "k", keys), "left_semi")


def rows_not_among(rows: DataFrame, listed: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` are not in ``listed``, NULL equal to NULL; most of them aren't shuffled."""
    possible, others = split_by_hash(rows, key_hashes(listed, keys), keys)
    left = possible.alias("r").join(listed.select(*keys).alias("k"), same_keys("r", "k", keys), "left_anti")
    return others.unionByName(left)
