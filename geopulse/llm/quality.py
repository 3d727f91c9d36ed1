"""Quality rules: repetition rules and a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed word n-grams (one and two
words): the n-grams of a trusted sample and those of the whole corpus, compared
inside groups such as languages, which the sample may cover unevenly. A
document's score is the sum of the logarithms of the ratio over its n-grams,
divided by their number, so that long and short documents compare. A fixed
threshold decides each document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import WHITE_SPACE, stored, text_of

#: Buckets of the hashed n-grams; a power of two.
BUCKETS = 8192
#: N-grams added to what is found and expected of each bucket, so that rare n-grams say little.
PRIOR = 10
#: Documents scoring below this many nats per n-gram go.
LEAST_SCORE = -0.08
#: Documents with fewer words go.
LEAST_WORDS = 50
#: Documents with a larger percentage of words in repeated three-word windows go.
MOST_REPEATED_PERCENT = 50
#: Trusted documents used, at most.
TRUSTED_SAMPLE = 20_000


def with_word_hashes(df: DataFrame, text: str) -> DataFrame:
    """``df`` with ``__words`` and their hashes ``__hashes``.

    Later steps compare and look up hashes, which costs a fraction of handling strings.
    """
    words = F.array_remove(F.split(text_of(text), WHITE_SPACE), "")
    return df.withColumn("__words", words).withColumn("__hashes", F.expr("transform(__words, w -> xxhash64(w))"))


def with_word_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``__hashes`` (one for each word) and the counts that the repetition rules need.

    ``n_words``; ``word_chars`` (characters inside words); ``n_symbols``
    (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal
    an earlier one); ``n_repeat_words`` (words inside a three-word window that is
    found twice or more in the text).

    Every window becomes one number, the upper bits of its hash followed by its
    position; once sorted, equal windows are neighbours. Their words are then
    compared by their full hashes.
    """
    same = "(" + " AND ".join(
        ["shiftright(x ^ get(__windows, {other}), __bits) = 0"]
        + [
            f"__hashes[int(x & __mask) + {k}] = __hashes[int(get(__windows, {{other}}) & __mask) + {k}]"
            for k in range(3)
        ]
    ) + ")"
    staged = (
        with_word_hashes(df, text)
        .withColumn("__lines", F.filter(F.split(text_of(text), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
        .withColumn("__bits", F.expr("length(bin(size(__hashes)))"))
        .withColumn("__mask", F.expr("shiftleft(1L, __bits) - 1"))
        .withColumn(
            "__windows",
            F.expr("""sort_array(transform(slice(__hashes, 1, greatest(size(__hashes) - 2, 0)),
                (h, i) -> shiftleft(xxhash64(h, __hashes[i + 1], __hashes[i + 2]), __bits) | i))"""),
        )
        .withColumn(
            "__repeated",
            F.expr(f"""sort_array(transform(
                filter(__windows, (x, i) -> {same.format(other="i + 1")} OR {same.format(other="i - 1")}),
                x -> x & __mask))"""),
        )
    )
    counts = F.struct(
        F.size("__hashes").cast("long").alias("n_words"),
        F.length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text_of(text), "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(transform(__repeated, (p, i) -> least(3L, coalesce(get(__repeated, i + 1) - p, 3L))),
            0L, (total, covered) -> total + covered)""").alias("n_repeat_words"),
    )
    # inline() keeps a later filter on the counts from being pushed into, and repeated inside, the steps above
    return staged.select(*df.columns, "__hashes", F.inline(F.array(counts)))


#: Buckets of a word and of the pair it forms with the next one; the last word pairs with the end of the text.
ONE = f"int(h & {BUCKETS - 1})"
TWO = f"int((shiftright(h, 13) ^ coalesce(get(__hashes, i + 1), 0L)) & {BUCKETS - 1})"


def log_ratios(df: DataFrame, trusted: DataFrame, text: str, key: str, groups: Sequence[str] = ()) -> list[float]:
    """For each bucket, the log of what trusted text has of it over what is expected there.

    Expected is the bucket's share in all n-grams of ``df``, taken inside each group
    of rows with equal ``groups`` columns: a group with little trusted text then
    expects little, and its own words don't count against it. A group without any is
    taken as its surrounding group, the one without the last of ``groups``: nobody
    vouches for a source of nothing but junk. Without trusted text all ratios are 0.
    Counts cover every row of ``df``.
    """
    marked = df.select(
        F.col(key).alias("__key"), F.col(text).alias("__text"),
        F.struct(F.xxhash64(F.lit(0), *groups[:-1]).alias("outer"), F.xxhash64(F.lit(0), *groups).alias("inner")).alias("__group"),
    ).join(F.broadcast(trusted.select(F.col(key).alias("__key"), F.lit(1).alias("__trusted"))), "__key", "left")
    counts = stored(
        with_word_hashes(marked, "__text")
        .select("__trusted", "__group", "__hashes", F.posexplode("__hashes").alias("i", "h"))
        .select("__trusted", "__group", F.explode(F.array(F.expr(ONE), F.expr(TWO))).alias("bucket"))
        .groupBy("__group", "bucket")
        .agg(F.count("__trusted").alias("trusted"), F.count(F.lit(1)).alias("raw")),
        "bucket-counts",
    )
    own = counts.groupBy("__group").agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))
    outer = Window.partitionBy("__group.outer")  # over one row for each group
    around = F.sum("trusted").over(outer)
    share = F.coalesce(F.nullif("trusted", F.lit(0)) / F.col("raw"), around / F.sum("raw").over(outer))
    shares = own.withColumn("share", share).select(
        "__group",
        # what is expected of all groups together is what the surrounding group has
        F.try_divide(F.col("share") * around, F.sum(F.col("share") * F.col("raw")).over(outer)).alias("share"),
    ).fillna(0.0)
    found = (
        counts.join(shares, "__group")
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("trusted"), F.sum(F.col("raw") * F.col("share")).alias("expected"))
        .collect()
    )
    ratios = [0.0] * BUCKETS
    for r in found:
        # rounded, since the order of a sum changes its last digits
        ratios[r["bucket"]] = round(math.log((r["trusted"] + PRIOR) / (r["expected"] + PRIOR)), 12)
    return ratios


def trusted_sample(labels: DataFrame, key: str = "doc_id", most: int = TRUSTED_SAMPLE) -> DataFrame:
    """Keys of at most ``most`` documents labelled good and not toxic, chosen by hash."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0").where(F.col(key).isNotNull())
    return good.select(key).distinct().orderBy(F.xxhash64(key), key).limit(most)


def mark_quality(
    df: DataFrame,
    trusted: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    least_score: float = LEAST_SCORE,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Every row of ``df`` with its counts, ``score``, ``base_failed`` and ``kept``.

    ``trusted`` names the trusted documents in its column ``key``; it is broadcast
    and must be bounded, as :func:`trusted_sample` makes it. A row is kept if it
    passes the repetition rules and scores ``least_score`` or more. ``groups`` names
    the columns, such as language and source, whose groups the trusted documents may
    cover unevenly; see :func:`log_ratios`.

    A null text has no words, fails the rules and scores 0. The last word of a
    text forms its two-word n-gram with the end. Rows with a null ``key`` are
    scored like others. Columns of the input named like an added one are replaced.
    """
    ratios = ",".join(map(repr, log_ratios(df, trusted, text, key, groups)))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score", "base_failed", "kept"]
    own = df.select(*(F.col(c).alias(f"__own_{i}") for i, c in enumerate(df.columns)))
    scored = (
        with_word_counts(own, f"__own_{df.columns.index(text)}")
        .withColumn("__ratios", F.split(F.lit(ratios), ",").cast("array<double>"))
        .withColumn(
            "score",
            F.expr(f"""aggregate(transform(__hashes, (h, i) -> __ratios[{ONE}] + __ratios[{TWO}]),
                0D, (total, x) -> total + x) / greatest(2 * n_words, 1)"""),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    )
    return scored.select(*(F.col(f"__own_{i}").alias(c) for i, c in enumerate(df.columns) if c not in added), *added)


def keep_good(
    df: DataFrame, trusted: DataFrame, text: str = "text", key: str = "doc_id", groups: Sequence[str] = ()
) -> DataFrame:
    """The rows that :func:`mark_quality` keeps, with all columns as they were."""
    own = df.select("*", F.struct("*").alias("__row"))
    return mark_quality(own, trusted, text, key, groups=groups).where("kept").select("__row.*")
