"""Near duplicates by SimHash: documents whose fingerprints differ in few bits.

Two fingerprints within distance ``d`` agree on at least two of ``d + 2`` blocks
of bits, so they meet in the bucket of one such pair of blocks. Inside a bucket
a hierarchical index finds the links: fingerprints stand in Gray order, where
neighbours share most bits; each node records the bits that all its members
share, and a pair of nodes is left out as soon as the differences among shared
bits exceed ``d``. A bucket reports a spanning forest of its links instead of all
pairs. Buckets too large for one task are cut into parts, and every pair of
parts is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import stored, text_of
from geopulse.operators.graph import connected_components
from geopulse.operators.joins import join_on_hot_keys

#: Words of a shingle.
SHINGLE = 4
#: Fingerprints link at this many differing bits or fewer.
DISTANCE = 4
#: Fingerprints of a bucket that one task compares, at most twice as many.
PART = 8192
#: Members of an index leaf, and children of an upper node.
LEAF, CHILDREN = 32, 8


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number: a bit is set if it is set in over half the shingles' XXH64."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(len(words) - shingle + 1, 1)
    starts, ends = starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    counts = np.zeros(64, np.int64)
    for i in range(0, last, 16384):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[i : i + 16384], ends[i : i + 16384])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<i8")[0])


def with_fingerprint(df: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``df`` with ``__fingerprint``; a text without words, or null, has 0."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x.as_py(), shingle) for x in texts], pa.int64())

    return df.withColumn("__fingerprint", of(text_of(text).cast("binary")))


def node_level(values: np.ndarray, masks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes over each ``size`` neighbours: the bits all members share, and which those are."""
    pad = -len(values) % size
    values = np.concatenate([values, np.repeat(values[-1:], pad)]).reshape(-1, size)
    masks = np.concatenate([masks, np.repeat(masks[-1:], pad)]).reshape(-1, size)
    shared = np.bitwise_and.reduce(masks, axis=1) & ~np.bitwise_or.reduce(values ^ values[:, :1], axis=1)
    return values[:, 0] & shared, shared


def forest(n: int, labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels of ``n`` items after joining ``a`` and ``b``: the smallest item of each connected group."""
    while True:
        least = np.minimum(labels[a], labels[b])
        new = labels.copy()
        np.minimum.at(new, labels[a], least)
        np.minimum.at(new, labels[b], least)
        new = new[new]
        if (new == labels).all():
            return labels
        labels = new


def indexed_links(prints: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, in Gray order, the position of the first one of its linked group."""
    n = len(prints)
    levels = [(prints, np.full(n, ~np.uint64(0)))]
    sizes = [LEAF]
    while len(levels[-1][0]) > 1:
        levels.append(node_level(*levels[-1], sizes[-1]))
        sizes.append(CHILDREN)
    labels = np.arange(n)
    stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        values, masks = levels[level]
        near = np.bitwise_count((values[a] ^ values[b]) & masks[a] & masks[b]) <= distance
        a, b = a[near], b[near]
        if level == 0:
            apart = labels[a] != labels[b]
            labels = forest(n, labels, a[apart], b[apart])
            continue
        size = sizes[level - 1]
        step = max(1, (1 << 20) // size**2)
        for i in range(0, len(a), step):
            x = (a[i : i + step, None] * size + np.arange(size))[:, :, None]
            y = (b[i : i + step, None] * size + np.arange(size))[:, None, :]
            x, y = (z.ravel() for z in np.broadcast_arrays(x, y))
            real = (x <= y if level > 1 else x < y) & (y < len(levels[level - 1][0]))
            stack.append((level - 1, x[real], y[real]))
    return labels


def links_of_buckets(bucket: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside runs of equal ``bucket``; small buckets are compared together, larger ones by the index."""
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    lengths = np.diff(np.append(starts, len(bucket)))
    left, right = [], []
    small = np.repeat(lengths <= LEAF, lengths)
    for shift in range(1, min(LEAF, int(lengths.max(initial=1)))):
        near = (bucket[shift:] == bucket[:-shift]) & small[shift:]
        near &= np.bitwise_count(prints[shift:] ^ prints[:-shift]) <= distance
        at = np.flatnonzero(near)
        left.append(prints[at])
        right.append(prints[at + shift])
    for start, length in zip(starts[lengths > LEAF], lengths[lengths > LEAF]):
        own = prints[start : start + length]
        labels = indexed_links(own, distance)
        linked = np.flatnonzero(labels != np.arange(length))
        left.append(own[labels[linked]])
        right.append(own[linked])
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def linked_fingerprints(prints: DataFrame, distance: int = DISTANCE, part: int = PART) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of ``__fingerprint`` lying within ``distance`` bits."""
    cuts = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    rank = F.col("__fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):  # the place of a code word in the Gray sequence
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    rows = prints.select("__fingerprint").select(
        "__fingerprint",
        F.posexplode(F.array(*(F.col("__fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("table", "bits"),
    )
    shared = rows.groupBy("table", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = F.pmod(F.xxhash64("__fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    groups = (
        join_on_hot_keys(rows, shared, ["table", "bits"])
        .withColumn("parts", F.ceil(F.col("n") / part))
        .select("__fingerprint", "table", "bits", own.alias("own"), other.alias("other"))
        .select(
            "__fingerprint",
            F.xxhash64("table", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
        )
        .repartition("bucket")
        .withColumn("rank", rank)
        .sortWithinPartitions("bucket", F.col("rank") < 0, "rank")
        .select("bucket", "__fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(bucket: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            a, b = links_of_buckets(bucket, values.view(np.uint64), distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        rest = np.zeros((2, 0), np.int64)
        for batch in batches:
            rest = np.concatenate([rest, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])], axis=1)
            if rest.shape[1] and rest[0, 0] != rest[0, -1]:  # the last bucket may go on in the next batch
                whole = np.flatnonzero(rest[0] != rest[0, -1])[-1] + 1
                yield found(rest[0, :whole], rest[1, :whole])
                rest = rest[:, whole:]
        if rest.shape[1]:
            yield found(*rest)

    return groups.mapInArrow(search, "a bigint, b bigint")


def with_component(df: DataFrame, order: str = "doc_id", distance: int = DISTANCE) -> DataFrame:
    """``df``, which has ``__fingerprint``, with ``__component``: the smallest ``order`` reachable over links.

    Equal fingerprints are linked. Nulls in ``order`` are passed over; a group
    with nothing else has a null component. ``df`` is read several times, so it
    should be a stored table.
    """
    prints = df.groupBy("__fingerprint").agg(F.min(order).alias("first"))
    links = stored(linked_fingerprints(prints, distance).distinct(), "fingerprint-links")
    labels = connected_components(links.select(F.explode(F.array("a", "b")).alias("node")), links)
    named = prints.join(labels.withColumnRenamed("node", "__fingerprint"), "__fingerprint", "left").withColumn(
        "label", F.coalesce("label", "__fingerprint")
    )
    least = named.groupBy("label").agg(F.min("first").alias("__component"))
    return join_on_hot_keys(
        df, join_on_hot_keys(named.select("__fingerprint", "label"), least, ["label"]).drop("label"), ["__fingerprint"], "left"
    )


def mark_near_copies(df: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """``order``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``df``."""
    prints = stored(with_fingerprint(df, text).select(F.col(order).alias("__order"), "__fingerprint"), "fingerprints")
    return with_component(prints, "__order").select(
        F.col("__order").alias(order),
        F.lpad(F.lower(F.hex("__fingerprint")), 16, "0").alias("fingerprint"),
        F.col("__component").alias("component_id"),
    )


def drop_near_copies(df: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """One row of each group of near copies, the one with the smallest ``order`` (nulls last), with all its columns."""
    rows = stored(with_fingerprint(df, text).withColumn("__row", F.monotonically_increasing_id()), "fingerprinted")
    narrow = rows.select(F.col(order).alias("__order"), "__row", "__fingerprint")
    first = (
        with_component(narrow, "__row")
        .groupBy("__component")
        .agg(F.min(F.struct(F.col("__order").isNull(), "__order", "__row")).alias("first"))
        .select(F.col("first.__row").alias("__row"))
    )
    return rows.join(first, "__row", "left_semi").select(*df.columns)
