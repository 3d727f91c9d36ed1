"""Repeated passages: bytes covered by a string of a given length that also starts elsewhere.

Strings of ``length`` bytes are grouped by hashes, never ordered, in passes that
each drop the strings that have left company; what is still equal at the end are
the repeated strings. A pass does not make a row for every string. Each one is
represented by its digit: of all slices of ``digit`` bytes inside it, the one with
the smallest hash. Equal strings choose equal digits at equal places, and
neighbouring strings mostly share one, so that a run of suffixes, the places where
such strings start, takes one row:

- a digit that occurs once ends all suffixes of its run;
- runs that are equal as a whole are repeated, whatever else they meet;
- runs that share a digit but differ go on to the next pass, whose digit is
  longer. One run of each equal set goes along for them to meet.

In the last pass the digit is the whole string, and nothing is left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import stored, text_of
from geopulse.operators.joins import join_on_hot_keys

#: Bytes of a repeated string; at most 65,536.
LENGTH = 400
#: Bytes that are hashed at a time, at most about twice as many.
BLOCK = 1 << 20
#: Bits of a position inside a block.
PLACE = np.uint64(24)

_rng = np.random.default_rng(20_240_229)
#: Two random numbers for each byte, and the odd bases of two polynomial hashes modulo 2**64.
BYTES = _rng.integers(0, 2**64, (2, 256), dtype=np.uint64)
BASES = [int(x) | 5 for x in _rng.integers(2**62, 2**63, 2)]


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n - 1``, modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Hashes:
    """Hashes of any slice of a block of bytes, from running sums."""

    up = [powers(b, 2 * BLOCK + (1 << 16)) for b in BASES]
    down = [powers(pow(b, -1, 2**64), 2 * BLOCK + (1 << 16)) for b in BASES]

    def __init__(self, block: np.ndarray):
        self.sums = [
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(own[block] * up[: len(block)], dtype=np.uint64)])
            for own, up in zip(BYTES, self.up)
        ]

    def of(self, k: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        x = (self.sums[k][end] - self.sums[k][start]) * self.down[k][start]
        x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(29))


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from minima towards both sides of every ``width``-th place."""
    if width == 1:
        return x
    padded = np.concatenate([x, np.full(-len(x) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(x) - width + 1], ahead[width - 1 : len(x)])


def pieces_of(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """The texts (number, offset, bytes) in lists of up to about two blocks; long ones overlap so that no string is lost."""
    part, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, BLOCK):
            part.append((number, offset, text[offset : offset + BLOCK + length - 1]))
            size += len(part[-1][2])
            if size > BLOCK:
                yield part
                part, size = [], 0
    if part:
        yield part


def runs(texts: list[bytes], length: int, digit: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of suffixes of ``texts`` that share a digit; many short texts are hashed together.

    Yields arrays: hash of the digit, hash of the run with its place around the
    digit (two parts), number of the text, first and last start of its suffixes.
    """
    for part in pieces_of(texts, length):
        block = np.frombuffer(b"".join([p[2] for p in part]), np.uint8)
        ends = np.cumsum([len(p[2]) for p in part])
        hashes, places = Hashes(block), np.arange(len(block) - digit + 1)
        if digit == length:
            chosen = places
        else:  # of equal hashes the last one counts
            low = (np.uint64(1) << PLACE) - np.uint64(1)
            values = hashes.of(0, slice(0, len(places)), slice(digit, None))
            least = sliding_minimum((values >> PLACE << PLACE) | (low - places.astype(np.uint64)), length - digit + 1)
            chosen = (low - (least & low)).astype(np.int64)
        owner = np.repeat(np.arange(len(part)), np.diff(ends, prepend=0))[: len(chosen)]
        inside = np.arange(len(chosen)) + length <= ends[owner]  # strings that do not reach into the next text
        change = (chosen[1:] != chosen[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(np.concatenate([[True], change]))
        last = np.append(first[1:], len(chosen)) - 1
        first, last = first[inside[first]], last[inside[first]]
        at, owner = chosen[first], owner[first]
        shape = ((at - first) * (length + 1) + (last - first)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        a, b = (hashes.of(k, first, last + length) ^ shape for k in (0, 1))
        shift = np.array([p[1] for p in part]) - np.append(0, ends[:-1])
        number = np.array([p[0] for p in part])[owner]
        yield hashes.of(0, at, at + digit), a, b, number, first + shift[owner], last + shift[owner]


def digits_of(length: int) -> list[int]:
    """Bytes of the digit in each pass; the last one is the whole string."""
    return sorted({max(length * 8 // 25, 1), max(length * 9 // 10, 1), length})


RUN = "doc binary, base int, digit long, run_a long, run_b long, first int, last int"
PLACE_KEYS = ["doc", "base"]


def runs_of(rows: DataFrame, length: int, digit: int) -> DataFrame:
    """All runs of ``rows``: ``doc``, ``base`` (where the bytes begin in the document) and ``bytes``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base = batch["base"].to_numpy()
            for digits, a, b, number, first, last in runs(batch["bytes"].to_pylist(), length, digit):
                columns = [batch["doc"].take(pa.array(number)), base[number], *(x.view(np.int64) for x in (digits, a, b))]
                columns += [(x + base[number]).astype(np.int32) for x in (first, last)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in RUN.split(", ")])

    return rows.where(F.length("bytes") >= length).select("doc", "base", "bytes").mapInArrow(scan, RUN)


def pass_over(rows: DataFrame, length: int, digit: int) -> tuple[DataFrame, DataFrame]:
    """One pass: runs that are repeated, and runs that stay open, each ``doc``, ``base``, ``first``, ``last``."""
    found = stored(runs_of(rows, length, digit), "runs")
    shared = found.groupBy("digit").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.min("run_a") != F.max("run_a")) | (F.min("run_b") != F.max("run_b"))).alias("mixed"),
    )
    live = stored(join_on_hot_keys(found, shared.where("n > 1").drop("n"), ["digit"]), "shared-runs")
    run = ["digit", "run_a", "run_b"]
    place = ["doc", "base", "first", "last"]
    kinds = live.where("mixed").groupBy(run).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "first", "base", "last")).alias("one"))
    equal = join_on_hot_keys(live.where("mixed"), kinds.where("n > 1").select(run), run)
    return live.where("NOT mixed").select(place).unionByName(equal.select(place)), kinds.select("one.*").select(place)


def open_parts(rows: DataFrame, open_runs: DataFrame, length: int) -> DataFrame:
    """The bytes of the open runs, as rows for the next pass."""
    wanted = open_runs.groupBy(PLACE_KEYS).agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    parts = rows.join(wanted, PLACE_KEYS).select("doc", "base", "bytes", F.explode("runs").alias("run"))
    cut = F.expr(f"substring(bytes, run.first - base + 1, run.last - run.first + {length})")
    # rows that are equal in number and text share a key: one of them is enough
    return parts.select("doc", F.col("run.first").alias("base"), cut.alias("bytes")).dropDuplicates(PLACE_KEYS)


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """``doc`` and ``spans``: start and end of every repeated stretch, in no order, overlapping."""
    spans = None
    for digit in digits_of(length):
        repeated, open_runs = pass_over(rows, length, digit)
        spans = repeated if spans is None else spans.unionByName(repeated)
        if digit < length:
            rows = stored(open_parts(rows, open_runs, length), "open-runs")
    span = F.struct(F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    return spans.groupBy("doc").agg(F.collect_list(span).alias("spans"))


def cut_out(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts, spans):
        if not text.is_valid:
            out.append(None)
            continue
        text, parts, free, removed = text.as_py(), [], 0, 0
        for start, end in sorted((s["start"], s["end"]) for s in own.as_py()):
            if start > free or not removed:
                parts.append(text[free:start])
                removed += 1
            free = max(free, end)
        out.append({"kept": b"".join([*parts, text[free:]]), "n_spans": removed})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_spans", pa.int64())]))


def remove_repeated_text(df: DataFrame, text: str = "text", key: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """``df`` with ``kept_bytes``, its UTF-8 text without repeated bytes, and ``n_spans``, the stretches removed.

    A byte goes if a string of ``length`` bytes that covers it starts anywhere
    else in the table as well, in the same document or another one; every copy
    goes. Strings are judged on the input and never reach over the end of a
    document. A null text is empty. Rows equal in ``key`` and text count as
    documents of their own. Columns of the added names are replaced.
    """
    content = text_of(text).cast("binary")
    keyed = df.drop("kept_bytes", "n_spans").withColumn(
        "__doc", F.unhex(F.md5(F.concat(F.coalesce(F.col(key).cast("string"), F.lit("-")).cast("binary"), F.lit(b"\0"), content)))
    )
    rows = keyed.select(F.col("__doc").alias("doc"), F.lit(0).alias("base"), content.alias("bytes"))
    found = keyed.join(repeated_spans(rows, length).toDF("__doc", "__spans"), "__doc", "left")
    cut = F.arrow_udf(cut_out, "struct<kept: binary, n_spans: long>")
    return (
        found.withColumn("__cut", cut(F.when(F.col("__spans").isNotNull(), content), F.col("__spans")))
        .withColumn("kept_bytes", F.coalesce("__cut.kept", content))
        .withColumn("n_spans", F.coalesce("__cut.n_spans", F.lit(0).cast("long")))
        .drop("__cut", "__spans", "__doc")
    )
