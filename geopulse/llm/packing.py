"""Packing documents into training sequences of a fixed number of tokens.

Documents are cut into pieces only where they are longer than a sequence. The
pieces are placed by bulk-synchronous best fit: documents and the gaps that
sequences still have stand in order of length; a sweep gives each gap the longest
document that fits and no earlier gap has taken; the gaps shrink, are put in order
again, and the next sweep follows. Long documents go first, and new sequences are
opened for those that no gap can hold.

A sweep decides by rank: which places in the order of documents go to which places
in the order of gaps. Equal lengths take neighbouring places, so this needs only the
number of documents and gaps of each length, at most one entry for each token of a
sequence, however many documents there are.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import stored, text_of

#: Tokens of a sequence.
LENGTH = 2048
#: Tokens that a worker gathers before it passes their pieces on.
BATCH = 1 << 22
#: Documents of which at least this many fit into a sequence are placed together with shorter ones, down to an eighth.
MANY = 4

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def token_encoder(content: bytes) -> Callable[[str], np.ndarray]:
    """Token ids of a text as the tokenizer of a JSON file gives them, without added special tokens.

    Byte-level models whose ids follow the order of their merges are read into the faster of the
    two libraries; it gives the same ids.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def plainly(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    spec = json.loads(content)
    model, split = spec["model"], spec["pre_tokenizer"] or {}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in model.get("merges") or []]
    places = [model["vocab"].get(m, -1) for m in merged] if model["type"] == "BPE" else []
    if not (
        places
        and places == sorted(places)
        and split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
        and spec["normalizer"] is None and not model.get("ignore_merges")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or not t["special"] for t in spec["added_tokens"])
    ):
        return plainly
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
    names = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
    ranks = {bytes(names[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("tokens", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # endless white space exhausts its pattern matcher
            return plainly(text)

    return encode


def token_pieces(
    df: DataFrame, tokenizer_file: str, text: str = "text", key: str = "doc_id", length: int = LENGTH, end: int = 0
) -> DataFrame:
    """The tokens of each text, followed by the token ``end``, in pieces of at most ``length``.

    Columns: ``key``, ``piece`` (from 0), ``start`` (tokens of the document before it),
    ``length`` and ``ids``, the tokens as unsigned little-endian 32-bit numbers. Only the
    first piece may be shorter than ``length``. A null or empty text is the token ``end``
    alone. Rows with equal keys are documents of their own. Other columns are left out.
    """
    content = Path(tokenizer_file).read_bytes()
    kind = df.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()
    names = ["key", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_encoder(content)
        for batch in batches:
            rows, tokens = [], 0
            for i, document in enumerate(batch["text"]):
                ids = encode(document.as_py()).astype("<u4").tobytes() + end.to_bytes(4, "little")
                count = len(ids) // 4
                starts = [0, *range(count % length or length, count, length)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], count])):
                    rows.append((i, piece, a, b - a, ids[4 * a : 4 * b]))
                tokens += count
                if tokens > BATCH:
                    yield pieces(batch, rows)
                    rows, tokens = [], 0
            if rows:
                yield pieces(batch, rows)

    def pieces(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, piece, start, size, ids = zip(*rows)
        keys = batch["key"].take(pa.array(row, pa.int64()))
        return pa.RecordBatch.from_arrays(
            [keys, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(size, pa.int64()), pa.array(ids, pa.binary())], names
        )

    found = df.select(F.col(key).alias("key"), text_of(text).alias("text")).mapInArrow(
        cut, f"key {kind}, piece int, start long, length long, ids binary"
    )
    return found.withColumnRenamed("key", key)


def in_order(df: DataFrame, size: str, tie: str, name: str) -> DataFrame:
    """``df`` stored by ascending ``size`` with each row's place in that order, ``__place``, from 0.

    ``tie`` spreads rows of one size over several tasks.
    """
    at = F.monotonically_increasing_id()
    rows = stored(df.repartitionByRange(size, tie).sortWithinPartitions(size, tie).withColumn("__at", at), name)
    rows = rows.withColumn("__part", F.shiftright("__at", 33))
    counts = sorted(rows.groupBy("__part").agg(F.count(F.lit(1)).alias("n")).collect())
    before = np.cumsum([0, *(r["n"] for r in counts)]).tolist()
    first = df.sparkSession.createDataFrame(
        [(r["__part"], n) for r, n in zip(counts, before)], "__part long, __before long"
    )
    place = F.col("__before") + F.col("__at").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(first), "__part").withColumn("__place", place).drop("__part", "__before", "__at")


def sweep(documents: np.ndarray, gaps: np.ndarray, least: int) -> list[tuple[int, int, int, int]]:
    """Which documents the gaps take: runs of (length, rank among documents, rank among gaps, how many).

    ``documents`` and ``gaps`` count those of each length. Gaps of over ``least`` tokens take
    part, the shortest first. Each takes the longest document left that fits, or several, if
    it holds several of the longest there are. Ranks count from 0 within all documents, or
    gaps, in ascending order of length; of equal documents the last ones go first.
    """
    longest = int(np.flatnonzero(documents)[-1])
    first_document = np.cumsum(documents) - documents
    first_gap = np.cumsum(gaps) - gaps
    open_gaps = [g for g in np.flatnonzero(gaps).tolist() if g > least]
    # a gap for several documents offers an equal room to each of them
    rooms = sorted((g // max(1, g // longest), g) for g in open_gaps)
    waiting: list[list[int]] = []
    runs, length = [], least
    for room, gap in rooms:
        while length < min(room, longest):
            length += 1
            if documents[length]:
                waiting.append([length, int(documents[length])])
        for _ in range(max(1, gap // longest)):
            taken, all_ = 0, int(gaps[gap])
            while taken < all_ and waiting:
                size, left = waiting[-1]
                n = min(left, all_ - taken)
                runs.append((size, int(first_document[size]) + left - n, int(first_gap[gap]) + taken, n))
                taken += n
                waiting[-1][1] -= n
                if n == left:
                    waiting.pop()
    return runs


def filled(runs: list[tuple[int, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that the gaps receive: ``used[i]`` each from rank ``starts[i]`` on."""
    steps = np.array([(0, 0)] + [x for size, _, gap, n in runs for x in ((gap, size), (gap + n, -size))], np.int64)
    starts, which = np.unique(steps[:, 0], return_inverse=True)
    return starts, np.cumsum(np.bincount(which, steps[:, 1])).astype(np.int64)


def shrunk(gaps: np.ndarray, starts: np.ndarray, used: np.ndarray) -> np.ndarray:
    """The number of gaps of each length after a sweep that :func:`filled` describes."""
    ends = np.cumsum(gaps)
    edges = np.unique(np.concatenate([starts, ends - gaps]))
    edges = edges[edges < ends[-1]]
    before = np.searchsorted(ends, edges, "right")
    after = before - used[np.searchsorted(starts, edges, "right") - 1]
    return np.bincount(after, np.diff(np.append(edges, ends[-1])), len(gaps)).astype(np.int64)


def step_function(starts: np.ndarray, values: np.ndarray, slope: int = 0) -> Callable[[Column], Column]:
    """A column function: the value of the last start at or before x, plus ``slope`` times the distance from it."""

    @F.arrow_udf("bigint")
    def at(x: pa.Array) -> pa.Array:
        x = x.to_numpy(zero_copy_only=False)
        i = np.searchsorted(starts, x, "right") - 1
        return pa.array(values[i] + slope * (x - starts[i]), pa.int64())

    return at


def pack(df: DataFrame, size: str = "length", length: int = LENGTH) -> DataFrame:
    """``df`` with ``sequence_id`` and ``offset``: the place of each row in sequences of ``length``.

    ``size`` holds whole numbers from 1 to ``length``. Rows of a sequence follow each other
    without gaps, from offset 0. An empty table stays empty. All columns of ``df`` pass
    through three shuffles, so join long ones afterwards. Columns of the input named like
    an added one are replaced.
    """
    own = [c for c in df.columns if c not in ("sequence_id", "offset")]
    sized = df.select(*own, F.col(size).cast("long").alias("__size"), F.monotonically_increasing_id().alias("__tie"))
    rows = in_order(stored(sized, "pieces"), "__size", "__tie", "documents-by-length")
    found = {r["__size"]: r["n"] for r in rows.groupBy("__size").agg(F.count(F.lit(1)).alias("n")).collect()}
    if found and (None in found or not 1 <= min(found) <= max(found) <= length):
        raise ValueError(f"{size} must lie between 1 and {length}")
    total = np.zeros(length + 1, np.int64)
    total[list(found)] = list(found.values())
    first_place = np.cumsum(total) - total

    # no two documents of over half a sequence fit together: each opens its own
    half, opened = length // 2, int(total.sum())
    alone = F.col("__size") > half
    gaps = rows.where(alone).select(F.col("__place").alias("__sequence"), (length - F.col("__size")).alias("__gap"))
    left, room = total.copy(), np.zeros(length + 1, np.int64)
    left[half + 1 :] = 0
    room[: length - half] = total[half + 1 :][::-1]

    placed, orders = [], []  # runs of all sweeps, and the gaps as each sweep found them
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        fit = length // longest
        least = length // (fit + 1) if fit < MANY else longest // 8
        runs = sweep(left, room, least)
        waiting = left[least + 1 :].sum()
        if sum(n for *_, n in runs) < 0.05 * waiting:  # hardly any gap is left for these
            tokens = int((left * np.arange(length + 1))[least + 1 :].sum())
            new = -(-int(waiting) // fit) if fit < MANY else max(1, tokens // length)
            more = df.sparkSession.range(opened, opened + new).select(
                F.col("id").alias("__sequence"), F.lit(length).cast("long").alias("__gap")
            )
            gaps, opened, room[length] = gaps.unionByName(more), opened + new, room[length] + new
            runs = sweep(left, room, least)
        number = len(orders)
        gaps = in_order(gaps, "__gap", "__sequence", "gaps")
        orders.append(gaps.select(F.lit(number).alias("__sweep"), F.col("__place").alias("__to"), "__sequence"))
        ranks = np.cumsum(left) - left  # of the documents left; places count all documents
        for tokens, document, gap, n in runs:
            placed.append((int(first_place[tokens] + document - ranks[tokens]), number, gap, n))
        for tokens, *_, n in runs:
            left[tokens] -= n
        starts, used = filled(runs)
        room = shrunk(room, starts, used)
        gaps = gaps.select("__sequence", (F.col("__gap") - step_function(starts, used)(F.col("__place"))).alias("__gap"))
        if left.any():  # gaps below the shortest document are of no more use
            shortest = int(np.flatnonzero(left)[0])
            gaps, room[:shortest] = gaps.where(F.col("__gap") >= shortest), 0

    result = rows.where(alone).withColumn("__sequence", F.col("__place"))
    if placed:
        first, number, gap, _ = np.array(sorted(placed), np.int64).T
        others = rows.where(~alone).select(
            "*",
            step_function(first, number)(F.col("__place")).cast("int").alias("__sweep"),
            step_function(first, gap, 1)(F.col("__place")).alias("__to"),
        )
        found = orders[0]
        for order in orders[1:]:
            found = found.unionByName(order)
        result = result.unionByName(others.join(found, ["__sweep", "__to"]).select(*result.columns))
    before = Window.partitionBy("__sequence").orderBy("__place").rowsBetween(Window.unboundedPreceding, -1)
    return result.select(
        *own, F.col("__sequence").alias("sequence_id"), F.coalesce(F.sum("__size").over(before), F.lit(0)).cast("long").alias("offset")
    )


def sequences(packed: DataFrame, ids: str = "ids") -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``length`` and ``ids``, the tokens of all their pieces in turn.

    ``packed`` is what :func:`pack` gives for :func:`token_pieces`. A sequence has a bounded number of tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(ids).alias("ids"))))
    joined = F.aggregate(F.col("parts"), F.lit(b""), lambda all_, part: F.concat(all_, part.ids))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", (F.octet_length(joined) / 4).cast("long").alias("length"), joined.alias("ids")
    )
