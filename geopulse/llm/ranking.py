"""Ranked lexical search: the best documents for each of many search items, scored exactly.

The terms of the items form a vocabulary; documents keep only how often they use its
terms. Scores are then products of dense matrices: a tile of documents times a tile
of the vocabulary holds what each term adds for each document, a tile of the
vocabulary times the items holds the terms' weights. All these are whole numbers, and
a tile of the vocabulary is so narrow that no sum reaches 2 to the power of 53. The
products are therefore exact in floating point, and sums over tiles are whole again.
Each tile of documents passes on its best ones only, equal scores by their key.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.common import stored, text_of

#: Documents and terms of a tile.
DOCUMENTS, TERMS = 1024, 2048
#: Items that are searched together, about; each such block reads the documents once.
ITEMS = 512
#: What a term adds to a score, before its weight, is below this.
MOST_IMPACT = 1_000_000

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are lower-cased.
_SPLIT = bytes(
    b if b > 127 or 48 <= b < 58 or 97 <= b < 123 else b + 32 if 65 <= b < 91 else 32 for b in range(256)
)


def terms(text: str) -> list[bytes]:
    """The terms of a text in turn, in UTF-8."""
    return text.encode().translate(_SPLIT).split()


def weight(documents: int, having: int) -> int:
    """How much a term counts that ``having`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * having + 1)))


def with_term_counts(df: DataFrame, vocabulary: dict[bytes, int], text: str, key: str) -> DataFrame:
    """``key``, ``n`` (terms of the document), and the numbers and counts of those in ``vocabulary``."""
    kind = df.select(F.col(key).alias("key")).schema["key"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for batch in batches:
            sizes, found, times, ends = [], [], [], [0]
            for text in batch["text"]:
                words = terms(text.as_py())
                own = Counter(map(number, words))
                own.pop(None, None)
                sizes.append(len(words))
                found.extend(own.keys())
                times.extend(own.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(sizes, pa.int64()), *lists], ["key", "n", "terms", "counts"])

    rows = df.select(F.col(key).alias("key"), text_of(text).alias("text"))
    return rows.mapInArrow(count, f"key {kind}, n long, terms array<int>, counts array<int>")


def best_of_tile(scores: np.ndarray, least: np.ndarray, most: int) -> np.ndarray:
    """Which of ``scores`` (documents by items) are among the ``most`` best of their item, earlier rows first among equals.

    Scores below ``least`` and 0 don't count.
    """
    good = (scores >= least) & (scores > 0)
    if len(scores) > most:
        last = np.partition(scores, -most, axis=0)[-most]
        above, equal = scores > last, scores == last
        good &= above | equal & (np.cumsum(equal, axis=0) <= most - above.sum(axis=0))
    return good


def search_block(docs: DataFrame, items: dict, most: int, text: str, key: str) -> DataFrame | None:
    """The best documents for ``items`` (terms of each), as ``number`` of the item, ``key`` and ``score``."""
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    if not vocabulary:
        return None
    counted = stored(with_term_counts(docs, vocabulary, text, key), "term-counts")
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not n_docs:
        return None
    weights = np.full(len(vocabulary), weight(n_docs, 0))
    for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect():
        weights[r["term"]] = weight(n_docs, r["n"])
    pairs = sorted((vocabulary[t], i) for i, own in enumerate(items.values()) for t in own)
    asked, of_item = np.array(pairs).T
    width = min(TERMS, (1 << 53) // (MOST_IMPACT * max(1, int(weights.max()))))
    n_items = len(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = np.zeros(n_items, np.int64)  # what the last of the best has scored so far
        for batch in batches:
            for start in range(0, len(batch), DOCUMENTS):
                tile = batch.slice(start, DOCUMENTS)
                tile = tile.take(pc.sort_indices(tile["key"]))
                scores = score(tile)
                good = best_of_tile(scores, least, most)
                if len(scores) >= most:
                    least = np.maximum(least, np.partition(scores, -most, axis=0)[-most])
                row, item = np.nonzero(good)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(item, pa.int32()), tile["key"].take(pa.array(row)), pa.array(scores[row, item], pa.int64())],
                    ["number", "key", "score"],
                )

    def score(tile: pa.RecordBatch) -> np.ndarray:
        lists = tile["terms"]
        row = np.repeat(np.arange(len(tile)), np.diff(lists.offsets.to_numpy()))
        term, times = lists.flatten().to_numpy(), tile["counts"].flatten().to_numpy().astype(np.int64)
        length = 10 + 90 * tile["n"].to_numpy() * n_docs // n_terms
        impact = 1_000_000_000 * times // (1000 * times + 8 * length[row])
        scores = np.zeros((len(tile), n_items), np.int64)
        for first in range(0, len(weights), width):
            here = (term >= first) & (term < first + width)
            impacts = np.zeros((len(tile), width))
            impacts[row[here], term[here] - first] = impact[here]
            a, b = np.searchsorted(asked, [first, first + width])
            weighed = np.zeros((width, n_items))
            weighed[asked[a:b] - first, of_item[a:b]] = weights[asked[a:b]]
            scores += (impacts @ weighed).astype(np.int64)
        return scores

    kind = counted.schema["key"].dataType.simpleString()
    return counted.mapInArrow(search, f"number int, key {kind}, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    most: int = 10,
    text: str = "text",
    key: str = "doc_id",
    item_text: str = "text",
    item_key: str = "item_id",
) -> DataFrame:
    """The ``most`` best documents for each item: ``item_key``, ``rank`` (from 1), ``key`` and ``score``.

    A score adds up the weights of the item's terms, each once, times what the term's
    frequency in the document counts for; see :func:`weight`. Documents that score 0 are left
    out, and equal scores go by ``key``. Null texts and texts without terms match nothing.
    Items with equal keys, nulls too, are one item with the terms of all of them. Items are
    read in blocks of about ``ITEMS``, so their number is not bound by memory.
    """
    spark = docs.sparkSession
    blocks = -(-items.select(item_key).distinct().count() // ITEMS)
    block = F.pmod(F.xxhash64(item_key), F.lit(blocks)) if blocks > 1 else F.lit(0)
    names = items.select(F.col(item_key).alias(item_key)).schema
    order = Window.partitionBy("number").orderBy(F.desc("score"), "key")
    result = None
    for i in range(blocks):
        own: dict = {}
        for name, words in items.where(block == i).select(item_key, item_text).collect():
            own.setdefault(name, set()).update(terms(words or ""))
        found = search_block(docs, own, most, text, key)
        if found is None:
            continue
        named = spark.createDataFrame([(n, name) for n, name in enumerate(own)], f"number int, item {names[0].dataType.simpleString()}")
        best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        part = best.join(F.broadcast(named), "number").select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")
        result = part if result is None else result.unionByName(part)
    if result is None:
        kind = docs.select(key).schema[0].dataType.simpleString()
        return spark.createDataFrame([], f"`{item_key}` {names[0].dataType.simpleString()}, rank int, `{key}` {kind}, score long")
    return result
