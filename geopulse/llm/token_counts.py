"""Token counts through a cache keyed by the digests of text and tokenizer.

Counting tokens is the dearest step over a corpus that grows by additions. The
counts of earlier texts are therefore looked up; only distinct texts that the
cache lacks are encoded, and their counts are added to it. A changed tokenizer
file has another digest and never meets old counts.

Byte-level tokenizers never join a word with the white space after it. For these,
a worker has the tokenizer encode each distinct word once and adds up the counts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.common import text_of
from geopulse.operators.joins import join_on_hot_keys

SCHEMA = "text_digest string, tokenizer_digest string, n_tokens long"
#: White space in Unicode, as byte-level tokenizers split at it.
SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space followed by a word.
WORD = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
WORD_START = re.compile(f"(?<=[^{SPACES}])[{SPACES}]")
#: Characters of a text that are split at a time, and of words that a worker remembers.
SPLIT, REMEMBERED = 1 << 20, 1 << 24


class TokenCounter:
    """Counts tokens as the tokenizer of a JSON file gives them, without truncation or padding."""

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(content)
        split = spec["pre_tokenizer"] or {}
        self.by_word = (
            split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
            and spec["normalizer"] is None
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"])
        )
        self.known: dict[str, int] = {}
        self.size = 0

    def encoded(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        if not self.by_word:
            return self.encoded(texts)
        totals = [0] * len(texts)
        part: list[tuple[int, list[str]]] = []
        size = 0
        for i, text in enumerate(texts):
            start = 0
            while start < len(text):
                cut = WORD_START.search(text, start + SPLIT)
                end = cut.start() if cut else len(text)
                part.append((i, WORD.findall(text, start, end)))
                size += end - start
                start = end
                if size > SPLIT:
                    self.add_up(part, totals)
                    part, size = [], 0
        self.add_up(part, totals)
        return totals

    def add_up(self, part: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if self.size > REMEMBERED:
            self.known.clear()
            self.size = 0
        new = [w for w in set(chain.from_iterable(words for _, words in part)) if w not in self.known]
        self.known.update(zip(new, self.encoded(new)))
        self.size += sum(map(len, new))
        for i, words in part:
            totals[i] += sum(map(self.known.__getitem__, words))


@cache
def counter(content: bytes) -> TokenCounter:
    """The counter, made once in each Python worker."""
    return TokenCounter(content)


def read_cache(df: DataFrame, path: str) -> DataFrame:
    """The cache at ``path``; one that does not exist yet is empty."""
    spark = df.sparkSession
    try:
        return spark.read.schema(SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)


def count_tokens(df: DataFrame, tokenizer_file: str, cache_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``: tokens of each text, without added special tokens.

    ``cache_path`` is a folder that all executors share; it is made if missing and
    only ever added to. Texts are compared unchanged, as white space and case
    count for tokens. Null and empty texts have 0 tokens. A column of that name is
    replaced.
    """
    content = Path(tokenizer_file).read_bytes()
    version = hashlib.sha256(content).hexdigest()

    def stored_counts() -> DataFrame:
        own = read_cache(df, cache_path).where(F.col("tokenizer_digest") == version)
        return own.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may add the same text

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(content)
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                counts = pa.array(own.count(part["text"].to_pylist()), pa.int64())
                found = [part["text_digest"], pa.array([version] * len(part)), counts]
                yield pa.RecordBatch.from_arrays(found, ["text_digest", "tokenizer_digest", "n_tokens"])

    keyed = df.select(text_of(text).alias("text")).withColumn("text_digest", F.sha2(F.col("text").cast("binary"), 256))
    # copies are put together where they are read, so a frequent text meets the cache once
    missing = keyed.groupBy("text_digest").agg(F.first("text").alias("text")).join(stored_counts(), "text_digest", "left_anti")
    missing.mapInArrow(encode, SCHEMA).write.mode("append").parquet(cache_path)
    rows = df.drop("n_tokens").withColumn("__digest", F.sha2(text_of(text).cast("binary"), 256))
    return join_on_hot_keys(rows, stored_counts().withColumnRenamed("text_digest", "__digest"), ["__digest"], "left").drop("__digest")
