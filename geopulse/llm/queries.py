"""The corpus operators over the tables of a folder; each function takes (spark, folder)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.exact_dedup import mark_copies
from geopulse.llm.language_id import identify_language, learn_languages
from geopulse.llm.mixing import plan_mix
from geopulse.llm.near_dedup import mark_near_copies
from geopulse.llm.packing import pack, token_pieces
from geopulse.llm.personal_data import ALWAYS, KINDS, find_personal_data
from geopulse.llm.pieces import decode_texts, encode_texts
from geopulse.llm.quality import mark_quality, trusted_sample
from geopulse.llm.ranking import rank_documents
from geopulse.llm.repeated_text import remove_repeated_text
from geopulse.llm.token_counts import count_tokens
from geopulse.llm.web_archive import capture_index, read_captures, write_archives
from geopulse.llm.whitening import fit_whitening, whiten
from geopulse.sources.workspace import shared_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat another one's text, and which row of each text stays."""
    return mark_copies(documents(spark, folder)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return mark_near_copies(documents(spark, folder))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from every document."""
    return plan_mix(documents(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, likelihood score and verdict for every document."""
    marked = mark_quality(documents(spark, folder), trusted_sample(labels(spark, folder)), groups=("lang", "source"))
    return marked.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded into pieces and decoded again."""
    model = piece_model()
    decoded = decode_texts(encode_texts(documents(spark, folder).select("doc_id", "text"), model), model)
    return decoded.select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_pieces"),
        F.xxhash64("pieces").alias("pieces_digest"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of each kind and the places of all spans."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text"))
    spans = F.col("personal_data")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def joined(column: Column) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(joined(F.filter(spans, lambda s: s.kind.isin(*ALWAYS))).cast("binary"), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back, as one ordered capture index.

    The pages carry no capture time; their number stands in for it, in seconds.
    """
    path = f"{shared_dir(spark)}/llm/archives-{uuid.uuid4().hex}"
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    write_archives(pages, path, F.timestamp_seconds("page_id"))
    return capture_index(read_captures(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512.

    Each call starts a cache of its own, so that the result rests on these
    documents alone; a job that runs again passes the path of its cache to
    :func:`~geopulse.llm.token_counts.count_tokens`.
    """
    cache = f"{shared_dir(spark)}/llm/token-counts-{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(documents(spark, folder), tokenizer, cache).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the bytes of strings that occur elsewhere too."""
    cut = remove_repeated_text(documents(spark, folder).select("doc_id", "text"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept_bytes")).alias("n_removed"),
        "n_spans",
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    docs = documents(spark, folder).select("doc_id", "text", "lang").withColumn("held_out", fold == 0)
    languages, weights = learn_languages(docs.where("NOT held_out"))
    return identify_language(docs, languages, weights).select("doc_id", "held_out", "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(documents(spark, folder), tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, one row each."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit_whitening(embeddings)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not fitted.explained:
        return spark.createDataFrame([], columns)
    explained = F.array(*map(F.lit, fitted.explained))
    return whiten(embeddings, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def search_results(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
