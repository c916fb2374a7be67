"""Corpus jobs over a folder of Parquet tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each job takes ``(spark, tables_dir)`` and returns the result as a DataFrame; what it computes is
documented on the operator that it applies. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicohort.llm.byte_bpe import decode, encode
from epicohort.llm.embedding_links import embedding_links
from epicohort.llm.language import held_out, identify_language, language_profiles
from epicohort.llm.license_scan import license_notices
from epicohort.llm.main_text import main_text
from epicohort.llm.mixing import mix_sources
from epicohort.llm.near_duplicates import near_duplicates
from epicohort.llm.resampling import importance_resampling
from epicohort.llm.tables import read_table
from epicohort.llm.token_counts import prefix_token_counts
from epicohort.llm.toxicity import toxicity
from epicohort.llm.warc import read_warc, write_warc
from epicohort.llm.whitening import whitened_components
from epicohort.sources.sinks import shared_dir

#: Tokens of the context window that texts are checked against.
CONTEXT_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    counts = prefix_token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is never learnt from."""
    docs = read_table(spark, tables_dir, "documents")
    known = language_profiles(docs.where(~held_out()))
    found = identify_language(docs.select("doc_id", "text"), known)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    found = decode(encode(read_table(spark, tables_dir, "documents"), ranks), ranks)
    return found.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which one of each group stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return license_notices(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records that are read back."""
    folder = shared_dir(spark, "epicohort", "llm", f"warc-{uuid.uuid4().hex}")
    write_warc(read_table(spark, tables_dir, "pages"), folder, date="2025-01-01T00:00:00Z")
    return read_warc(spark, folder).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return embedding_links(read_table(spark, tables_dir, "embeddings"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents, and a tenth of them drawn so that their words resemble the benchmark's."""
    target = read_table(spark, tables_dir, "benchmark")
    return importance_resampling(read_table(spark, tables_dir, "documents"), target, per_cent=10, seed=2024)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest components of every embedding, with variance 1."""
    found = whitened_components(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic; labels of a fifth of them are never learnt from."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    found = toxicity(read_table(spark, tables_dir, "documents"), labels)
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
