"""Documents to training tokens: drop texts in no language, drop near-duplicates, mix, encode.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Its result is written to the
shared checkpoint folder, and the next stage reads it from there, so a lost executor or a stopped run
costs no finished stage's work. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epicohort.llm.byte_bpe import encode
from epicohort.llm.language import UNKNOWN, held_out, identify_language, language_profiles
from epicohort.llm.mixing import mix_sources
from epicohort.llm.near_duplicates import near_duplicates
from epicohort.llm.queries import tokenizer_file
from epicohort.llm.tables import read_table, saved

#: Documents that share this much of their word runs, in per cent, are near-duplicates.
ALIKE = 80


def _set_aside(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` with its columns of these names, which an operator adds, under other ones."""
    return docs.withColumnsRenamed({name: f"_input_{name}" for name in names if name in docs.columns})


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` alone, also those that were set aside."""
    return found.select([F.col(f"_input_{c}" if f"_input_{c}" in found.columns else c).alias(c) for c in docs.columns])


def in_a_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are in some language, and label those without a label.

    Documents without letters, as without text, are in none. Where no labels can be learnt from, the
    others stay as they are.
    """
    known = language_profiles(docs.where(~held_out()))
    if not known:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(_set_aside(docs, "lang_pred", "score"), known).where(F.col("lang_pred") != UNKNOWN)
    return _restored(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the least id.

    Rows that repeat an id are one document: the one with the least digest of its text stays. Of rows without an id,
    one of each text stays.
    """
    kept = near_duplicates(docs, percent=ALIKE).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    again = docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("_again"))
    docs_kept = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    same = F.col("doc_id").eqNullSafe(F.col("_again"))
    digest = F.sha2(F.col("text").cast("binary"), 256)
    firsts = docs_kept.join(again, same, "left_semi").groupBy("doc_id", F.when(F.col("doc_id").isNull(), digest)).agg(F.min_by(F.struct(*docs.columns), F.struct(digest)).alias("_first"))
    return docs_kept.join(again, same, "left_anti").unionByName(firsts.select("_first.*"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that sources have their target weights; some are taken more than once."""
    mixed = mix_sources(_set_aside(docs, "size", "source_size", "target", "copies")).where("copies > 0")
    return _restored(mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs)


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document that the mix took, as often as it took it."""
    return encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language identification", in_a_language),
    ("near-duplicates", one_of_each_group),
    ("mixing sources", mixed_to_weights),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
