"""From raw documents to token ids: the stages a training corpus goes through, in order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import byte_bpe, decontamination, language, personal_data, simhash
from shelfwise.llm.stored import stored


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` that tells rows apart where ids are missing or repeated; stored, so that it stays the same."""
    return stored(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed_documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised; texts without a letter go."""
    found = language.identify(docs, language.fit(docs.where(~language.held_out())))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near-duplicates, one row: that with the smallest id, or any if none has an id."""
    keyed = with_row_keys(docs)
    groups = simhash.near_duplicates(keyed, "row_key").join(keyed.select("row_key", "doc_id"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of ``benchmark``."""
    keyed = with_row_keys(docs)
    leaks = decontamination.find_leaks(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), "row_key")
    return keyed.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document, with personal data replaced by its kind."""
    return personal_data.redact(docs, personal_data.fit(docs)).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids (little-endian unsigned 32-bit integers)."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_bpe", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``documents``, each to the stored result of the one before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
