"""The corpus operators over the tables of a data folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decontaminate import benchmark_leaks
from tallyhouse.llm.hamming_search import nearest_codes, sign_code
from tallyhouse.llm.hilbert_shards import curve_shards
from tallyhouse.llm.licences import licence_notices
from tallyhouse.llm.line_dedup import drop_repeated_lines, text_digest
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.pseudonyms import pseudonymise
from tallyhouse.llm.rule_classifier import score_quality
from tallyhouse.llm.tables import read
from tallyhouse.llm.tensored_minhash import near_duplicate_components
from tallyhouse.llm.whitening import whiten

SHARDS = 16
# Embeddings are whitened in fixed point: so many steps to one, and what is added to make them positive.
STEPS, OFFSET = 64, 1_000_000


def rank_file() -> str:
    """The rank file of the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the digest of what stays without lines that repeat in three documents."""
    kept = drop_repeated_lines(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", text_digest("text").alias("kept_sha256"))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return benchmark_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of every twentieth embedding among all."""
    codes = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code"))
    return nearest_codes(codes, codes.where(F.col("id") % 20 == 0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    scored = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", "predicted")


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by pseudonyms under an example key."""
    return pseudonymise(read(spark, folder, "documents"), "example key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return pack_documents(read(spark, folder, "documents"), rank_file())


def curve_sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with equally many documents in each."""
    docs = read(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        "lang",
        "source",
    )
    dimensions = [F.col("lang"), F.col("source"), F.col("size")]
    sharded = curve_shards(docs, dimensions, SHARDS, ["size", "text_crc32", "doc_id"])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def licences_found(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices of every document."""
    return licence_notices(read(spark, folder, "documents"))


def minhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, by two-word shingles."""
    return near_duplicate_components(read(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The leading whitened components of every embedding whose entries are all finite numbers."""
    entries = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform(entries, lambda c: F.floor(c * STEPS) + OFFSET)
    vectors = read(spark, folder, "embeddings").where(F.col("embedding").isNotNull() & finite)
    return whiten(vectors.select("vec_id", steps.alias("steps")), "vec_id", "steps")
