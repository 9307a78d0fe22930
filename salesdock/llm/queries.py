"""The operators applied to whole tables, as jobs of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, impacts, infill, lines, mixing, ngrams, packing, pivots, quality, secrets, simhash


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_definition() -> str:
    """The byte-level tokenizer of the folder that TOKENIZER_DIR names."""
    return bpe.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's probability under a language model that learns from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = ngrams.score_texts(table(spark, source_dir, "documents"), ~held_out)
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality of every document, given its text, its source and its language there."""
    return quality.classify(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"))


def distinct_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat another one."""
    return lines.remove_repeated_lines(table(spark, source_dir, "documents"))


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is read in a mixture of the target weights."""
    return mixing.mix(mixing.measure(table(spark, source_dir, "documents")))


def search_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches by quantised inner product for every twentieth vector."""
    return impacts.top_k(table(spark, source_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate embeddings, at a cosine of 0.9 or more."""
    return pivots.near_duplicates(table(spark, source_dir, "embeddings"))


def simhash_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate documents by the SimHash of their three-word shingles."""
    found = simhash.near_duplicates(table(spark, source_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("simhash")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.digests(table(spark, source_dir, "documents"), tokenizer_definition())


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, counted by known shape and listed with their positions."""
    return secrets.summarize(secrets.find_secrets(table(spark, source_dir, "documents")))


def infill_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document is rearranged for infilling, with digests of the result and of the text restored from it."""
    moved = infill.rearrange(table(spark, source_dir, "documents").select("doc_id", "text")).drop("text")
    return infill.restore(moved).select(
        "doc_id",
        F.col("n_lines").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("rearranged", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the tokens of every document go in sequences of 1024."""
    pieces = packing.cut(table(spark, source_dir, "documents"), tokenizer_definition())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
