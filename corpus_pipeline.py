"""From raw documents to training tokens: junk and repetition out, sources in balance, text encoded.

Each stage reads what the stage before it kept, as a written table, so a lost executor or a failed
stage costs that stage at most. Decisions are joined to documents by a key of the row, as ids may be
missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdock.llm import bpe, lines, mixing, quality, simhash
from salesdock.llm.queries import table, tokenizer_definition
from salesdock.session import materialize, scratch_path

ROW = "corpus_row"


def number_rows(docs: DataFrame) -> DataFrame:
    """`docs` with a key per row, written so that every later read sees the same keys."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "corpus")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    rows = number_rows(docs)
    judged = quality.classify(rows, table(spark, sf_dir, "labels"), carry=(ROW,))
    return rows.join(judged.where("accepted").select(ROW), ROW, "left_semi").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one; those left without text go."""
    # Columns that have the names of counts of lines step aside meanwhile.
    renamed = {c: f"corpus_{c}" for c in docs.columns if c.lower() in ("n_lines", "n_removed")}
    cleaned = lines.remove_repeated_lines(docs.withColumnsRenamed(renamed))
    kept = cleaned.where((F.col("n_removed") == 0) | (F.trim("text") != "")).drop("n_lines", "n_removed")
    kept = kept.withColumnsRenamed({new: old for old, new in renamed.items()})
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id, if any has one."""
    rows = number_rows(docs)
    groups = simhash.near_duplicates(rows, ROW).join(rows.select(ROW, "doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias(ROW)
    return rows.join(groups.groupBy("component_id").agg(first).select(ROW), ROW, "left_semi").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the target mixture, repeated as often as it reads them."""
    rows = number_rows(docs)
    mixed = mixing.mix(mixing.measure(rows), carry=(ROW,))
    times = F.explode(F.sequence(F.lit(1), F.col("epochs"))).alias("corpus_epoch")
    return rows.join(mixed.select(ROW, times), ROW).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the token ids of their text."""
    return bpe.encode(docs, tokenizer_definition())


STAGES = [
    ("quality", keep_good_documents),
    ("lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("mixture", balance_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
