"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_root) and returns what it keeps with the columns of
``documents``; the last returns the packed pieces.  :func:`run` writes every stage's result
as Parquet under the cluster's shared folder and starts the next stage from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens import runtime
from cartlens.llm import bpe, language, near_copies, packing, quality


def quality_rules(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that fail the text measures or are unlike the trusted part of the corpus."""
    return quality.keep_good(docs, spark.read.parquet(f"{tables_root}/labels.parquet"))


def known_language(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents without a language and fill in missing languages."""
    return language.keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles agree to 80 percent."""
    return near_copies.keep_one_of_each(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, bpe.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("language", known_language),
    ("near copies", one_of_each),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the last one's result."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    for name, stage in STAGES:
        path = runtime.new_work_dir(spark, f"pipeline-{name.replace(' ', '-')}")
        stage(spark, docs, tables_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
