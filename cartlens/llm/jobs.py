"""Each operator applied to its whole table: ``job(spark, tables_root) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartlens import runtime
from cartlens.llm import (
    bpe,
    encoding,
    fingerprint,
    language,
    licences,
    main_text,
    near_copies,
    packing,
    phrases,
    quality,
    token_totals,
    tokenfile,
    warc,
)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 word-vocabulary tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), bpe.tokenizer_file("word_bpe_49k.json"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded, with digests of its ids and of the decoded text."""
    return encoding.round_trip_digests(_table(spark, root, "documents"), bpe.tokenizer_file("byte_bpe_50k.json"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token-id files, then listed from those files."""
    path = runtime.new_work_dir(spark, "token-files")
    tokenfile.write_token_files(_table(spark, root, "documents"), bpe.tokenizer_file("byte_bpe_50k.json"), path)
    return tokenfile.read_documents(spark, path)


def document_token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, from a new store."""
    store = token_totals.TokenTotals(spark, runtime.new_work_dir(spark, "token-totals"))
    tokenizer = bpe.tokenizer_file("byte_bpe_50k.json")
    store.commit(0, token_totals.count_tokens(_table(spark, root, "documents"), tokenizer, "byte_bpe_50k"))
    return store.totals()


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge(_table(spark, root, "documents"), _table(spark, root, "labels"))


def scan_licences(spark: SparkSession, root: str) -> DataFrame:
    """Documents that are a known licence text or state a known licence in a line."""
    return licences.scan(_table(spark, root, "documents"), licences.known_licences(spark))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives, then listed from those archives."""
    path = runtime.new_work_dir(spark, "archives")
    warc.write_archives(_table(spark, root, "pages"), path)
    return warc.read_pages(spark, path)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return language.identify(_table(spark, root, "documents"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of a copy edited with its neighbour's text."""
    return fingerprint.compare_with_next(_table(spark, root, "documents"))


def group_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by links between sets of three-word shingles that agree to 90 percent."""
    return near_copies.groups_of_copies(_table(spark, root, "documents"), near_copies.Rule(words=3, percent=90))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, root, "pages"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together most firmly."""
    return phrases.collocations(_table(spark, root, "documents"))
