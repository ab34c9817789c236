"""Encode whole texts to token ids and decode the ids again."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from cartlens.llm import batches, bpe


def encoded(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and the text's ids as little-endian unsigned 32-bit integers (none for a null or empty text)."""

    def make():
        encoder = bpe.forced_cut_encoder(tokenizer)

        def each(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"], "ids": encoder.encode(batch["text"].to_pylist())}

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    return batches.map_slices(docs.select("doc_id", "text"), make, f"doc_id {kind}, ids binary")


def decoded(ids: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and the text of its ids; a null id list gives an empty text."""

    def make():
        encoder = bpe.forced_cut_encoder(tokenizer)

        def each(batch: pa.RecordBatch) -> dict:
            return {"doc_id": batch["doc_id"], "text": [encoder.decode(i or b"") for i in batch["ids"].to_pylist()]}

        return each

    kind = ids.schema["doc_id"].dataType.simpleString()
    return batches.map_slices(ids.select("doc_id", "ids"), make, f"doc_id {kind}, text string", "ids")


def round_trip_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text and return digests of both steps.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8).  A null text counts as empty; equal
    rows are kept; other columns of ``docs`` are ignored.
    """

    def make():
        encoder = bpe.forced_cut_encoder(tokenizer)

        def digest(text: str) -> str:
            return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()

        def each(batch: pa.RecordBatch) -> dict:
            ids = encoder.encode(batch["text"].to_pylist())
            return {
                "doc_id": batch["doc_id"],
                "n_tokens": [len(i) // 4 for i in ids],
                "ids_sha256": [digest(encoder.listed(i)) for i in ids],
                "decoded_sha256": [digest(encoder.decode(i)) for i in ids],
            }

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return batches.map_slices(docs.select("doc_id", "text"), make, schema)
