"""Token-id files: one array of ids after another, with Elias-Fano coded document boundaries.

A file holds blocks, each followed by a line break (Spark's text writer puts it there;
the reader skips it).  A block is

* a header of eight little-endian 64-bit integers: magic, block number, documents, tokens,
  bytes per id, documents without an id, first document id, length of the block in bytes;
* the ends of the documents in the id array, Elias-Fano coded;
* the document ids less the first one, Elias-Fano coded;
* the ids, two bytes each where the vocabulary allows it, else four.

Block numbers grow with the document ids over all files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm import batches, bpe

MAGIC = int.from_bytes(b"EFTOKENS", "little")
HEADER = np.dtype("<i8")
#: Tokens after which a block ends; a longer document has a block to itself.
BLOCK_TOKENS = 2 << 20
BLOCKS_PER_FILE = 8
SAMPLE = 512


class EliasFano:
    """Ascending non-negative integers in about 2 + log2(universe / count) bits each.

    The low bits lie side by side; the high bits are the positions of the ones in a bit
    vector.  ``select`` finds single values through the position of every 512th one.
    """

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray):
        self.count, self.width, self.low, self.high = count, width, low, high
        self._samples: np.ndarray | None = None

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        bits = np.zeros(int(ones[-1]) + 1 if count else 0, np.uint8)
        bits[ones] = 1
        return cls(count, width, low, np.packbits(bits, bitorder="little"))

    def tobytes(self) -> bytes:
        head = np.array([self.count, self.width, len(self.low), len(self.high)], HEADER)
        return head.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, data: memoryview, at: int) -> tuple[EliasFano, int]:
        """The structure that starts at ``at``, and where it ends."""
        count, width, low, high = np.frombuffer(data, HEADER, 4, at).tolist()
        at += 32
        parts = np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low)
        return cls(count, width, *parts), at + low + high

    def _low(self, first: int, last: int) -> np.ndarray:
        """Low bits of the values first..last-1."""
        a, b = first * self.width, last * self.width
        bits = np.unpackbits(self.low[a // 8 : -(-b // 8)], bitorder="little")[a % 8 :][: b - a]
        return bits.reshape(-1, self.width).astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))

    def all(self) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        low = self._low(0, self.count) if self.width and self.count else 0
        return ((ones - np.arange(self.count)) << self.width) + low

    def select(self, i: int) -> int:
        """The i-th value, read from one stretch of the bit vector."""
        if self._samples is None:
            ones = np.cumsum(np.bitwise_count(self.high), dtype=np.int64)
            self._samples = np.searchsorted(ones, np.arange(0, self.count, SAMPLE), "right")
            self._before = np.concatenate([[0], ones])
        start = int(self._samples[i // SAMPLE])
        seen, width = int(self._before[start]), 64
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[start : start + width], bitorder="little"))
            if len(ones) > i - seen:
                high = start * 8 + int(ones[i - seen]) - i
                return (high << self.width) + (int(self._low(i, i + 1)[0]) if self.width else 0)
            width *= 2


def block(number: int, doc_ids: list[int | None], ids: list[bytes], id_bytes: int) -> bytes:
    """One block of the file format; documents in ascending id order, those without an id first."""
    missing = sum(d is None for d in doc_ids)
    known = np.array(doc_ids[missing:], np.int64)
    first = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(i) // 4 for i in ids])
    index = EliasFano.of(ends).tobytes() + EliasFano.of((known - first).astype(np.uint64)).tobytes()
    body = np.frombuffer(b"".join(ids), bpe.ID).astype(f"<u{id_bytes}").tobytes()
    size = 64 + len(index) + len(body)
    head = np.array([MAGIC, number, len(ids), int(ends[-1]), id_bytes, missing, first, size], HEADER)
    return head.tobytes() + index + body


def read_blocks(data: bytes) -> Iterator[tuple[int, list[int | None], np.ndarray, np.ndarray]]:
    """Of each block in a file: its number, the document ids, their ends and the token ids."""
    at = 0
    while at < len(data):
        magic, number, count, tokens, id_bytes, missing, first, size = np.frombuffer(data, HEADER, 8, at).tolist()
        if magic != MAGIC:
            raise ValueError(f"no token block at byte {at}")
        ends, body = EliasFano.read(data, at + 64)
        known, body = EliasFano.read(data, body)
        ids = np.frombuffer(data, f"<u{id_bytes}", tokens, body)
        yield number, [None] * missing + (known.all() + first).tolist(), ends.all(), ids
        at += size + 1


def write_token_files(docs: DataFrame, tokenizer: str, path: str, block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode ``docs`` (doc_id, text), end each with id 0 and write the ids in ascending doc_id order.

    A null text counts as empty.  Documents without an id come first; equal ids are
    ordered by text.  Spark's text writer stores the blocks as they are and commits each
    task's files at once, so a repeated task leaves no second copy.
    """

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.forced_cut_encoder(tokenizer)
        id_bytes = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else 4
        number = TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        ids: list[bytes] = []
        size = 0

        def full() -> pa.RecordBatch:
            nonlocal number, size
            data = block(number, doc_ids, ids, id_bytes)
            number, size = number + 1, 0
            doc_ids.clear()
            ids.clear()
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["block"])

        for batch in rows:
            for part in batches.slices(batch):
                for doc_id, found in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    ids.append(found + b"\0\0\0\0")
                    size += len(ids[-1]) // 4
                    if size >= block_tokens:
                        yield full()
        if ids:
            yield full()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    blocks = ordered.mapInArrow(run, "block binary").select(F.col("block").cast("string"))
    blocks.write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document of some token files: doc_id, start among all ids, n_tokens and ids_crc32."""

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for data in batch["content"]:
                for number, doc_ids, ends, ids in read_blocks(data.as_buffer()):
                    starts = np.concatenate([[0], ends[:-1]])
                    spans = zip(starts.tolist(), ends.tolist())
                    crc = [zlib.crc32(ids[a:b].astype(bpe.ID).tobytes()) for a, b in spans]
                    columns = [doc_ids, np.full(len(ends), number), starts, ends - starts, crc]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64()) for c in columns], ["doc_id", "block", "at", "n_tokens", "ids_crc32"]
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    found = files.mapInArrow(run, "doc_id long, block long, at long, n_tokens long, ids_crc32 long")
    found = batches.stored(found, "token-documents")
    # One row a block, that is one for about two million tokens.
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = found.groupBy("block").agg(F.sum("n_tokens").alias("tokens"))
    before = blocks.select("block", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    start = (F.col("before") + F.col("at")).alias("start")
    return found.join(before, "block").select("doc_id", start, "n_tokens", "ids_crc32")
