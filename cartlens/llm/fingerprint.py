"""Fingerprints of texts by locally consistent parsing.

A text is parsed into short phrases, the phrases into phrases of phrases, and so on.
Where a phrase starts is decided by deterministic coin tossing on the names around it,
so equal passages get equal phrases wherever they stand, but for a few at their edges.
A phrase's name is a hash of the names in it.  The fingerprint keeps the smallest names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm import batches

LEVELS = 3
KEPT = 64
_MUL = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(4096, 0xD6E8FEB86659FD93, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit names evenly."""
    x = (x ^ (x >> np.uint64(32))) * _MUL
    x = (x ^ (x >> np.uint64(29))) * _MUL
    return x ^ (x >> np.uint64(32))


def _toss(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each name the lowest bit in which it differs from the one before, and its value there."""
    before = np.roll(names, 1)
    before[starts] = ~names[starts]
    differ = names ^ before
    at = np.bitwise_count((differ & -differ) - np.uint64(1)).astype(np.uint64)
    return at * np.uint64(2) + (names >> at & np.uint64(1))


def parse(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next level's phrases, and where each text starts among them.

    ``starts`` are the places in ``names`` at which texts start; none is empty.
    """
    first = np.ones(len(names), bool)  # of each run of equal names
    np.not_equal(names[1:], names[:-1], out=first[1:])
    first[starts] = True
    runs = np.flatnonzero(first)
    length = np.diff(np.append(runs, len(names))).astype(np.uint64)
    names = np.where(length > 1, mix(names[runs] + length * _MUL), names[runs])
    starts = np.searchsorted(runs, starts)
    label = _toss(_toss(_toss(names, starts), starts), starts)
    lowest = np.zeros(len(names), bool)
    lowest[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] <= label[2:])
    lowest[starts] = True
    phrases = np.flatnonzero(lowest)
    sizes = np.diff(np.append(phrases, len(names)))
    place = np.arange(len(names)) - np.repeat(phrases, sizes)
    sums = np.add.reduceat(mix(names) * _POWERS[place % len(_POWERS)], phrases)
    return mix(sums), np.searchsorted(phrases, starts)


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """The smallest names of the two highest levels of each text, ascending; none for an empty text."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    filled = [i for i, r in enumerate(raw) if r]
    found = [np.empty(0, np.uint32)] * len(texts)
    if not filled:
        return found
    names = mix(np.arange(1, 257, dtype=np.uint64))[np.frombuffer(b"".join(raw), np.uint8)]
    starts = np.concatenate([[0], np.cumsum([len(raw[i]) for i in filled])[:-1]]).astype(np.int64)
    levels = []
    for _ in range(LEVELS):
        names, starts = parse(names, starts)
        levels.append(((names >> np.uint64(32)).astype(np.uint32), np.append(starts, len(names)).tolist()))
    (low, a), (high, b) = levels[-2:]
    for k, i in enumerate(filled):
        found[i] = np.unique(np.concatenate([low[a[k] : a[k + 1]], high[b[k] : b[k + 1]]]))[:KEPT]
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of phrases that two texts have in common, from 0 to 1."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    smallest = np.union1d(a, b)[:KEPT]
    both = np.intersect1d(a, b, assume_unique=True)
    return float(np.isin(smallest, both, assume_unique=True).mean())


def _neighbours(docs: DataFrame) -> DataFrame:
    """Texts in buckets of neighbouring ids, each bucket ended by a copy of the text that follows it.

    Only a column of ids is read to lay out the buckets; the texts are shuffled once.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ids = docs.select(key.alias("key"))
    count = ids.count()
    parts = max(1, min(20_000, count // 1000))
    shares = [i / parts for i in range(1, parts)]
    bounds = ids.agg(F.percentile_approx("key", shares, 100_000)).head()[0] if shares and count else []
    bounds = np.unique(np.array(bounds or [], np.int64))

    @F.pandas_udf("int")
    def bucket(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy(), "left"))

    tops = ids.groupBy(bucket("key").alias("bucket")).agg(F.max("key").alias("key")).collect()
    tops = sorted((r["key"], r["bucket"]) for r in tops)  # one for each bucket
    # Falling ids: after a bucket's last text comes the top of the bucket below, after the very last the top of all.
    after = {top: above for (top, _), (_, above) in zip(tops, [*tops[1:], *tops[:1]])}
    copies = docs.sparkSession.createDataFrame(list(after.items()), "key long, next_bucket int")
    rows = docs.select("doc_id", "text", key.alias("key")).withColumn("bucket", bucket("key"))
    rows = rows.join(F.broadcast(copies), "key", "left")
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("copy"))
    other = F.struct(F.col("next_bucket").alias("bucket"), F.lit(True).alias("copy"))
    places = F.when(F.col("next_bucket").isNull(), F.array(own)).otherwise(F.array(own, other))
    rows = rows.select("doc_id", "key", "text", F.explode(places).alias("to")).select("doc_id", "key", "text", "to.*")
    return rows.repartition("bucket").sortWithinPartitions("bucket", "copy", F.desc("key"), "text")


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and their likeness to each other.

    The edited copy ends in the start of the next document (by falling doc_id, the first
    after the last) instead of its own second half.  Columns: doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.  A null text is
    empty and has an empty fingerprint; two empty ones are alike.  Equal ids are ordered by
    text, rows without an id come last.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    arrow = batches._arrow_schema(docs.sparkSession, schema)

    def judged(pairs: list[tuple[object, str, str]]) -> pa.RecordBatch:
        halves = [len(t) // 2 for _, t, _ in pairs]
        edited = [t[: len(t) - h] + after[:h] for (_, t, after), h in zip(pairs, halves)]
        own = fingerprints([*(t for _, t, _ in pairs), pairs[-1][2]])
        # The next text of a row is the text of the row after it, but for the last of a bucket.
        following = [own[i + 1] if i + 1 == len(pairs) or pairs[i][2] is pairs[i + 1][1] else None for i in range(len(pairs))]
        late = [i for i, f in enumerate(following) if f is None]
        for i, f in zip(late, fingerprints([pairs[i][2] for i in late])):
            following[i] = f
        changed = fingerprints(edited)
        text = lambda f: f.astype(">u4").tobytes().hex()
        columns = [
            [i for i, _, _ in pairs],
            [len(t) for _, t, _ in pairs],
            [hashlib.sha256(e.encode("utf-8", "replace")).hexdigest() for e in edited],
            [text(f) for f in own[:-1]],
            [text(f) for f in changed],
            [likeness(f, e) for f, e in zip(own, changed)],
            [likeness(f, n) for f, n in zip(own, following)],
        ]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, pairs, size = None, [], 0
        for batch in parts:
            for part in batches.slices(batch):
                for row in zip(*(part[c].to_pylist() for c in ("bucket", "copy", "doc_id", "text"))):
                    row = (*row[:3], row[3] or "")
                    if held and held[0] == row[0] and not held[1]:
                        pairs.append((held[2], held[3], row[3]))
                        size += len(held[3])
                    held = row
                    if size > batches.SLICE_BYTES // 4:
                        yield judged(pairs)
                        pairs, size = [], 0
        if pairs:
            yield judged(pairs)

    return _neighbours(docs).mapInArrow(run, schema)
