"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for a packing, and a length is at
most the sequence length.  So Spark counts the pieces by length, the bin completion
search runs on those few counts, and every piece then looks up its place by its
length and its rank among the pieces of that length.  Neither the search nor what is
sent to the tasks grows with the number of documents.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm import batches, bpe

CAPACITY = 2048
#: Steps of the search beyond its first descent; the best packing found so far then stands.
EFFORT = 2000
#: Fillings compared for one sequence.
BREADTH = 64


def least_bins(counts: np.ndarray) -> int:
    """No packing has fewer bins: for each k, pieces over C - k can't meet any of at least k."""
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    number = np.cumsum(counts[::-1])[::-1]  # of pieces of at least this size
    total = np.cumsum((counts * sizes)[::-1])[::-1]
    half = capacity // 2 + 1
    k = np.arange(0, half)
    alone = np.append(number, 0)[capacity - k + 1]
    large, room = number[half] - alone, total[half] - np.append(total, 0)[capacity - k + 1]
    rest = (total[k] - total[half]) - (large * capacity - room)
    return int((alone + large + np.maximum(0, -(-rest // capacity))).max())


def fillings(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` beside the largest piece, least waste first.

    A single piece that fills the room dominates all else.  Otherwise sizes are taken in
    falling order, and the last one is always the largest that still fits: any smaller
    choice there is dominated.
    """
    sizes = np.flatnonzero(counts[: room + 1])
    sizes = sizes[sizes > 0][::-1].tolist()
    if not sizes:
        return [()]
    if sizes[0] == room:
        return [(room,)]
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = 0

    def extend(at: int, left: int, taken: tuple[int, ...]) -> bool:
        nonlocal steps
        ended = True
        for i in range(at, len(sizes)):
            size = sizes[i]
            if size > left or taken.count(size) >= counts[size]:
                continue
            ended = False
            steps += 1
            if extend(i, left - size, (*taken, size)) or steps > BREADTH * 8:
                return True
        if ended:
            found.append((left, taken))
            return left == 0
        return False

    extend(0, room, ())
    return [taken for _, taken in sorted(found, key=lambda f: (f[0], len(f[1])))[:BREADTH]]


def complete_bins(counts: np.ndarray, effort: int = EFFORT) -> list[tuple[tuple[int, ...], int]]:
    """Bin completion: fillings of a bin, and how many bins get each of them.

    ``counts[s]`` is the number of pieces of size ``s``; the last index is the capacity.
    The search fills the bin of the largest piece left, takes each filling as often as
    the counts allow, and goes back to the next best filling while fewer bins are still
    possible.  The first descent always takes the best fit and is the first incumbent.
    """
    capacity = len(counts) - 1
    left = counts.astype(np.int64).copy()
    goal = least_bins(left)
    best: list[tuple[tuple[int, ...], int]] = []
    best_bins = np.inf
    path: list[tuple[tuple[int, ...], int]] = []
    bins, steps = 0, 0
    open_nodes: list[Iterator[tuple[int, ...]]] = []

    def options() -> Iterator[tuple[int, ...]]:
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        found = fillings(left, capacity - largest)
        left[largest] += 1
        return iter([(largest, *f) for f in found])

    if not left.any():
        return []
    open_nodes.append(options())
    while open_nodes:
        filling = next(open_nodes[-1], None)
        if filling is None or (best and steps > effort):
            open_nodes.pop()
            if path and len(path) >= len(open_nodes) and open_nodes:
                undone, times = path.pop()
                np.add.at(left, list(undone), times)
                bins -= times
            if best and steps > effort:
                break
            continue
        steps += 1
        sizes, uses = np.unique(filling, return_counts=True)
        times = int((left[sizes] // uses).min())
        left[sizes] -= uses * times
        bins += times
        path.append((filling, times))
        if not left.any():
            if bins < best_bins:
                best, best_bins = list(path), bins
                if best_bins == goal:
                    break
        elif bins + least_bins(left) < best_bins:
            open_nodes.append(options())
            continue
        path.pop()
        left[sizes] += uses * times
        bins -= times
    return best


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Pieces in falling order, each in the bin with the least room that still takes it.

    Bins with the same filling are handled together, so the work depends on the sizes alone.
    """
    capacity = len(counts) - 1
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []  # sorted keys of ``bins``
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            room = rooms[at] if at < len(rooms) else capacity
            filling, times = bins[room].pop() if at < len(rooms) else ((), left)
            if at < len(rooms) and not bins[room]:
                del bins[room], rooms[at]
            each = min(room // size, left)
            used = min(times, left // each)
            for taken, number in ((filling + (size,) * each, used), (filling, times - used)):
                now = capacity - sum(taken)
                if number and taken:
                    if now not in bins:
                        bins[now] = []
                        insort(rooms, now)
                    bins[now].append((taken, number))
            left -= each * used
    return [group for found in bins.values() for group in found]


def fewest_bins(counts: np.ndarray, effort: int = EFFORT) -> list[tuple[tuple[int, ...], int]]:
    """The best of three packings: best fit, best fit with its unfilled bins packed anew, and bin completion alone."""

    def total(plan: list[tuple[tuple[int, ...], int]]) -> int:
        return sum(times for _, times in plan)

    capacity = len(counts) - 1
    best = best_fit(counts)
    goal = least_bins(counts) if counts.any() else 0
    if total(best) > goal:
        full = [(filling, times) for filling, times in best if sum(filling) == capacity]
        left = counts.astype(np.int64).copy()
        for filling, times in full:
            np.subtract.at(left, list(filling), times)
        best = min(best, full + complete_bins(left, effort), key=total)
    return best if total(best) == goal else min(best, complete_bins(counts, effort), key=total)


class Places:
    """Where the pieces of each length go: looked up by length and rank among equals."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        rows, taken, first_bin = [], {}, 0
        for filling, times in plan:
            offset = 0
            for size in sorted(set(filling), reverse=True):
                uses = filling.count(size)
                rank = taken.get(size, 0)
                rows.append((size, rank, first_bin, uses, offset))
                taken[size] = rank + uses * times
                offset += uses * size
            first_bin += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.key = (table[:, 0] << 48) + table[:, 1]
        self.rank, self.bin, self.uses, self.offset = table[:, 1], table[:, 2], table[:, 3], table[:, 4]

    def find(self, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        row = np.searchsorted(self.key, (size << 48) + rank, "right") - 1
        nth = rank - self.rank[row]
        return self.bin[row] + nth // self.uses[row], self.offset[row] + nth % self.uses[row] * size


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Encode ``docs`` (doc_id, text), end each with id 0 and cut those over ``capacity``.

    A null text counts as empty and gives one piece with the end id alone.  ``task`` and
    ``nth`` number the pieces of a length without a shuffle; ``ids`` holds the piece's
    ids as little-endian unsigned 32-bit integers when ``with_ids`` is set.
    """
    step = capacity * 4

    def make():
        encoder = bpe.word_encoder(tokenizer)
        task, seen = TaskContext.get().partitionId(), {}

        def each(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids")}
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                ids += b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    length = len(part) // 4
                    nth = seen[length] = seen.get(length, -1) + 1
                    row = (doc_id, piece, at // 4, length, zlib.crc32(part), task, nth, part if with_ids else None)
                    for column, value in zip(out.values(), row):
                        column.append(value)
            return out

        return each

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long, ids binary"
    found = batches.map_slices(docs.select("doc_id", "text"), make, schema, limit=1 << 20)
    return found if with_ids else found.drop("ids")


def pack(pieces: DataFrame, capacity: int = CAPACITY, effort: int = EFFORT) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (length, task, nth; 1 <= length <= capacity).

    Sequences are filled from offset 0 without gaps.  ``pieces`` is read twice, so it has
    to be a stored table.
    """
    runs = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    runs = batches.stored(runs, "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in runs.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row a length
        counts[row["length"]] = row["n"]
    places = Places(fewest_bins(counts, effort))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = runs.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    return ranked.withColumn("place", place("length", "rank")).select(*kept, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    One row a piece: doc_id, piece, start, length, ids_crc32, (ids,) sequence_id, offset.
    Equal rows are packed each for itself; an empty table gives an empty result.  Other
    columns of ``docs`` are ignored.
    """
    return pack(batches.stored(tokenized_pieces(docs, tokenizer, capacity, with_ids), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves from pieces packed ``with_ids``: sequence_id and its joined ids.

    A group is one sequence, so it is never larger than the capacity.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(ids.alias("ids"))
