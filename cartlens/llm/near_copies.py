"""Groups of documents whose word shingles nearly agree, by an exact Jaccard similarity join.

Documents with the same shingle set form one class, known by a digest of the set; only
classes are compared.

1. Shingles are hashed into more groups than two similar sets may differ in.  Similar sets
   then have equal contents in at least one group, which makes the group's digest an exact
   blocking key: no similar pair is without a common key.  Only the fullest groups of a set
   give keys, as unrelated texts often agree in groups with no shingle or a single one.
2. Within a key, an R-tree over count vectors (how many shingles fall into each of
   256 other groups) finds the pairs that can still be similar: their overlap is at most
   the sum of the coordinates' minima.
3. Those pairs are verified on the shingle sets themselves.

Steps 2 and 3 run three times.  The first pass follows a search over each key's classes that
yields a tree of pairs, the second looks between the components found so far, and both
verify a few pairs of each class only.  The last pass verifies all pairs that still lie
between components.  So no link between components is lost, and a group of thousands of
near copies is never spelled out pair by pair.

Keys with many classes are cut into tiles, so that no task holds a whole key's vectors.  The
first pass looks inside each tile, which also holds a few representatives of the whole key and
so is linked with the other tiles.  The later passes look between all pairs of tiles, but leave
out the keys whose classes are all in one component by then.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm import batches
from cartlens.llm.components import components
from cartlens.llm.expressions import free_name
from cartlens.llm.fingerprint import mix

COORDINATES = 256
LEAF = 32
#: So many classes of a key are searched together; their vectors take 4 MB.
TILE = 8192
REPRESENTATIVES = 8
#: Bytes of text shingled at a time; its arrays take about thirty times as much.
SLICE = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[*range(9, 14), 32]] = True
_LETTERS = mix(np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint64) + np.uint64(1))
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([[np.uint64(1)], np.cumprod(np.full(n, base, np.uint64))])


@dataclass(frozen=True)
class Rule:
    """Shingle length in words, and the similarity from which on two sets are linked, in percent."""

    words: int = 5
    percent: int = 80

    def linked(self, overlap: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * (a + b - overlap)

    @lru_cache(1 << 16)
    def level(self, n: int) -> int:
        """Size class: sets of one level and of the next may be similar, others may not."""
        level, size = 0, 1
        while (size := self.above(size)) <= n:
            level += 1
        return level

    def above(self, size: int) -> int:
        """Smallest size that is too large to be similar to ``size``."""
        return 100 * size // self.percent + 1

    @lru_cache(1 << 10)
    def most(self, level: int) -> int:
        """Size of the largest sets of a level."""
        size = 1
        for _ in range(level + 1):
            size = self.above(size)
        return size - 1

    def difference(self, n: int, level: int) -> int:
        """How many shingles a set of size ``n`` and a similar one of up to this level can differ in."""
        other = min(self.most(level), 100 * n // self.percent)
        return (n + other) * (100 - self.percent) // (100 + self.percent)

    @lru_cache(1 << 10)
    def groups(self, level: int) -> int:
        """A quarter more groups than two similar sets of up to this level can differ in."""
        return 5 * self.difference(self.most(level), level) // 4 + 1


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles.

    Words are runs of bytes other than ASCII white space, A-Z in lower case.  With fewer words
    the whole sequence is the one shingle; without words the set is empty.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts.to_pylist()]
    joined = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
    space = _SPACE[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[joined] * _powers(_BASE, len(joined) - 1))])
    words = mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(joined))[starts])
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    last = np.searchsorted(starts, text_ends).tolist()
    powers = _powers(_BASE ^ 0xFF51AFD7ED558CCC, length)
    out = []
    for a, b in zip([0, *last], last):
        w = words[a:b]
        n = min(length, len(w))
        if n:
            count = len(w) - n + 1
            w = np.unique(mix(sum(w[i : i + count] * powers[i] for i in range(n)) + np.uint64(n)))
        out.append(w)
    return out


def group_keys(shingles: np.ndarray, rule: Rule) -> np.ndarray:
    """Digests of the fullest groups of a sorted set, for its own size level and the one above.

    One group more is taken than a similar set may differ in, so one of them is equal in both
    sets.  The fullest equal group is among those taken from either set.
    """
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
    level, keys = rule.level(len(shingles)), []
    for at in (level, level + 1):
        groups = rule.groups(at)
        step = min((1 << 64) // groups, (1 << 64) - 1)
        bounds = np.searchsorted(shingles, np.arange(1, groups, dtype=np.uint64) * np.uint64(step))
        bounds = np.concatenate([[0], bounds, [len(shingles)]])
        place = np.arange(groups, dtype=np.uint64) + np.uint64((at + 1) << 40)
        digests = mix(sums[bounds[1:]] - sums[bounds[:-1]] + mix(place))
        fullest = np.lexsort((digests, np.diff(bounds)))[-rule.difference(len(shingles), at) - 1 :]
        keys.append(digests[fullest])
    return np.concatenate(keys)


def counts_of(shingles: np.ndarray, coordinates: int = COORDINATES) -> bytes:
    """The count vector of a set: shingles in each of the groups given by their lowest bits."""
    groups = (shingles & np.uint64(coordinates - 1)).astype(np.int64)
    return np.bincount(groups, minlength=coordinates).astype("<u2").tobytes()


def most_overlap(a: bytes, b: bytes) -> int:
    """Bound on the overlap of two sets by their count vectors; the longer one is folded to the other's length."""
    x, y = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
    size = min(len(x), len(y))
    return int(np.minimum(x.reshape(-1, size).sum(0), y.reshape(-1, size).sum(0)).sum())


class CountVectorTree:
    """R-tree over count vectors; a node keeps the largest coordinates and the sizes below it."""

    def __init__(self, points: np.ndarray, rule: Rule):
        self.rule, self.sizes = rule, points.sum(1, dtype=np.int64)
        self.order = np.lexsort((points[:, 0], self.sizes))
        tops, low, high = points[self.order], self.sizes[self.order], self.sizes[self.order]
        self.levels = [(tops, low, high)]
        while len(tops) > LEAF:
            cut = np.arange(0, len(tops), LEAF)
            tops = np.maximum.reduceat(tops, cut, axis=0)
            low, high = np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut)
            self.levels.append((tops, low, high))

    def near(self, point: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """Points among ``alive`` that may be similar to ``point`` by the bound on their overlap."""
        size = int(point.sum(dtype=np.int64))
        rows = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            tops, low, high = self.levels[depth]
            if not depth:
                rows = rows[alive[self.order[rows]]]
            # No set below a node shares more than its own size, however large the node's coordinates are.
            overlap = np.minimum(np.minimum(tops[rows], point).sum(1, dtype=np.int64), high[rows])
            # The least union below a node: the smallest set that the overlap fits into.
            least = np.maximum(low[rows], overlap)
            fits = self.rule.linked(overlap, least, np.full(len(rows), size))
            rows = rows[fits]
            if depth:
                rows = (rows[:, None] * LEAF + np.arange(LEAF)).ravel()
                rows = rows[rows < len(self.levels[depth - 1][0])]
        return self.order[rows]


def spanning_pairs(ids: np.ndarray, points: np.ndarray, rule: Rule) -> list[tuple[int, int]]:
    """A search through possible neighbours: enough pairs to connect all that may be connected."""
    tree, alive, found = CountVectorTree(points, rule), np.ones(len(ids), bool), []
    queue: list[int] = []
    for seed in range(len(ids)):
        if not alive[seed]:
            continue
        alive[seed] = False
        queue.append(seed)
        while queue and alive.any():
            at = queue.pop()
            near = tree.near(points[at], alive)
            alive[near] = False
            queue.extend(near.tolist())
            found.extend((int(ids[at]), int(ids[i])) for i in near)
        queue.clear()
    return found


def crossing_pairs(ids: np.ndarray, points: np.ndarray, roots: np.ndarray, rule: Rule) -> list[tuple[int, int]]:
    """All possible neighbours that lie in different components; the largest component only answers."""
    names, counts = np.unique(roots, return_counts=True)
    if len(names) < 2:
        return []
    tree, alive, found = CountVectorTree(points, rule), np.ones(len(ids), bool), []
    for at in np.flatnonzero(roots != names[np.argmax(counts)]).tolist():
        alive[at] = False
        near = tree.near(points[at], alive)
        found.extend((int(ids[at]), int(ids[i])) for i in near[roots[near] != roots[at]])
    return found


def _classes(docs: DataFrame, rule: Rule) -> DataFrame:
    """doc_id, n_shingles and class of every document; keys and counts once for each class and task.

    The counts are compressed, to about a quarter, as every block of a class gets a copy.
    """

    def make():
        seen: set[int] = set()

        def each(batch: pa.RecordBatch) -> dict:
            sets = shingle_sets(batch["text"], rule.words)
            classes = [int(mix(np.array([mix(s).sum() + np.uint64(len(s))], np.uint64))[0].astype(np.int64)) if len(s) else None for s in sets]
            keys, counts = [], []
            for c, s in zip(classes, sets):
                new = c is not None and c not in seen
                seen.add(c)
                keys.append(group_keys(s, rule).view(np.int64) if new else None)
                counts.append(zlib.compress(counts_of(s)) if new else None)
            return {"doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets], "class": classes, "keys": keys, "counts": counts}

        return each

    schema = "doc_id long, n_shingles long, class long, keys array<long>, counts binary"
    return batches.stored(batches.map_slices(docs.select("doc_id", "text"), make, schema, limit=SLICE), "shingle-classes")


def _runs(parts: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows with equal ``key``, one table for each; the batches are sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in parts:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
        if held and held[-1][key][0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def _shared_keys(classes: DataFrame) -> DataFrame:
    """block and class for the keys that several classes share; keys of the same few classes count once."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64))

        def shared(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
            fresh = np.ones(len(keys), bool)
            fresh[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
            keys, ids = keys[fresh], ids[fresh]
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            sizes = np.diff(np.append(starts, len(keys)))
            several = np.repeat(sizes > 1, sizes)
            with_names = np.repeat(np.add.reduceat(mix(ids.view(np.uint64)), starts), sizes).view(np.int64)
            names, members = with_names[several], ids[several]
            return pa.RecordBatch.from_arrays([pa.array(names), pa.array(members)], ["block", "class"])

        for batch in parts:
            if not batch.num_rows:
                continue
            keys = np.concatenate([held[0], batch["key"].to_numpy()])
            ids = np.concatenate([held[1], batch["class"].to_numpy()])
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            held = keys[whole:], ids[whole:]
            if whole:
                yield shared(keys[:whole], ids[:whole])
        if len(held[0]):
            yield shared(*held)
        batches.give_back()

    keys = classes.where("keys is not null").select(F.explode("keys").alias("key"), "class")
    return keys.repartition("key").sortWithinPartitions("key", "class").mapInArrow(run, "block long, class long").distinct()


def _tile(salt: int, tiles: Column) -> Column:
    return F.pmod(F.xxhash64("class", F.lit(salt)), tiles)


def _numbers(n: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), n - 1)


def inner_tiles(blocks: DataFrame, tile: int = TILE) -> DataFrame:
    """``blocks`` (block, class) with large ones cut into tiles of about ``tile`` classes.

    Every tile of a block also gets the block's representatives.
    """
    some = [F.min(F.when(F.pmod("class", F.lit(REPRESENTATIVES)) == i, F.col("class"))) for i in range(REPRESENTATIVES)]
    large = blocks.groupBy("block").agg(F.count("*").alias("n"), F.array_compact(F.array(*some)).alias("some"))
    large = large.where(F.col("n") > tile).select("block", "some", F.ceil(F.col("n") / tile).alias("tiles"))
    placed = blocks.join(batches.stored(large, "large-blocks"), "block", "left")
    tiles = F.when(F.array_contains("some", F.col("class")), _numbers(F.col("tiles"))).otherwise(F.array(_tile(0, F.col("tiles"))))
    placed = placed.select("block", "class", F.explode(tiles).alias("tile"))  # null in small blocks
    return placed.select(F.xxhash64("block", "tile").alias("block"), "class")


def crossing_tiles(placed: DataFrame, tile: int = TILE) -> DataFrame:
    """``placed`` (block, class, root) as blocks of about two tiles at most.

    Any two classes of a block with different roots meet in one of them: each class outside the
    block's largest component meets every tile of the block.
    """
    roots = placed.groupBy("block", "root").agg(F.count("*").alias("n"))
    mixed = roots.groupBy("block").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.max_by("root", F.struct("n", "root")).alias("main"))
    mixed = mixed.where("n > most")
    mixed = mixed.select("block", "main", F.ceil(F.col("n") / tile).alias("tiles"), F.ceil((F.col("n") - F.col("most")) / tile).alias("outer"))
    placed = placed.join(batches.stored(mixed, "mixed-blocks"), "block")

    def pair(outer: Column, inner: Column) -> Column:
        return F.struct(outer.alias("outer"), inner.alias("inner"))

    answers = F.transform(_numbers(F.col("outer")), lambda i: pair(i, _tile(0, F.col("tiles"))))
    asks = F.transform(_numbers(F.col("tiles")), lambda i: pair(_tile(1, F.col("outer")), i))
    met = F.when(F.col("root") == F.col("main"), answers).otherwise(F.array_union(answers, asks))
    placed = placed.select("block", "class", "root", F.explode(met).alias("met"))
    return placed.select(F.xxhash64("block", "met").alias("block"), "class", "root")


def _candidates(blocks: DataFrame, points: DataFrame, find: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Distinct pairs of classes that ``find`` gives for each block.

    ``points`` has the counts of each class.  They join the blocks only here, so that they are
    shuffled once for each search.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(parts, "block"):
            pairs = np.sort(np.array(find(table), np.int64).reshape(-1, 2), axis=1)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
        batches.give_back()

    batches.release_shuffles(blocks.sparkSession)
    ordered = blocks.join(points, "class").repartition("block").sortWithinPartitions("block", "class")
    return batches.stored(ordered.mapInArrow(run, "a long, b long").distinct(), "candidates")


def _points(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data = b"".join(map(zlib.decompress, table["counts"].to_pylist()))
    return table["class"].to_numpy(), np.frombuffer(data, "<u2").reshape(-1, COORDINATES)


def _few(pairs: DataFrame) -> DataFrame:
    """Up to three pairs for each class: with its smallest, its largest and a random partner."""
    ends = pairs.union(pairs.select("b", "a")).groupBy("a")
    ends = ends.agg(F.array(F.min("b"), F.max("b"), F.min_by("b", F.xxhash64("a", "b"))).alias("partners"))
    ends = ends.select("a", F.explode("partners").alias("b"))
    return batches.stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "few-pairs")


def _possible(pairs: DataFrame, sets: DataFrame, rule: Rule) -> DataFrame:
    """The pairs that count vectors with about one coordinate a shingle still allow.

    These take a small part of the space of the sets, which only the pairs left are joined with.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            overlap = [most_overlap(a, b) for a, b in zip(batch["fa"].to_pylist(), batch["fb"].to_pylist())]
            fits = rule.linked(np.array(overlap, np.int64), batch["na"].to_numpy(), batch["nb"].to_numpy())
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))
        batches.give_back()

    both = pairs.join(sets.selectExpr("class as a", "fine as fa", "n as na"), "a")
    both = both.join(sets.selectExpr("class as b", "fine as fb", "n as nb"), "b").select("a", "b", "fa", "fb", "na", "nb")
    return batches.stored(both.mapInArrow(run, "a long, b long"), "possible-pairs")


def _verified(pairs: DataFrame, docs: DataFrame, first: DataFrame, rule: Rule) -> DataFrame:
    """The pairs whose shingle sets are similar; ``first`` names a document of each class."""
    wanted = pairs.select(F.col("a").alias("class")).union(pairs.select("b")).distinct()
    wanted = batches.stored(wanted.join(first, "class"), "compared")  # small files, which Spark broadcasts if they are

    def make():
        def each(batch: pa.RecordBatch) -> dict:
            sets = shingle_sets(batch["text"], rule.words)
            fine = [counts_of(s, max(COORDINATES, 1 << len(s).bit_length())) for s in sets]
            return {"class": batch["class"], "n": [len(s) for s in sets], "fine": fine, "shingles": [s.view(np.int64) for s in sets]}

        return each

    texts = docs.select("doc_id", "text").join(wanted, "doc_id").dropDuplicates(["class"])
    sets = batches.stored(batches.map_slices(texts, make, "class long, n long, fine binary, shingles array<long>", limit=SLICE), "shingle-sets")
    batches.release_shuffles(docs.sparkSession)
    both = _possible(pairs, sets, rule).join(sets.selectExpr("class as a", "shingles as sa"), "a").join(sets.selectExpr("class as b", "shingles as sb"), "b")
    overlap = F.size(F.array_intersect("sa", "sb")).alias("overlap")
    found = both.select("a", "b", overlap, F.size("sa").alias("na"), F.size("sb").alias("nb"))
    return batches.stored(found.where(rule.linked(F.col("overlap"), F.col("na"), F.col("nb"))).select("a", "b"), "links")


def groups_of_copies(docs: DataFrame, rule: Rule = Rule(), tile: int = TILE) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) of every document.

    Documents without words are linked with nothing.  doc_id has to be unique where texts
    differ; rows without one are grouped by their texts, and get null if no other has an id.
    ``tile`` bounds how many classes are searched together and has no effect on the result.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    classes = _classes(docs, rule)
    first = classes.where("class is not null and doc_id is not null").groupBy("class").agg(F.min("doc_id").alias("doc_id"))
    blocks = batches.stored(_shared_keys(classes), "blocks")
    points = classes.where("counts is not null").join(blocks.select("class").distinct(), "class", "left_semi")
    points = batches.stored(points.groupBy("class").agg(F.first("counts").alias("counts")), "points")
    links = _verified(_few(_candidates(inner_tiles(blocks, tile), points, lambda t: spanning_pairs(*_points(t), rule))), docs, first, rule)

    def crossing(table: pa.Table) -> list[tuple[int, int]]:
        return crossing_pairs(*_points(table), table["root"].to_numpy(), rule)

    for choose in (_few, lambda pairs: pairs):
        roots = components(links).selectExpr("id as class", "root")
        placed = blocks.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
        links = links.union(_verified(choose(_candidates(crossing_tiles(placed, tile), points, crossing)), docs, first, rule))
    roots = components(links).selectExpr("id as class", "root")
    least = roots.join(first, "class").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = first.join(roots, "class", "left").join(least, "root", "left")
    named = named.select("class", F.coalesce("component_id", "doc_id").alias("component_id"))
    found = classes.select("doc_id", "n_shingles", "class").join(named, "class", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, rule: Rule = Rule()) -> DataFrame:
    """The rows of ``docs`` without near copies of another row: the smallest doc_id of each group stays.

    Of several rows with one doc_id one stays, as does one of several rows without a doc_id but
    with equal texts.
    """
    gone = groups_of_copies(docs, rule).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(batches.stored(gone, "dropped-copies"), "doc_id", "left_anti").select(docs.columns)
    repeated = batches.stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    # Only rows with a repeated id move; a null id equals no other in a join.
    name = free_name(docs, "row_key")
    key = F.coalesce(F.col("doc_id").cast("string"), F.sha2(F.coalesce("text", F.lit("")), 256))
    again = kept.join(repeated, "doc_id", "left_semi").unionByName(kept.where("doc_id is null"))
    again = again.withColumn(name, key).dropDuplicates([name]).drop(name)
    return kept.where("doc_id is not null").join(repeated, "doc_id", "left_anti").unionByName(again).select(docs.columns)
