"""Word pairs and triples that stand together more often than their words suggest, by language.

Words and pairs of words are ranked by frequency.  Inside a task the ranks of neighbouring
units address a cell of a square tile directly, and full tiles are counted with one bincount;
what is left is kept as sorted keys with their counts.  Pairs found often are ranked again and
become the left side of triples, counted in the same way.  Spark adds up the tasks' counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlens.llm import batches

#: Edge of a tile, and how many of the most frequent units have a place in tiles.
TILE, RANKED = 1024, 4096
#: A slice fills a tile when it has at least so many pairs for it; fewer are sorted instead.
FULL = TILE * TILE // 64
#: Words looked at together, and distinct keys a task holds before it passes them on.
CHUNK, HELD = 1 << 18, 1 << 19
#: Bits of a word's number inside a task; three of them make one key.
BITS = 21
#: Size of the bit table that tells frequent words or pairs: a prime below 2 to the 27th.
TABLE = 134_217_689

_PIECE_ENDS, _BLANKS = b".,;:!?\n\x0b\x0c\r", b" \t"
_KIND = np.zeros(256, np.uint8)
_KIND[list(_BLANKS)], _KIND[list(_PIECE_ENDS)] = 1, 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of some texts in order, and the number of the piece that each stands in.

    Only A to Z change their case.  Pieces end at ``.,;:!?``, at line ends and with their text.
    """
    data = _LOWER[np.frombuffer("\n".join(t or "" for t in texts.to_pylist()).encode(), np.uint8)]
    kind = np.concatenate([[2], _KIND[data], [2]])
    inside = kind == 0
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = data[inside[1:-1]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters))
    return words, np.cumsum(kind == 2)[starts]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


@dataclass
class Frequent:
    """What tasks know of the phrases one word shorter: the leading ranks, and a bit for each frequent one."""

    ranked: list[tuple[str, str]] = field(default_factory=list)
    table: np.ndarray | None = None

    def has(self, places: np.ndarray) -> np.ndarray:
        return (self.table[places >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1


class TaskCounts:
    """Counts of all phrases of ``length`` words in one task, passed on in bounded parts."""

    def __init__(self, length: int, words: Frequent, pairs: Frequent):
        self.length, self.words, self.pairs = length, words, pairs
        self._restart()

    def _restart(self) -> None:
        self.units: list[str] = []
        self.langs: list[str] = []
        self.ids: dict[str, dict[str, int]] = {}
        self.codes = np.zeros(0, np.int64)
        for lang, word in self.words.ranked:
            self._number(lang, [word])
        left = [self._number(lang, phrase.split(" ")) for lang, phrase in self.pairs.ranked]
        self.left = np.array([a << BITS | b for a, b in left] if self.length == 3 else range(len(self.units)), np.int64)
        self.by_key = np.argsort(self.left)
        self.tiles: dict[tuple[int, int], np.ndarray] = {}
        self.sparse: list[tuple[np.ndarray, np.ndarray]] = []

    def _number(self, lang: str, words: list[str]) -> np.ndarray:
        ids = self.ids.setdefault(lang, {})
        for word in words:
            if word not in ids:
                ids[word] = len(self.units)
                self.units.append(word)
                self.langs.append(lang)
        return np.array([ids[word] for word in words], np.int64)

    def _hashes(self) -> np.ndarray:
        """The hash of every numbered word, as :func:`_place` computes it in Spark."""
        from zlib import crc32

        new = range(len(self.codes), len(self.units))
        fresh = [crc32(f"{self.langs[i]}\t{self.units[i]}".encode()) for i in new]
        self.codes = np.concatenate([self.codes, np.array(fresh, np.int64)])
        return self.codes

    def add(self, lang: str, texts: pa.Array) -> Iterator[dict]:
        words, piece = split_words(texts)
        for start in range(0, len(words), CHUNK):
            if len(self.units) >= CHUNK:
                yield from self.take()
            coded = words.slice(start, CHUNK + self.length - 1).dictionary_encode()
            ids = self._number(lang, coded.dictionary.to_pylist())[coded.indices.to_numpy()]
            self._count(ids, piece[start : start + len(ids)], min(CHUNK, len(words) - start))
            if sum(len(keys) for keys, _ in self.sparse) >= HELD:
                self.sparse = [_summed(*map(np.concatenate, zip(*self.sparse)))]
                if len(self.sparse[0][0]) >= HELD // 2:
                    yield from self.take()

    def _count(self, ids: np.ndarray, piece: np.ndarray, starts: int) -> None:
        if self.length == 1:
            found = np.bincount(ids[:starts])
            keys = np.flatnonzero(found)
            self.sparse.append((keys, found[keys]))
            return
        code = self._hashes()[ids]
        known = self.words.has(code % TABLE)
        joined = (piece[1:] == piece[:-1]) & known[1:] & known[:-1]
        at = np.flatnonzero(joined)
        if self.length == 3:
            joined[at] = self.pairs.has((code[at] * 1_000_003 + code[at + 1]) % TABLE)
            at = np.flatnonzero(joined[1:] & joined[:-1])
        at = at[at < starts]
        left = ids[at] if self.length == 2 else ids[at] << BITS | ids[at + 1]
        self._tally(left, ids[at + self.length - 1])

    def _tally(self, left: np.ndarray, right: np.ndarray) -> None:
        """Count pairs of units: full tiles by cell, all others by sorted key."""
        rest = np.ones(len(left), bool)
        if len(self.left) and len(left):
            place = np.minimum(np.searchsorted(self.left, left, sorter=self.by_key), len(self.left) - 1)
            rank = self.by_key[place]
            inside = np.flatnonzero((self.left[rank] == left) & (rank < RANKED) & (right < RANKED))
            side = RANKED // TILE
            tile = rank[inside] // TILE * side + right[inside] // TILE
            for number in np.flatnonzero(np.bincount(tile, minlength=1) >= FULL).tolist():
                here = inside[tile == number]
                cells = np.bincount(rank[here] % TILE * TILE + right[here] % TILE, minlength=TILE * TILE)
                held = self.tiles.setdefault(divmod(number, side), np.zeros(TILE * TILE, np.int32))
                held += cells.astype(np.int32)
                rest[here] = False
        keys, counts = np.unique(left[rest] << BITS | right[rest], return_counts=True)
        self.sparse.append((keys, counts))

    def take(self) -> Iterator[dict]:
        """All counts so far, in parts; then start anew."""
        parts = list(self.sparse)
        for (row, column), cells in self.tiles.items():
            at = np.flatnonzero(cells)
            left, right = self.left[at // TILE + row * TILE], at % TILE + column * TILE
            parts.append((left << BITS | right, cells[at].astype(np.int64)))
        if parts:
            keys, counts = _summed(*map(np.concatenate, zip(*parts)))
            units, langs = pa.array(self.units, pa.string()), pa.array(self.langs, pa.string())
            for a in range(0, len(keys), CHUNK // 4):
                some = keys[a : a + CHUNK // 4]
                ids = [some >> (BITS * i) & ((1 << BITS) - 1) for i in reversed(range(self.length))]
                phrase = pc.binary_join_element_wise(*[units.take(pa.array(i)) for i in ids], " ")
                yield {"lang": langs.take(pa.array(ids[0])), "phrase": phrase, "a": counts[a : a + CHUNK // 4]}
        self._restart()


def _counted(docs: DataFrame, length: int, words: Frequent, pairs: Frequent) -> DataFrame:
    """lang, phrase and a: how often each phrase of ``length`` words occurs, as far as it can be frequent."""
    sc = docs.sparkSession.sparkContext
    known = sc.broadcast((words, pairs))
    names = ["lang", "phrase", "a"]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TaskCounts(length, *known.value)

        def found() -> Iterator[dict]:
            for batch in parts:
                for part in batches.slices(batch, limit=4 * CHUNK):
                    for lang in pc.unique(part["lang"]).to_pylist():
                        yield from counts.add(lang, part.filter(pc.equal(part["lang"], lang))["text"])
            yield from counts.take()

        for columns in found():
            yield pa.RecordBatch.from_arrays([pa.array(columns[n]) for n in names], names)

    return docs.mapInArrow(run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _frequent(counts: DataFrame, place: Callable) -> Frequent:
    """The leading phrases in rank order, and a bit table of all; its size does not depend on the data."""
    top = counts.orderBy(F.desc("a"), "lang", "phrase").limit(RANKED)
    at = place(F.col("lang"), F.split("phrase", " ")) + 1
    bits = counts.select(F.bitmap_bucket_number(at).alias("b"), F.bitmap_bit_position(at).alias("p"))
    table = np.zeros((TABLE // 32768 + 1, 4096), np.uint8)
    for row in bits.groupBy("b").agg(F.bitmap_construct_agg("p").alias("bits")).toLocalIterator():
        table[row["b"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return Frequent([(r["lang"], r["phrase"]) for r in top.collect()], table.ravel())


def _code(lang, word):
    return F.crc32(F.concat(lang, F.lit("\t"), word).cast("binary"))


def _word_place(lang, words):
    return _code(lang, words[0]) % TABLE


def _pair_place(lang, words):
    return (_code(lang, words[0]) * 1_000_003 + _code(lang, words[1])) % TABLE


def collocations(docs: DataFrame, least: int = 10, inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language, by how firmly they hold together.

    ``docs`` needs text and lang; a missing text counts as empty, a missing language as ``und``.
    Phrases occur within pieces of text (see :func:`split_words`), overlaps included.  With a
    occurrences of a phrase, l and r of the two parts that a cut leaves, the cut scores
    floor(1000000 a a / (l r)); the lowest-scoring cut counts, the earliest of equal ones.
    Phrases under ``least`` occurrences are left out, as are pairs that a triple contains in at least
    ``inside`` percent of their occurrences.  Repeated rows count each time; other columns are ignored.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).where("text <> ''")
    counts = _counted(docs, 1, Frequent(), Frequent())
    # The total of a language is kept as the count of the empty phrase.
    words = counts.union(counts.groupBy("lang").agg(F.lit("").alias("phrase"), F.sum("a").alias("a")))
    words = batches.stored(words.where((F.col("a") >= least) | (F.col("phrase") == "")), "words")
    totals = words.where("phrase = ''").select("lang", F.col("a").alias("n"))
    words = words.where("phrase <> ''")
    often = _frequent(words, _word_place)
    pairs = batches.stored(_counted(docs, 2, often, Frequent()).where(F.col("a") >= least), "pairs")
    triples = _counted(docs, 3, often, _frequent(pairs, _pair_place)).where(F.col("a") >= least)
    triples = batches.stored(triples, "triples")
    scored = _scored(words.union(pairs), pairs.union(triples))

    split = F.split("phrase", " ")
    inner = F.explode(F.array(*[F.concat_ws(" ", split[i], split[i + 1]) for i in (0, 1)]))
    around = triples.select("lang", inner.alias("phrase"), F.col("a").alias("longer"))
    around = around.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {inside} * a")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    # First the best of each share of a language, so that no task orders a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*best)
    kept = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return kept.where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _scored(known: DataFrame, phrases: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut; ``known`` holds the counts of all parts."""
    words = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    first, second = F.slice(words, 1, F.col("k")), F.slice(words, F.col("k") + 1, F.size(words) - F.col("k"))
    cuts = cuts.withColumns({"first": F.concat_ws(" ", first), "second": F.concat_ws(" ", second)})
    for part, count in (("first", "l"), ("second", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    wide = "cast({} as decimal(15, 0))"
    a, left, right = wide.format("a"), wide.format("l"), wide.format("r")
    score = F.expr(f"({a} * {a} * cast(1000000 as decimal(7, 0))) div ({left} * {right})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
