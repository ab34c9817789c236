"""Byte-pair encoding of whole texts, put together from fragments that are encoded once.

Two tokenizer files are supported, by the way their pieces end:

* byte-level vocabularies keep white space inside the tokens (``ForcedCutEncoder``);
* word vocabularies drop white space and mark word ends (``WordEncoder``).

Both give exactly the ids that the ``tokenizers`` library gives for the whole text
with ``add_special_tokens=False``.  A special token's string inside a text becomes
that special token, as the library does by default.
"""

from __future__ import annotations

import copy
import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cartlens.llm import batches

ID = np.dtype("<u4")
#: Fragments whose ids are remembered; beyond it, only those of the latest texts are.
CACHED = 300_000
_WHITE = b"\t\n\x0b\x0c\r "
# White space that is more than one byte long, or that regular expression engines disagree on.
_RARE_WHITE = re.compile("[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
# Text that every regular expression engine and Unicode version treats alike: ASCII and Latin letters.
_PLAIN = re.compile("[\x01-\x7f\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0132-\u017e]+")
# A word that is a single piece of a word vocabulary: a run of letters, a digit or a run of other signs.
_ONE_PIECE = re.compile("[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0132-\u017e]+|[0-9]|[!-&(-/:-@\\[-`{-~]+")
# The byte-level pieces of fragments that zero bytes keep apart, each fragment cut as if it stood alone.
_BYTE_PIECES = r"\x00|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\x00]+|\s+(?![^\s\x00])|\s+"
_WORD_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def byte_of_letter() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, inverted."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _merger(path: str, pieces: str, end: str = "", end_byte: bytes = b""):
    """The file's merges as a fast encoder for short fragments, and the file's id of each of its ranks.

    Word ends (``end``) become the byte ``end_byte``, which text then must not hold.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    letters = byte_of_letter()

    def raw(token: str) -> bytes:
        ended = bool(end) and token.endswith(end)
        return bytes(letters[c] for c in (token[: -len(end)] if ended else token)) + end_byte * ended

    single = [t for t in model["vocab"] if len(t.removesuffix(end) if end else t) == 1]
    single.sort(key=lambda t: (len(t), model["vocab"][t]))
    merged = (m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in model["merges"])
    ranks, ids = {}, []
    for token in [*single, *merged]:
        if (key := raw(token)) not in ranks:
            ranks[key] = len(ids)
            ids.append(model["vocab"][token])
    return tiktoken.Encoding("file", pat_str=pieces, mergeable_ranks=ranks, special_tokens={}), np.array(ids, ID)


def _parts(data: bytes, ends: np.ndarray) -> Iterator[bytes]:
    """``data`` cut at ``ends``."""
    stops = ends.tolist()
    return (data[a:b] for a, b in zip([0, *stops], stops))


def _separated(ranks: list[int], between: int, ids: np.ndarray) -> Iterator[bytes]:
    """The ids of each fragment, from the ranks of all of them with the rank ``between`` in between."""
    found = np.array(ranks, np.int64)
    breaks = np.append(np.flatnonzero(found == between), len(found))
    return _parts(ids[found[found != between]].tobytes(), (breaks - np.arange(len(breaks))) * 4)


def _pairs(seen: np.ndarray) -> np.ndarray:
    """Each byte but the last together with the next one, as an index into a table of 65,536 entries."""
    return (seen[:-1].astype(np.uint16) << 8) | seen[1:]


class _Encoder:
    """The library's tokenizer with a bounded memory of fragments that it has encoded."""

    limit = CACHED

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[bytes, bytes] = {}

    def library(self, texts: list[str]) -> list[bytes]:
        """Ids as little-endian unsigned 32-bit integers, straight from the library."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, ID).tobytes() for e in found]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (none for a null or empty one), as little-endian unsigned 32-bit integers.

        Arrow finds the distinct fragments of all texts and puts their ids together, so Python
        handles each distinct fragment once.
        """
        whole = {i: self.library([t])[0] for i, t in enumerate(texts) if t and self._uncuttable(t)}
        fragments, ends = self._fragments([b"" if i in whole else (t or "").encode("utf-8", "replace") for i, t in enumerate(texts)])
        coded = fragments.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [f for f in distinct if f not in self.known]
        if new:
            self.known.update(self._encode_new(new))
        ids = list(map(self.known.__getitem__, distinct))
        if len(self.known) > self.limit:
            self.known = dict(zip(distinct, ids))
        joined = pa.array(ids, pa.large_binary()).take(coded.indices)
        _, offsets, data = joined.buffers()
        stops = np.frombuffer(offsets, np.int64, len(joined) + 1)[ends] if len(joined) else ends
        found = _parts(data.to_pybytes() if data else b"", stops)
        return [whole.get(i, f) for i, f in enumerate(found)]


def _binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``data`` cut at ``ends``, as an Arrow array that shares its memory."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


class WordEncoder(_Encoder):
    """For vocabularies that drop white space: no token spans it, nor two of the pieces that words are cut into.

    A run of letters, a digit and a run of other signs are such pieces.  Words with an
    apostrophe or anything beyond ASCII and Latin letters stay whole, as their pieces
    are not known from the bytes.
    """

    limit = 150_000

    def __init__(self, path: str):
        super().__init__(path)
        import regex

        self.split = regex.compile(_WORD_PIECES)
        self.merger, self.ids = _merger(path, r"[^\x00\n]*\x00|\n", "</w>", b"\0")
        self.between = self.merger.encode_ordinary("\n")[0]
        kind = np.full(256, 3, np.uint8)
        kind[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = 1
        kind[ord("0") : ord("9") + 1] = 2
        kind[list(_WHITE)] = 0
        self.black = kind > 0
        self.ends = ((kind[:, None] != kind) | (kind == 2)[:, None]) & self.black[:, None]
        self.odd = np.zeros((256, 256), bool)
        self.odd[[c for c in range(0x20) if c not in _WHITE] + [ord("'"), 0x7F, 0xC2, *range(0xC6, 0x100)]] = True
        for letter in "\xd7\xf7\u0130\u0131\u017f":
            self.odd[tuple(letter.encode())] = True
        self.ends, self.odd = self.ends.ravel(), self.odd.ravel()

    def _uncuttable(self, text: str) -> bool:
        return bool(self.special.search(text))

    def _fragments(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """All pieces and whole odd words in turn, and where each text's end."""
        seen = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        if not len(seen):
            return pa.array([], pa.large_binary()), np.zeros(len(texts), np.int64)
        pairs, black = _pairs(seen), self.black[seen]
        last, odd = self.ends[pairs], np.flatnonzero(self.odd[pairs])
        if len(odd):
            edges = np.flatnonzero(black[1:] != black[:-1]) + 1
            if black[0]:
                edges = np.append(0, edges)
            starts, stops = edges[::2], edges[1::2] - 1
            words = np.unique(np.searchsorted(stops, odd))
            inside = np.zeros(len(last), np.int8)
            inside[starts[words]] += 1
            inside[stops[words]] -= 1
            last[np.cumsum(inside, dtype=np.int8) > 0] = False
        bounds = np.flatnonzero(last)
        ends = np.cumsum([len(t) + 1 for t in texts])
        return _binaries(seen[black], np.cumsum(black)[bounds]), np.searchsorted(bounds, ends)

    def _encode_new(self, fragments: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        text = b"\n".join(fragments).decode().split("\n")
        single = list(map(_ONE_PIECE.fullmatch, text))
        for k in range(0, len(text), 10_000):
            some = [m[0] for m in single[k : k + 10_000] if m]
            if some:
                ids = _separated(self.merger.encode_ordinary("\0\n".join(some).lower() + "\0"), self.between, self.ids)
                yield from zip((f for f, m in zip(fragments[k : k + 10_000], single[k : k + 10_000]) if m), ids)
        words = [t for t, m in zip(text, single) if not m]
        plain = [t for t in words if _PLAIN.fullmatch(t)]
        other = [t for t in words if not _PLAIN.fullmatch(t)]
        yield from zip((t.encode() for t in other), self.library(other))
        for k in range(0, len(plain), 10_000):
            some = plain[k : k + 10_000]
            # Every piece of a word gets its end mark; line breaks keep the words apart.
            marked = self.split.sub("\\g<0>\0", "\n".join(some).lower())
            yield from zip((t.encode() for t in some), _separated(self.merger.encode_ordinary(marked), self.between, self.ids))


class ForcedCutEncoder(_Encoder):
    """For byte-level vocabularies: cut where no token can reach across, encode the fragments alone.

    A pair of neighbouring bytes that occurs inside no token of the vocabulary can
    never be merged over, so the ids left and right of it don't depend on each other.
    Two further conditions keep the pre-tokenizer's pieces as they are: no cut after
    white space and none before an apostrophe.
    """

    def __init__(self, path: str):
        super().__init__(path)
        letters = byte_of_letter()
        size = self.tokenizer.get_vocab_size()
        special = self.tokenizer.get_added_tokens_decoder()
        self.bytes_of = [b""] * size
        inside = np.zeros((256, 256), bool)
        for token, i in self.tokenizer.get_vocab().items():
            if i in special:
                self.bytes_of[i] = token.encode()
                continue
            self.bytes_of[i] = raw = bytes(letters[c] for c in token)
            for a, b in zip(raw, raw[1:]):
                inside[a, b] = True
        cut = ~inside
        cut[list(_WHITE), :] = False
        cut[:, ord("'")] = False
        cut[:, 0x80:0xC0] = False  # inside a character
        self.cut = cut.ravel()
        self.decimal = [str(i) for i in range(size)]
        self.merger, self.ids = _merger(path, _BYTE_PIECES)
        self.between = self.merger.encode_ordinary("\0")[0]

    def _uncuttable(self, text: str) -> bool:
        if self.special.search(text):
            return True
        return (not text.isascii() or any(c in text for c in "\x1c\x1d\x1e\x1f")) and bool(_RARE_WHITE.search(text))

    def _fragments(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """The texts cut at every certain boundary: all fragments in turn, and where each text's fragments end."""
        seen = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        last = np.zeros(len(seen) + 1, bool)
        last[1:-1] = self.cut[_pairs(seen)] if len(seen) else False
        last[ends[ends > 0]] = True
        bounds = np.flatnonzero(last)
        return _binaries(seen, bounds), np.searchsorted(bounds, ends, "right")

    def _encode_new(self, fragments: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        text = [f.decode() for f in fragments]
        plain = [t for t in text if _PLAIN.fullmatch(t)]
        if len(plain) < len(text):
            other = [t for t in text if not _PLAIN.fullmatch(t)]
            yield from zip((t.encode() for t in other), self.library(other))
        for k in range(0, len(plain), 10_000):
            some = "\0".join(plain[k : k + 10_000])
            yield from zip(some.encode().split(b"\0"), _separated(self.merger.encode_ordinary(some), self.between, self.ids))

    def decode(self, ids: bytes) -> str:
        """The text of some ids, special tokens included."""
        tokens = np.frombuffer(ids, ID).tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")

    def listed(self, ids: bytes) -> str:
        """Decimal ids joined by commas."""
        return ",".join(map(self.decimal.__getitem__, np.frombuffer(ids, ID).tolist()))


@functools.lru_cache(maxsize=4)
def forced_cut_encoder(path: str) -> ForcedCutEncoder:
    """One encoder a file and Python process; Spark's workers keep it from task to task."""
    return ForcedCutEncoder(path)


@functools.lru_cache(maxsize=4)
def _word_encoder(path: str) -> WordEncoder:
    encoder = WordEncoder(path)
    batches.give_back()  # what reading the file took
    return encoder


def word_encoder(path: str) -> WordEncoder:
    """An encoder without remembered words, so that a task's memory of them ends with the task.

    Spark's workers keep the tokenizer itself from task to task.
    """
    fresh = copy.copy(_word_encoder(path))
    fresh.known = {}
    return fresh


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
