import os
import random
import zlib

import numpy as np
import pytest

from cartlens.llm import bpe, encoding, packing, token_totals, tokenfile

BYTE, WORD = bpe.tokenizer_file("byte_bpe_50k.json"), bpe.tokenizer_file("word_bpe_49k.json")
# Made-up texts with nulls, white space of all kinds, special tokens, accents and repeats.
ODD = [None, "", " ", "a  b", "\n \tx ", "don't 'll", "<|endoftext|> x", "é ß  ²3", "日本 ☃", "\x1c a", "word " * 3000, "same", "same"]


def documents(spark, texts):
    rows = [(i, t, "extra", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, piece long").repartition(3)


@pytest.mark.parametrize("encoder", [bpe.forced_cut_encoder(BYTE), bpe.word_encoder(WORD)])
def test_fragments_give_the_ids_of_the_whole_text(encoder):
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "'s", "'", "!", "　", "é", "1", "½", "<|endoftext|>", "́", "İ", "Σ", "😀"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(5000)] + [t or "" for t in ODD]
    assert encoder.encode(texts) == encoder.library(texts)


@pytest.mark.parametrize("make, path", [(bpe.WordEncoder, WORD), (bpe.ForcedCutEncoder, BYTE)])
def test_a_fragment_is_encoded_once_whatever_word_it_is_in(make, path):
    encoder = make(path)
    words = ["apple", "river", "stone", "cloud", "table", "green", "quick", "north", "paper", "light"]
    texts = [" ".join(word + sign for word in words) for sign in ",.;:!?)]}%"]
    assert encoder.encode(texts) == encoder.library(texts)
    assert len(encoder.known) <= 40  # of 100 different words


def test_encoding_and_decoding_round_trip(spark):
    docs = documents(spark, ODD)
    texts = encoding.decoded(encoding.encoded(docs, BYTE), BYTE).collect()
    assert {r["doc_id"]: r["text"] for r in texts} == {i: t or "" for i, t in enumerate(ODD)}
    assert encoding.round_trip_digests(docs, BYTE).where("n_tokens = 0").count() == 2
    assert encoding.round_trip_digests(docs.limit(0), BYTE).count() == 0


def test_packed_sequences_hold_every_piece_without_gaps(spark):
    packed = packing.pack_documents(documents(spark, ODD), WORD, capacity=64, with_ids=True)
    rows = packed.orderBy("doc_id", "piece").collect()
    for i, text in enumerate(ODD):
        ids = b"".join(bytes(r["ids"]) for r in rows if r["doc_id"] == i)
        assert ids == bpe.word_encoder(WORD).library([text or ""])[0] + b"\0" * 4
    by_sequence = {}
    for r in rows:
        assert zlib.crc32(bytes(r["ids"])) == r["ids_crc32"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.sequences(packed).count() == len(by_sequence)
    assert packing.pack_documents(documents(spark, ODD).limit(0), WORD).count() == 0


def fewest_bins(sizes, capacity):
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + sizes[i] <= capacity:
                place(i + 1, [*bins[:k], bins[k] + sizes[i], *bins[k + 1 :]])
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best


def test_bin_completion_is_optimal_on_small_inputs():
    rng = random.Random(1)
    for _ in range(150):
        capacity = rng.randint(8, 40)
        sizes = sorted((rng.randint(1, capacity) for _ in range(rng.randint(0, 9))), reverse=True)
        plan = packing.complete_bins(np.bincount(sizes, minlength=capacity + 1) if sizes else np.zeros(capacity + 1, int))
        assert sum(times for _, times in plan) == fewest_bins(sizes, capacity)
        assert sorted((s for f, times in plan for s in f * times), reverse=True) == sizes


def test_elias_fano_returns_every_value():
    rng = np.random.default_rng(2)
    for values in ([], [0], [7, 7, 7], np.sort(rng.integers(0, 10**9, 3000)), np.arange(2000)):
        coded, _ = tokenfile.EliasFano.read(tokenfile.EliasFano.of(np.array(values, np.uint64)).tobytes(), 0)
        assert coded.all().tolist() == list(values)
        assert [coded.select(i) for i in range(len(values))] == list(values)


def test_token_files_list_the_documents_in_order(spark, scratch):
    path = os.path.join(scratch, "tokens")
    tokenfile.write_token_files(documents(spark, ODD), BYTE, path, block_tokens=50)
    start = 0
    rows = tokenfile.read_documents(spark, path).orderBy("doc_id").collect()
    for row, text in zip(rows, ODD, strict=True):
        ids = bpe.forced_cut_encoder(BYTE).library([text or ""])[0] + b"\0" * 4
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4


def test_totals_follow_inserts_revisions_and_deletions_once(spark, scratch):
    counts = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, lang string, tokenizer string, n_tokens long")
    store = token_totals.TokenTotals(spark, os.path.join(scratch, "totals"))
    assert store.totals().count() == 0
    assert store.commit(0, counts([(1, "a", "en", "v1", 10), (2, "a", None, "v1", 5), (3, "b", "en", "v1", 7)]))
    assert not store.commit(0, counts([(9, "a", "en", "v1", 99)]))
    gone = spark.createDataFrame([(3,), (8,)], "doc_id long")
    assert store.commit(1, counts([(1, "b", "en", "v1", 12), (4, "a", "en", "v2", 1)]), gone)
    found = {tuple(r) for r in store.totals().collect()}
    assert found == {("a", None, "v1", 1, 5), ("b", "en", "v1", 1, 12), ("a", "en", "v2", 1, 1)}
    with pytest.raises(ValueError):
        store.commit(5, counts([]))


def test_packing_never_needs_more_than_best_fit():
    rng = np.random.default_rng(3)
    sizes = np.concatenate([rng.integers(1, 512, 3000), np.full(500, 512), rng.integers(200, 330, 900)])
    for times in (1, 5, 50):
        counts = np.bincount(sizes, minlength=513) * times
        room = np.zeros(0, int)  # best fit, piece by piece
        if times == 1:
            for size in np.repeat(np.arange(513), counts)[::-1].tolist():
                fits = np.flatnonzero(room >= size)
                if not len(fits):
                    room, fits = np.append(room, 512), [len(room)]
                room[fits[np.argmin(room[fits])]] -= size
            assert sum(n for _, n in packing.best_fit(counts)) == len(room)
        plan = packing.fewest_bins(counts)
        used = sum(n for _, n in plan)
        assert packing.least_bins(counts) <= used <= sum(n for _, n in packing.best_fit(counts))
        packed = np.zeros(513, int)
        for filling, n in plan:
            assert sum(filling) <= 512
            np.add.at(packed, list(filling), n)
        assert (packed == counts).all()
