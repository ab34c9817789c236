import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlens.llm import fingerprint, language, licences, near_copies, quality, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng, n):
    return " ".join(rng.choice("one two three four five six seven eight nine ten red blue tall".split()) + str(rng.randint(0, 99)) for _ in range(n))


def test_quality_measures_match_a_direct_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a b c d e f", "x y\nx y\n\n\nx y " * 9, "# % & | <>", prose(rng, 400), "ab " * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(6, 1, 0), (None, 1, 0), (3, 0, 1)], "doc_id long, quality int, toxic int")
    for row in quality.judge(docs, labels).collect():
        text = texts[row["doc_id"]] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines)) and row["n_repeat_words"] == len(covered)
        assert row["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])
    assert quality.judge(docs.limit(0), labels.limit(0)).count() == 0


def test_trusted_ids_are_not_broadcast(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "b c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int")
    counts = quality.gram_counts(docs, labels)
    assert "Broadcast" not in counts._jdf.queryExecution().executedPlan().toString()
    assert counts.agg(F.sum("n"), F.sum("t")).first()[:] == (12, 6)


def test_junk_unlike_the_trusted_documents_is_dropped(spark):
    rng = random.Random(4)
    good = [(i, prose(rng, 60)) for i in range(40)]
    junk = [(i, " ".join(w + "!!" for w in prose(rng, 60).upper().split())) for i in range(40, 50)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 40, 2)], "doc_id long, quality int, toxic int")
    assert {r["doc_id"] for r in quality.keep_good(docs, labels).collect()} == set(range(40))


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 !", "en"), (-3, "", "fr")], "doc_id long, text string, lang string")
    found = language.identify(docs.select("doc_id", "text", "lang").union(odd)).join(docs.select("doc_id", "lang"), "doc_id", "left")
    rows = found.collect()
    assert [r["lang_pred"] for r in rows if r["doc_id"] < 0] == ["und"] * 3
    test = [r for r in rows if r["held_out"] and r["doc_id"] >= 0]
    assert np.mean([r["lang_pred"] == r["lang"] for r in test]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_licences_are_found_in_other_spelling_and_layout(spark):
    known = licences.known_licences(spark)
    mit = known.where("licence = 'MIT'").orderBy("text").collect()
    text = max((r["text"] for r in mit), key=len)
    changed = "Copyright (c) 2020 Someone\n\n" + text.upper().replace("SUBLICENSE", "sublicence").replace(". ", ".\n")
    rows = [(1, changed), (2, "Some words.\nReleased under the MIT Licence!\nMore."), (3, "no licence here"), (4, None), (5, "")]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), known)
    assert {tuple(r) for r in found.collect()} == {(1, "MIT", None), (2, "MIT", 1)}


def test_full_licence_texts_are_found_with_and_without_title(spark):
    folder = os.path.join(os.path.dirname(licences.__file__), "licence_texts")
    text = {name[:-4]: open(os.path.join(folder, name), encoding="utf-8").read() for name in sorted(os.listdir(folder))}
    holder = "Copyright (c) 2021, Someone\nAll rights reserved.\n\n"  # made up for the test
    rows = [(name.split("_")[0], body) for name, body in text.items()]
    rows += [("MIT", "MIT License\n\n" + holder + text["MIT"]), ("MIT", "The MIT License (MIT)\n\n" + holder + text["MIT"])]
    rows += [("BSD-3-Clause", holder + re.sub(r"(?m)^\d\.", "*", text["BSD-3-Clause"]))]
    rows += [("Apache-2.0", text["Apache-2.0"].split("APPENDIX")[0]), ("GPL-3.0", text["GPL-3.0"].split("\n\n", 1)[1])]
    # Other line breaks: one line a paragraph, then lines of 50 characters.
    for name in ("Apache-2.0", "BSD-2-Clause", "MPL-2.0"):
        joined = [" ".join(part.split()) for part in text[name].split("\n\n")]
        rows += [(name, "\n\n".join(joined)), (name, "\n\n".join(textwrap.fill(part, 50) for part in joined))]
    docs = spark.createDataFrame([(i, body) for i, (_, body) in enumerate(rows)], "doc_id long, text string")
    found = licences.scan(docs, licences.known_licences(spark)).where("line is null").collect()
    assert {r["doc_id"]: r["licence"] for r in found} == {i: name for i, (name, _) in enumerate(rows)}


def test_archives_return_every_page(spark, scratch):
    long = "é<p>\r\n\r\nWARC/1.1\r\n" * 9000
    html = [None, "", "short", "short", "x" * 100, "x" * 100, long, long, "x" * 100]
    pages = spark.createDataFrame([(i, f"http://a/{i} b\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = os.path.join(scratch, "warc")
    warc.write_archives(pages.repartition(4), path)
    rows = {r["page_id"]: r for r in warc.read_pages(spark, path).collect()}
    assert [rows[i]["payload_bytes"] for i in range(9)] == [len((h or "").encode()) for h in html]
    assert {i: r["refers_to"] for i, r in rows.items() if r["record_type"] == "revisit"} == {5: 4, 7: 6, 8: 4}
    blocks = {bytes(r["block"]) for r in warc.read_records(spark, path).where("record_type = 'response'").collect()}
    assert {warc.payload_of(b)[1].decode() for b in blocks} == {h or "" for h in html}
    with pytest.raises(ValueError):
        warc.dechunked(b"5\r\nabc")


def test_fingerprints_follow_shared_passages(spark):
    rng = random.Random(6)
    texts = [prose(rng, 300) for _ in range(30)] + [None, "", "ab"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    rows = {r["doc_id"]: r for r in fingerprint.compare_with_next(docs).collect()}
    assert len(rows) == len(texts)
    for i in range(30):
        assert rows[i]["near_edited"] > 0.15 > rows[i]["near_next"]
    shifted = fingerprint.fingerprints([texts[0], "Some other start. " + texts[0], texts[1]])
    assert fingerprint.likeness(shifted[0], shifted[1]) > 0.8 > fingerprint.likeness(shifted[0], shifted[2])
    assert fingerprint.compare_with_next(docs.limit(0)).count() == 0


@pytest.mark.parametrize("rule", [near_copies.Rule(3, 90), near_copies.Rule(5, 80)])
def test_groups_of_near_copies_match_all_pairs(spark, rule):
    rng = random.Random(7)
    texts = [None, "", "one", "ONE", "two words", "É b c d e f", "é b c d e f"]
    for size in (3, 12, 60, 150):
        base = prose(rng, size).split()
        for edits in (0, 0, 1, 1, 2, 3, 5, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = prose(rng, 1)
            texts.append("\n".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + rule.words]) for i in range(max(1, len(w) - rule.words + 1))} if w else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= rule.percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = near_copies.groups_of_copies(docs, rule).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), r) for s, r in zip(sets, root)]
    assert near_copies.keep_one_of_each(docs, rule).count() == len(set(root))
    tiled = near_copies.groups_of_copies(docs, rule, tile=3).orderBy("doc_id").collect()
    assert [r["component_id"] for r in tiled] == root


@pytest.mark.parametrize("rule", [near_copies.Rule(3, 90), near_copies.Rule(5, 80)])
def test_similar_sets_share_a_blocking_key(rule):
    rng = np.random.default_rng(1)
    similar = 0
    for _ in range(5000):
        a = np.unique(rng.integers(0, 2**64 - 1, int(rng.integers(1, 300)), dtype=np.uint64))
        changed = int(rng.integers(0, len(a) // 4 + 1))
        gone = int(rng.integers(0, changed + 1))
        new = rng.integers(0, 2**64 - 1, changed - gone, dtype=np.uint64)
        b = np.unique(np.concatenate([rng.permutation(a)[gone:], new]))
        if rule.linked(np.array(len(np.intersect1d(a, b))), len(a), len(b)):
            similar += 1
            assert len(np.intersect1d(near_copies.group_keys(a, rule), near_copies.group_keys(b, rule)))
    assert similar > 1000


@pytest.mark.parametrize("rule", [near_copies.Rule(3, 90), near_copies.Rule(5, 80)])
def test_tree_finds_all_sets_that_may_be_similar(rule):
    rng = np.random.default_rng(2)
    points = []
    for size in (1000, 300, 40):
        whole = rng.integers(0, 2**64 - 1, size, dtype=np.uint64)
        for share in rng.uniform(0.7, 1, 200):
            points.append(np.frombuffer(near_copies.counts_of(rng.permutation(whole)[: int(share * size)]), "<u2"))
    points = np.array(points)
    sizes, alive = points.sum(1, dtype=np.int64), np.ones(len(points), bool)
    tree = near_copies.CountVectorTree(points, rule)
    for point, size in zip(points, sizes):
        overlap = np.minimum(points, point).sum(1, dtype=np.int64)
        assert set(tree.near(point, alive)) == set(np.flatnonzero(rule.linked(overlap, sizes, size)))


def test_counts_shuffled_with_each_block_are_small(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, prose(rng, 300)) for i in range(20)], "doc_id long, text string")
    rows = near_copies._classes(docs, near_copies.Rule()).collect()
    assert len(rows) == 20 and all(len(r["counts"]) < near_copies.COORDINATES for r in rows)


def test_large_blocks_are_cut_into_tiles_that_cover_all_pairs(spark):
    rows = [(1, i * 7919, b"", 0 if i < 900 else i) for i in range(1000)] + [(2, i, b"", 0) for i in range(50)]
    placed = spark.createDataFrame(rows, "block long, class long, counts binary, root long")

    def tiles(df):
        found = {}
        for row in df.collect():
            found.setdefault(row["block"], set()).add(row["class"])
        return list(found.values())

    inner = tiles(near_copies.inner_tiles(placed.drop("root"), 60))
    assert set.union(*inner) == {r[1] for r in rows} and max(map(len, inner)) < 120
    crossing = tiles(near_copies.crossing_tiles(placed, 60))
    assert max(map(len, crossing)) < 200
    met = {(a, b) for tile in crossing for a in tile for b in tile}
    assert all((a[1], b[1]) in met for a in rows[900:1000] for b in rows[:1000])


def test_junk_made_of_ordinary_words_is_dropped(spark):
    rng = random.Random(9)
    common = "the of and to in is that it was for on are as with they at be this from have".split()
    rare = ["".join(rng.choice(["ba", "ko", "ti", "re", "mu"]) for _ in range(3)) + "ing" for _ in range(300)]

    def good(n):
        return " ".join(w for _ in range(n) for w in (rng.choice(common), rng.choice(rare)))

    stuffed = ["cheap flights booking", "winning casino betting"]  # made up: ordinary endings, no common words
    junk = [" ".join(rng.choice(stuffed) + " " + rng.choice(rare) for _ in range(60)) for _ in range(12)]
    twice = [" ".join(f"{w} {w}" for w in good(40).split()) for _ in range(12)]
    rows = [good(80) for _ in range(150)] + junk + twice
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 150, 2)], "doc_id long, quality int, toxic int")
    assert {r["doc_id"] for r in quality.keep_good(docs, labels).collect()} == set(range(150))


def test_language_stage_drops_texts_without_language_and_fills_gaps(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang").withColumn("PREDICTED", F.lit(1))
    odd = spark.createDataFrame([(-1, "½ ² 12", "en", 2), (-2, None, "en", 2)], "doc_id long, text string, lang string, PREDICTED int")
    kept = language.keep_identified(docs.withColumn("lang", F.when(F.col("doc_id") > 20, F.col("lang"))).union(odd))
    assert kept.columns == ["doc_id", "text", "lang", "PREDICTED"]
    rows = {r["doc_id"]: r["lang"] for r in kept.collect()}
    known = {r["doc_id"]: r["lang"] for r in docs.collect() if r["text"] and re.search("[a-z]", r["text"])}
    assert min(rows) >= 0 and None not in rows.values() and len(rows) >= 0.99 * len(known)
    assert language.identify(docs.limit(0)).count() == 0


def test_repeated_pages_have_one_record_each(spark, scratch):
    rows = [(1, "x" * 200), (2, "x" * 200), (2, "x" * 200), (3, "y" * 200), (3, "x" * 200), (None, "x" * 200)]
    pages = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")
    path = os.path.join(scratch, "repeated")
    warc.write_archives(pages, path)
    found = sorted(((r["page_id"], r["refers_to"]) for r in warc.read_pages(spark, path).collect()), key=str)
    assert found == sorted([(1, None), (2, 1), (2, 1), (3, None), (3, 1), (None, None)], key=str)
    empty = os.path.join(scratch, "empty")
    warc.write_archives(pages.limit(0), empty)
    assert warc.read_pages(spark, empty).count() == 0


def test_one_row_of_repeated_and_nameless_copies_stays(spark):
    rng = random.Random(8)
    a, b, c = prose(rng, 50), prose(rng, 50), prose(rng, 50)
    rows = [(1, a), (1, a), (2, a), (3, b), (None, c), (None, c), (None, None)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, ROW_KEY int")
    kept = near_copies.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str) == sorted([(1, a), (3, b), (None, c), (None, None)], key=str)
    assert near_copies.keep_one_of_each(docs.limit(0)).count() == 0
