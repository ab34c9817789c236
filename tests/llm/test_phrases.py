"""Phrases against a direct count over the documents table and over made-up rows."""

import re
from collections import Counter, defaultdict

import pytest

from cartlens.llm import phrases

SCHEMA = "text string, lang string, phrase int"


def direct(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in docs:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    out = set()
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        within = {part for p, a in often.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * count[part]}
        rows = []
        for p, a in often.items():
            if p not in within:
                score, k = min((1_000_000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("least, top", [(3, 2000), (10, 50)])
def test_phrases_of_the_documents(spark, sf001, least, top):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = [tuple(r) for r in phrases.collocations(docs, least=least, top=top).collect()]
    want = direct([(r["text"], r["lang"]) for r in docs.select("text", "lang").collect()], least, top)
    assert len(got) == len(set(got)) and set(got) == want


def test_odd_texts_and_full_tiles(spark, monkeypatch):
    monkeypatch.setattr(phrases, "FULL", 5)
    rows = [(t, lang) for t in (None, "", " ", ",.;", "É É É É É É", "one two A b a B a b!a b", "x " * 50_000, "new york city\nnew\tyork") for lang in ("fr", None, "und")]
    docs = spark.createDataFrame([(*r, 1) for r in rows] * 4, SCHEMA)
    got = {tuple(r) for r in phrases.collocations(docs, least=3).collect()}
    assert got == direct(rows * 4, 3, 2000)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_parts_of_task_counts_add_up(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(phrases, "CHUNK", 8)
    monkeypatch.setattr(phrases, "HELD", 8)
    counts = phrases.TaskCounts(1, phrases.Frequent(), phrases.Frequent())
    texts, total = ["a b c d e f g h i j k a b c"] * 5, Counter()
    parts = [*counts.add("en", pa.array(texts)), *counts.take()]
    for part in parts:
        total.update(dict(zip(part["phrase"].to_pylist(), part["a"].tolist())))
    assert len(parts) > 1 and total == Counter(" ".join(texts).split())
