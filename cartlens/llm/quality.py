"""Quality rules for documents: fixed text measures, then likeness to a trusted part of the corpus.

The second rule compares how often a document's n-grams occur in trusted documents and in the
whole corpus.  There are three kinds of n-grams: words, pairs of neighbouring words and word
endings.  Each kind has two multinomials over hashed n-grams; the score is the sum of log ratios
per word, so that long and short documents share one threshold.  Everything runs in Spark's own
functions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.expressions import let

SPACE = r"[\x20\x09-\x0D]+"
#: Hash values of each kind of n-gram.
BUCKETS, KINDS = 1 << 14, 3
#: Added to both counts of an n-gram, so that rare ones tell little.
SMOOTHING = 5
#: Lowest score that is kept.  Among labelled documents left out of the trusted side, good ones score
#: above -0.5 and bad ones below -0.75.
THRESHOLD = -0.65
WINDOW = 5


def words(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line breaks; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(found: Column) -> Column:
    """Number of words in windows of five words that occur at least twice, the first time included."""
    none = F.lit(0).cast("long")

    def covered(starts: Column) -> Column:
        gap = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(gap, none, lambda total, n: total + n)

    def repeats(sorted_windows: Column) -> Column:
        same = lambda e, i: F.coalesce(F.get(sorted_windows, i)["h"] == e["h"], F.lit(False))
        twice = F.filter(sorted_windows, lambda e, i: same(e, i + 1) | (F.when(i > 0, same(e, i - 1)).otherwise(F.lit(False))))
        return let(F.sort_array(F.transform(twice, lambda e: e["at"])), covered)

    def check(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), none).otherwise(let(placed, repeats))

    starts = F.sequence(F.lit(1), F.size(found) - (WINDOW - 1))
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(found, i, WINDOW)))
    return F.when(F.size(found) <= WINDOW, none).otherwise(let(windows, check))


def buckets(found: Column) -> Column:
    """Hashed n-grams of some words: each word, each with the one before, and its last three characters.

    All pairs of equal words are one n-gram, as a word said twice tells more than which word it is.
    """

    def hashed(kind: int, *parts: Column) -> Column:
        return (F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)) + kind * BUCKETS).cast("int")

    def pair(word: Column, i: Column) -> Column:
        before = F.get(found, i - 1)
        return F.when(before == word, F.lit(BUCKETS)).otherwise(hashed(1, before, word))

    ending = F.transform(found, lambda w: hashed(2, F.substring(w, -3, 3)))
    return F.concat(F.transform(found, lambda w: hashed(0, w)), F.transform(found, pair), ending)


def gram_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How often each n-gram bucket occurs in all documents (n) and in trusted ones (t).

    Trusted documents are those that ``labels`` (doc_id, quality, toxic) gives quality 1
    and not toxic.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    # The ids grow with the corpus, so they are never broadcast: the texts are shuffled once at any size.
    trusted = trusted.withColumn("trusted", F.lit(1)).hint("merge")
    marked = docs.select("doc_id", "text").join(trusted, "doc_id", "left")
    grams = marked.select("trusted", F.explode(let(words(F.col("text")), buckets)).alias("bucket"))
    return grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count("trusted").alias("t"))


def log_ratios(docs: DataFrame, labels: DataFrame) -> Column:
    """log(trusted share / corpus share) of every bucket, as a constant array.

    All documents count for the corpus.  Without any trusted text every ratio is 0.
    """
    corpus, target = np.zeros((KINDS, BUCKETS)), np.zeros((KINDS, BUCKETS))
    for row in gram_counts(docs, labels).collect():  # at most one row a bucket
        corpus.flat[row["bucket"]], target.flat[row["bucket"]] = row["n"], row["t"]
    expected = corpus * (target.sum(1) / np.maximum(corpus.sum(1), 1))[:, None]
    ratio = np.log((target + SMOOTHING) / (expected + SMOOTHING)).ravel()
    return F.split(F.lit(",".join(f"{r:.5g}" for r in ratio)), ",").cast("array<double>")


def verdict(text: Column, ratios: Column, threshold: float = THRESHOLD) -> Column:
    """All measures of a text as one struct: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score, base_failed, kept."""
    clean = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(clean, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    as_long = lambda c: c.cast("long")

    def judged(m: Column) -> Column:
        failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
        kept = ~failed & (m["score"] >= threshold)
        return F.struct(*[m[n].alias(n) for n in names], failed.alias("base_failed"), kept.alias("kept"))

    def measured(found: Column) -> Column:
        total = F.aggregate(buckets(found), F.lit(0.0), lambda s, b: s + F.get(ratios, b))
        return let(
            F.struct(
                as_long(F.size(found)).alias("n_words"),
                as_long(F.length(F.array_join(found, ""))).alias("word_chars"),
                as_long(F.length(F.regexp_replace(clean, r"[^#*$%&|<>]+", ""))).alias("n_symbols"),
                let(lines, lambda x: as_long(F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
                repeated_words(found).alias("n_repeat_words"),
                (total / F.greatest(F.size(found), F.lit(1))).alias("score"),
            ),
            judged,
        )

    return let(words(text), measured)


def judge(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id and the measures and verdict of every whole text.

    A null or empty text has no words and fails.  Repeated rows are judged alike; other
    columns of ``docs`` are ignored.
    """
    found = docs.select("doc_id", verdict(F.col("text"), log_ratios(docs, labels), threshold).alias("found"))
    return found.select("doc_id", "found.*")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return docs.where(verdict(F.col("text"), log_ratios(docs, labels), threshold)["kept"])
