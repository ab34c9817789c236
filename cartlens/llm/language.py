"""Tell the language of whole texts: first the language family, then the language within it.

Both steps use linear support vector machines on the shares of hashed character trigrams,
one machine for each pair of classes; the class that wins most pairs is predicted.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm import batches
from cartlens.llm.expressions import free_name

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ca", "ro"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"],
}
FEATURES = 4096
#: Labelled documents used for each language, about; chosen by a hash of their ids.
SAMPLE = 1000
UNKNOWN = "und"
#: Lowest score of a language in the pipeline; documents in a learned language score higher.
SURE = 0.4
_LATIN = re.compile("[A-Za-z]")


def _has_letter(text: str) -> bool:
    """Whether any character is a letter; digits and numbers like ½ are none."""
    return bool(_LATIN.search(text)) or any(map(str.isalpha, text))


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of the texts' bytes in lower case, one after another, and where each text starts."""
    raw = [(" " + t.lower() + "  ").encode("utf-8", "replace") for t in texts]
    seen = np.frombuffer(b"".join(raw) + b"  ", np.uint8).astype(np.uint32)
    code = (seen[:-2] * 65536 + seen[1:-1] * 256 + seen[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return code, np.concatenate([[0], np.cumsum([len(r) for r in raw])[:-1]]).astype(np.int64)


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


@dataclass
class PairwiseMachines:
    """One-versus-one linear machines between some classes."""

    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray  # a row for each trigram, a column for each pair
    bias: np.ndarray

    def vote(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and confidence of the winner in each row; more won pairs first, then larger margins."""
        wins = np.zeros((len(margins), len(self.classes)))
        sure = np.zeros_like(wins)
        for k, (a, b) in enumerate(self.pairs):
            share = 1 / (1 + np.exp(-np.clip(2 * margins[:, k], -30, 30)))
            sure[:, a] += share
            sure[:, b] += 1 - share
            wins[:, a] += margins[:, k] >= 0
            wins[:, b] += margins[:, k] < 0
        rivals = max(1, len(self.classes) - 1)
        best = np.argmax(wins + sure / (rivals + 1), axis=1)
        return best, sure[np.arange(len(best)), best] / rivals if self.pairs else np.ones(len(best))


def _fit(rows: DataFrame, column: str, classes: list[str]) -> PairwiseMachines:
    pairs = list(combinations(range(len(classes)), 2))
    weights, bias = np.zeros((FEATURES, len(pairs)), np.float32), np.zeros(len(pairs))
    machine = LinearSVC(maxIter=10, regParam=1e-3, featuresCol="features", labelCol="label")
    for k, (a, b) in enumerate(pairs):
        label = F.when(F.col(column) == classes[a], 1.0).otherwise(0.0)
        model = machine.fit(rows.where(F.col(column).isin(classes[a], classes[b])).withColumn("label", label))
        weights[:, k], bias[k] = model.coefficients.toArray(), model.intercept
    return PairwiseMachines(classes, pairs, weights, bias)


@dataclass
class LanguageModel:
    """The machine between families and those inside each family."""

    families: PairwiseMachines
    inside: dict[str, PairwiseMachines]

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 without any letter."""
        known = [i for i, t in enumerate(texts) if t and _has_letter(t)]
        languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not known or not self.families.classes:
            return languages, scores
        code, starts = trigrams([texts[i] for i in known])
        lengths = np.diff(np.append(starts, len(code)))[:, None]

        def margins(machines: PairwiseMachines) -> np.ndarray:
            if not machines.pairs:
                return np.zeros((len(known), 0))
            sums = [np.add.reduceat(np.take(w, code), starts) for w in machines.weights.T]
            return np.stack(sums, axis=1) / lengths + machines.bias

        family, sure = self.families.vote(margins(self.families))
        for f, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == f)
            if len(rows):
                machines = self.inside[name]
                best, inner = machines.vote(margins(machines)[rows])
                for row, b, s in zip(rows.tolist(), best.tolist(), (inner * sure[rows]).tolist()):
                    languages[known[row]], scores[known[row]] = machines.classes[b], s
        return languages, scores


def learn(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Fit the machines on about ``sample`` rows of ``labelled`` (doc_id, text, lang) for each language.

    Rows without a language, an id or a text are not used.
    """
    labelled = labelled.select("doc_id", "text", "lang").dropna()
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (place < int(np.ceil(1e6 * sample / n))))

    def make():
        def each(batch) -> dict:
            code, starts = trigrams(batch["text"].to_pylist())
            shares = [np.bincount(c, minlength=FEATURES) / len(c) for c in np.split(code, starts[1:])]
            return {"lang": batch["lang"], "shares": [s.astype(np.float32) for s in shares]}

        return each

    rows = batches.map_slices(labelled.where(chosen), make, "lang string, shares array<float>")
    rows = batches.stored(rows, "language-sample").withColumn("features", array_to_vector("shares"))
    families: dict[str, list[str]] = {}
    for lang in sorted(counts):
        families.setdefault(family_of(lang), []).append(lang)
    family = F.lit(None).cast("string")
    for name, members in families.items():
        family = F.when(F.col("lang").isin(members), name).otherwise(family)
    rows = rows.withColumn("family", family)
    inside = {name: _fit(rows, "lang", members) for name, members in families.items()}
    return LanguageModel(_fit(rows, "family", list(families)), inside)


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct of the language and its score for each text."""

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        languages, scores, some, size = [], [], [], 0
        for t in [*texts, None]:
            some.append(t)
            size += len(t or "")
            if size > batches.SLICE_BYTES // 4 or len(languages) + len(some) > len(texts):
                found = model.predict(some)
                languages, scores = languages + found[0], scores + found[1]
                some, size = [], 0
        return pd.DataFrame({"lang": languages[: len(texts)], "score": scores[: len(texts)]})

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no model is fitted on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def identify(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every whole text.

    Learns from the texts and languages of the documents that aren't held out.  A text that
    is null or has no letter is ``und`` with score 0; repeated rows are predicted alike.
    """
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def keep_identified(docs: DataFrame, least: float = SURE) -> DataFrame:
    """The rows of ``docs`` whose language can be told with a score of ``least``, with all their columns.

    A missing ``lang`` is filled with the predicted one.
    """
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    name = free_name(docs, "predicted")
    found = docs.withColumn(name, predicted(F.col("text"), model))
    found = found.where((F.col(name)["lang"] != UNKNOWN) & (F.col(name)["score"] >= least))
    return found.withColumn("lang", F.coalesce("lang", F.col(name)["lang"])).drop(name)
