"""Find licence texts and notices by the digests of their canonical forms.

Two copies of a licence differ in letter case, punctuation, line breaks, spelling and
the line that names the copyright holder.  The canonical form drops those differences, so
that equal digests mean the same licence text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.expressions import let

#: Spellings that licence guidelines treat as equivalent, and signs written as words.
EQUIVALENT = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "acknowledgement": "acknowledgment",
    "noncommercial": "non commercial",
    "whilst": "while",
    "https": "http",
}
#: Names under which licences are referred to, by their short identifier.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
#: Licences whose text has no title of its own; copies put one of the names above it.
UNTITLED = ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")
#: A line that names a copyright holder or reserves all rights.  A year, a sign or a name follows
#: "copyright" there; in running text, which may break before the word, other words do.
HOLDER = (
    r"(?m)^[^\n\p{L}\p{N}]*(?:(?:(?i:copyright|\(c\))[ \t:,]*(?:(?i:\(c\)|by )|[©\d<\[{]|(?=\p{Lu})"
    r"(?!(?i:notice|licen[cs]e|holder|owner|law|treaty|disclaimer|permission|statement|interest|right|and |or |on |in |to |you ))"
    r")|©)[^\n]*|(?i:all rights reserved)[^\n\p{L}\p{N}]*)$"
)
VERBS = ("Licensed", "Released", "Distributed", "Published", "This work is licensed", "This software is licensed")


def canonical(text: Column) -> Column:
    """The canonical form of a text; its lines stay apart by single line breaks."""
    text = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), HOLDER, ""))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")

    def respelled(plain: Column) -> Column:
        found = plain
        for word, same in EQUIVALENT.items():
            found = F.regexp_replace(found, rf"\b{word}\b", same)
        return F.when(plain.rlike(rf"\b(?:{'|'.join(EQUIVALENT)})\b"), found).otherwise(plain)

    text = let(text, respelled)
    return F.regexp_replace(F.regexp_replace(text, r" *\n[ \n]*", "\n"), r"^[ \n]+|[ \n]+$", "")


def digest(canonical_text: Column) -> Column:
    """Digest of a canonical text; line breaks count as blanks."""
    return F.sha2(F.translate(canonical_text, "\n", " "), 256)


def _copies(licence: str, text: str) -> Iterator[str]:
    """The forms in which a licence's full text is passed on: with or without title, appendix and numbered conditions."""
    titles = [f"{the}{name}{short}" for name in NAMES[licence] for the in ("", "The ") for short in ("", f" ({licence})")]
    if licence not in UNTITLED:
        title, text = text.split("\n\n", 1)
        titles = [title]
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    bodies = {text, terms, terms + end}
    if licence in UNTITLED:
        bodies |= {re.sub(r"(?m)^ *\d\. ", "", body) for body in bodies}
    for body in sorted(bodies):
        yield body
        yield from (f"{title}\n{body}" for title in titles)


def known_licences(spark: SparkSession) -> DataFrame:
    """licence and text: the short notices, and the full texts kept beside this module."""
    notices = [
        (licence, f"{verb} under {the}{name}")
        for licence, names in NAMES.items()
        for name in names
        for verb in VERBS
        for the in ("", "the ", "a ")
    ]
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    named = [(f.stem.split("_")[0], f.read_text(encoding="utf-8")) for f in files]  # after "_": another wording
    full = [(licence, copy) for licence, text in named for copy in _copies(licence, text)]
    return spark.createDataFrame(notices + full, "licence string, text string")


def scan(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Documents that are a known licence text as a whole, or have a line that is a known notice.

    One row a match: doc_id, licence and line (from 0, null for the whole text).  Lines are
    counted without empty and copyright lines.  Null, empty and unlicensed texts give no
    row; repeated documents match each for itself.  ``known`` (licence, text) has to be a
    curated list: it is joined by digest, and Spark broadcasts it if it is small.
    """
    wanted = known.select(digest(canonical(F.col("text"))).alias("digest"), "licence")
    wanted = wanted.groupBy("digest").agg(F.min("licence").alias("licence"))
    plain = docs.select("doc_id", canonical(F.col("text")).alias("plain")).where("plain <> ''")
    lines = F.split("plain", "\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array(digest(F.col("plain"))), F.transform(lines, digest)))
    units = units.otherwise(F.array(digest(F.col("plain"))))
    found = plain.select("doc_id", F.posexplode(units).alias("at", "digest"))
    line = F.when(F.col("at") > 0, F.col("at") - 1).alias("line")
    return found.join(wanted, "digest").select("doc_id", "licence", line)
