"""Token totals by source, language and tokenizer version, kept up to date by batches of changes.

The store is a folder with one sub-folder a batch: ``entries`` (what the batch changed per
document, signed) and ``totals`` (the sums of those entries).  A batch is committed by one
atomic write of its ``totals``; committing the same batch again changes nothing.  Reading
adds up the committed batches, so no total is ever rewritten.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import batches, bpe

KEYS = ("source", "lang", "tokenizer")
ENTRIES = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, version: str) -> DataFrame:
    """doc_id, source, lang, tokenizer and n_tokens of every whole text; a null text has none."""

    def make():
        encoder = bpe.forced_cut_encoder(tokenizer)

        def each(batch: pa.RecordBatch) -> dict:
            ids = encoder.encode(batch["text"].to_pylist())
            kept = {c: batch[c] for c in ("doc_id", "source", "lang")}
            return kept | {"tokenizer": [version] * len(ids), "n_tokens": [len(i) // 4 for i in ids]}

        return each

    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    return batches.map_slices(docs.select("doc_id", "source", "lang", "text"), make, schema)


class TokenTotals:
    """Totals under ``path``, changed by :meth:`commit` and read by :meth:`totals`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _folder(self, batch: int, part: str) -> str:
        return f"{self.path}/{part}/batch={batch}"

    def _committed(self, batch: int) -> bool:
        jvm = self.spark.sparkContext._jvm
        done = jvm.org.apache.hadoop.fs.Path(self._folder(batch, "totals") + "/_SUCCESS")
        return done.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(done)

    def _read(self, part: str, schema: str, upto: Iterable[int]) -> DataFrame:
        paths = [self._folder(b, part) for b in upto]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def batches(self) -> list[int]:
        """Numbers of the committed batches; they count up from 0."""
        found = 0
        while self._committed(found):
            found += 1
        return list(range(found))

    def counted(self) -> DataFrame:
        """What the store holds now for each document and tokenizer: the sum of its entries."""
        sums = self._read("entries", ENTRIES, self.batches()).groupBy("doc_id", *KEYS)
        sums = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 or tokens <> 0")

    def commit(self, batch: int, counts: DataFrame, deleted: DataFrame | None = None) -> bool:
        """Apply a batch: new or revised ``counts`` (see :func:`count_tokens`), and ``deleted`` (doc_id).

        Documents already counted get a negative entry with their old count, source and
        language before the new one.  Repeated rows in ``counts`` are separate documents;
        rows without a doc_id are only ever added.  Returns False, changing nothing, if the
        batch was committed before.  Batches are numbered from 0 without gaps.
        """
        done = self.batches()
        if batch < len(done):
            return False
        if batch > len(done):
            raise ValueError(f"batch {len(done)} comes before batch {batch}")
        added = batches.stored(
            counts.select("doc_id", *KEYS, F.lit(1).cast("long").alias("documents"), F.col("n_tokens").alias("tokens")),
            "token-counts",
        )
        entries = added
        if done:
            old = self.counted()
            revised = old.join(added.select("doc_id", "tokenizer").distinct(), ["doc_id", "tokenizer"], "left_semi")
            if deleted is not None:
                gone = old.join(deleted.select("doc_id").distinct(), "doc_id", "left_semi")
                revised = revised.unionByName(gone).distinct()
            undone = revised.withColumns({"documents": -F.col("documents"), "tokens": -F.col("tokens")})
            entries = added.unionByName(undone.select(added.columns))
        entries.write.mode("overwrite").parquet(self._folder(batch, "entries"))
        stored = self._read("entries", ENTRIES, [batch])
        sums = stored.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.write.mode("overwrite").parquet(self._folder(batch, "totals"))
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, documents and tokens over all committed batches; empty groups are left out."""
        schema = ENTRIES.removeprefix("doc_id long, ")
        sums = self._read("totals", schema, self.batches()).groupBy(*KEYS)
        sums = sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents <> 0 or tokens <> 0")
