"""Connected components of links between 64-bit ids, as rounds of Spark joins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm import batches

#: So many links a task looks at together before the shuffle; they take about 200 MB.
TOGETHER = 2_000_000


def contracted(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links with the same components, each from an id to the smallest id of its component."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    root, (x, y) = np.arange(len(ids)), place.reshape(2, -1)
    while (apart := root[x] != root[y]).any():
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(root[x], root[y]), np.minimum(root[x], root[y]))
        while (root[root] != root).any():
            root = root[root]
    own = root == np.arange(len(ids))
    return ids[~own], ids[root[~own]]


def _contract(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out() -> pa.RecordBatch:
        a, b = contracted(*(np.concatenate([part[name].to_numpy() for part in held]) for name in ("a", "b")))
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for part in parts:
        held.append(part)
        if sum(p.num_rows for p in held) >= TOGETHER:
            yield out()
            held = []
    if held:
        yield out()
        held = []
    batches.give_back()


def components(links: DataFrame) -> DataFrame:
    """id and root (the smallest id it is linked with over any path) for every id in ``links`` (a, b).

    Each task first replaces the links that it reads by links to the smallest id they reach.
    Then each round joins the links with the smallest neighbour of each end, which at least
    halves the longest path; links that became loops drop out.  Every round is a written
    table, so lost executors cost one round at most.
    """
    links = links.where("a <> b").select("a", "b").mapInArrow(_contract, "a long, b long")
    links, parent = batches.stored(links.distinct(), "links"), None
    while parent is None or not links.isEmpty():
        ends = links.union(links.select("b", "a"))
        least = ends.groupBy("a").agg(F.min("b").alias("b")).selectExpr("a as id", "least(a, b) as up")
        # Two steps up at once: the least neighbour of the least neighbour.
        above = least.selectExpr("id as up", "up as top")
        jump = batches.stored(least.join(above, "up").select("id", F.least("up", "top").alias("root")), "jumps")
        if parent is None:
            parent = jump
        else:
            renamed = jump.selectExpr("id as root", "root as top")
            parent = parent.join(renamed, "root", "left").select("id", F.coalesce("top", "root").alias("root"))
            parent = batches.stored(parent, "roots")
        moved = links.join(jump.selectExpr("id as a", "root as ta"), "a").join(jump.selectExpr("id as b", "root as tb"), "b")
        moved = moved.where("ta <> tb").select(F.greatest("ta", "tb").alias("a"), F.least("ta", "tb").alias("b"))
        links = batches.stored(moved.distinct(), "links")
    return parent
