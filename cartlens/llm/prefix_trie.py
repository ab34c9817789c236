"""Shared beginnings of conversations as a tree, with what storing each beginning once would save.

Every distinct sequence of first turns is a node.  An Euler tour enters each node, walks through
its children in the order of their conversations and leaves it again.  The tour is a linked list
of arcs spread over the cluster; ranking it gives each arc the sums of all arcs before it, and the
difference between leaving and entering a node is the sum over its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cartlens.llm import batches

#: So many arcs one task ranks together; they take about 200 MB.
TOGETHER = 1_000_000
#: Width of the id ranges in which siblings are ordered, and of those whose arcs are first joined.
BLOCK, NEAR = 1 << 16, 1 << 9

_NODE = ["depth", "x", "y"]


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and each number of first turns, 0 included.

    ``turns`` has conv_id, turn, role and text; a conversation's turns are ordered by turn (null
    first), then by role and content.  A missing role or text counts as empty, and repeated rows are
    turns of their own.  ``conversations`` lists all ids in conv_id, also those without turns.

    (depth, x, y) names the sequence of turns and (depth - 1, up_x, up_y) the one without the last;
    n_bytes is the UTF-8 length of the last text, and ``ends`` tells whether the conversation ends there.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", F.lit(1).alias("kind"), "turn", role.alias("role"), content.alias("content"),
                        F.octet_length(text).cast("long").alias("n_bytes"))
    roots = conversations.select("conv_id").where("conv_id is not null").distinct()
    rows = rows.where("conv_id is not null").unionByName(roots.withColumn("kind", F.lit(0)), allowMissingColumns=True)

    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "role", "content")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"depth": F.row_number().over(order) - 1, "ends": F.lead("kind").over(order).isNull()})
    # The exclusive or of one hash for each place and turn names the whole sequence; two make 128 bits.
    own = [F.when(F.col("kind") == 1, F.xxhash64(F.lit(i), "depth", "content")).otherwise(F.lit(0)) for i in (1, 2)]
    rows = rows.withColumns({"own_x": own[0], "own_y": own[1]})
    rows = rows.withColumns({"x": F.bit_xor("own_x").over(so_far), "y": F.bit_xor("own_y").over(so_far)})
    up = [F.col("x").bitwiseXOR(F.col("own_x")).alias("up_x"), F.col("y").bitwiseXOR(F.col("own_y")).alias("up_y")]
    return rows.select("conv_id", *_NODE, *up, F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"), "ends")


def end_digests(found: DataFrame) -> DataFrame:
    """ends_sha256 for each sequence with which conversations end: the digest of their ids.

    Ids are joined by commas in ascending order.  They come sorted and are hashed as they pass, so a
    task never holds the ids of a sequence, however many conversations share it.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        done: list[tuple] = []
        for part in parts:
            rows = zip(*(part.column(name).to_pylist() for name in (*_NODE, "conv_id")))
            for node, members in groupby(rows, key=lambda row: row[:3]):
                ids = ",".join(str(row[3]) for row in members).encode()
                if node == key:
                    digest.update(b"," + ids)
                    continue
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = node, hashlib.sha256(ids)
            if done:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*done))), [*_NODE, "ends_sha256"])
                done = []
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, digest.hexdigest())], [*_NODE, "ends_sha256"])

    ends = found.where("ends").select(F.col("depth").cast("long").alias("depth"), "x", "y", "conv_id")
    return ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id").mapInArrow(
        run, "depth long, x long, y long, ends_sha256 string"
    )


def trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes of the tree; see :func:`prefixes` for the input and how odd rows count.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves and saved_tokens (over the subtree, the node included; a node saves the bytes of its last
    text once for each member but one) and ends_sha256 (see :func:`end_digests`).  Without any
    conversation there is no node.
    """
    found = batches.stored(prefixes(turns, conversations), "prefixes")
    nodes = found.groupBy(F.col("depth").cast("long").alias("depth"), "x", "y", "up_x", "up_y").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("n_bytes").alias("n_bytes")
    )
    nodes = nodes.withColumn("block", F.floor(F.col("conv_id") / BLOCK)).join(end_digests(found), _NODE, "left")
    nodes = batches.stored(_with_relatives(batches.stored(nodes, "nodes")), "relatives")
    sign = F.when(F.col("arc") % 2 == 1, 1).otherwise(-1)
    subtree = prefix_sums(_tour(nodes)).groupBy("conv_id", F.floor(F.col("arc") / 2).alias("depth"))
    subtree = subtree.agg(*[F.sum(sign * F.col(name)).alias(total) for name, total in (("leaves", "n_leaves"), ("saved", "saved_tokens"))])
    empty = hashlib.sha256(b"").hexdigest()
    return nodes.join(subtree, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(empty)).alias("ends_sha256"),
    )


def _with_relatives(nodes: DataFrame) -> DataFrame:
    """Add each node's parent, number of children, first child and next sibling, each named by its conversation.

    Siblings are taken in blocks of neighbouring ids, so no task orders all children of one node.
    """
    above = [(F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y"), "block"]
    families = nodes.where("depth > 0").groupBy(*above).agg(F.min("conv_id").alias("first"), F.count("*").alias("size"))
    children = families.groupBy(*_NODE).agg(F.min("first").alias("first_child"), F.sum("size").alias("n_children"))
    blocks = families.withColumn("next_block", F.lead("first").over(Window.partitionBy(*_NODE).orderBy("block")))
    blocks = blocks.join(nodes.select(*_NODE, F.col("conv_id").alias("parent_conv_id")), _NODE)
    blocks = blocks.select(
        (F.col("depth") + 1).alias("depth"), F.col("x").alias("up_x"), F.col("y").alias("up_y"), "block", "parent_conv_id", "next_block"
    )
    siblings = Window.partitionBy("depth", "up_x", "up_y", "block").orderBy("conv_id")
    nodes = nodes.join(children, _NODE, "left").join(blocks, ["depth", "up_x", "up_y", "block"], "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_bytes",
        "ends_sha256", "first_child", F.coalesce(F.lead("conv_id").over(siblings), "next_block").alias("next_sibling"),
    )


def _tour(nodes: DataFrame) -> DataFrame:
    """The arcs of the tour.  Arc 2 d of a conversation enters its node of depth d, arc 2 d + 1 leaves it."""
    enter, leave = 2 * F.col("depth"), 2 * F.col("depth") + 1
    leaf, sibling = F.col("first_child").isNull(), F.col("next_sibling").isNotNull()
    down = F.struct(
        enter.alias("arc"), F.coalesce("first_child", "conv_id").alias("next_conv"), (enter + F.when(leaf, 1).otherwise(2)).alias("next_arc"),
        leaf.cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"),
    )
    none = F.lit(0).cast("long")
    up = F.struct(
        leave.alias("arc"), F.coalesce("next_sibling", "parent_conv_id").alias("next_conv"),
        (leave - F.when(sibling, 1).otherwise(2)).alias("next_arc"), none.alias("leaves"), none.alias("saved"),
    )
    return nodes.select("conv_id", F.explode(F.array(down, up)).alias("a")).select("conv_id", "a.*")


# ---- ranking a linked list ------------------------------------------------------------------

_STEP = (
    "conv_id long, arc long, leaves long, saved long, head_conv long, head_arc long, "
    "last boolean, next_conv long, next_arc long, run_leaves long, run_saved long"
)


def prefix_sums(arcs: DataFrame) -> DataFrame:
    """conv_id, arc and, for leaves and saved, the sums over all arcs before this one in the list.

    Runs of the list that lie in one task become single arcs.  While there are too many of these for
    one task, arcs join with their successors in pairs drawn at random, about a quarter in each
    round; every round is a written table.  The way back adds to each arc the sums of its run's head.
    """
    near = arcs.repartition(F.floor(F.col("conv_id") / NEAR))
    steps = [batches.stored(near.mapInArrow(_joined_runs, _STEP), "tour")]
    while (left := _runs(steps[-1])).count() > TOGETHER:
        steps.append(batches.stored(_pairs(left, len(steps)), "tour"))
    sums = left.coalesce(1).mapInArrow(_joined_runs, _STEP).select("conv_id", "arc", "leaves", "saved")
    for step in reversed(steps):
        heads = sums.select(
            F.col("conv_id").alias("head_conv"), F.col("arc").alias("head_arc"), F.col("leaves").alias("l"), F.col("saved").alias("s")
        )
        sums = step.join(heads, ["head_conv", "head_arc"]).select(
            "conv_id", "arc", (F.col("leaves") + F.col("l")).alias("leaves"), (F.col("saved") + F.col("s")).alias("saved")
        )
    return sums


def _runs(step: DataFrame) -> DataFrame:
    """The runs of a step as arcs of a shorter list."""
    return step.where("last").select(
        F.col("head_conv").alias("conv_id"), F.col("head_arc").alias("arc"), "next_conv", "next_arc",
        F.col("run_leaves").alias("leaves"), F.col("run_saved").alias("saved"),
    )


def _joined_runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for part in parts:
        held.append(part)
        if sum(p.num_rows for p in held) >= TOGETHER:
            yield from _joined(held)
            held = []
    if held:
        yield from _joined(held)


def _joined(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each arc with the head of its run and the sums from there, looking at these arcs alone."""
    rows = pa.Table.from_batches(held)
    if not rows.num_rows:
        return
    conv, arc, arc_after, leaves, saved = (rows[n].to_numpy() for n in ("conv_id", "arc", "next_arc", "leaves", "saved"))
    final = rows["next_conv"].is_null().to_numpy()
    conv_after = rows["next_conv"].fill_null(0).to_numpy()
    # Arcs as single numbers that keep the conversations of these rows apart.
    convs = np.unique(conv)
    step = max(arc.max(), arc_after.max()) + 1
    key = np.searchsorted(convs, conv) * step + arc
    place = np.minimum(np.searchsorted(convs, conv_after), len(convs) - 1)
    key_after = np.where((convs[place] == conv_after) & ~final, place * step + arc_after, -1)
    order = np.argsort(key)
    at = order[np.minimum(np.searchsorted(key, key_after, sorter=order), len(key) - 1)]
    last = key[at] != key_after

    n = len(key)
    before = np.arange(n)
    before[at[~last]] = np.flatnonzero(~last)
    sums = np.stack([leaves, saved])
    total = np.where(before == np.arange(n), 0, sums[:, before])
    while (before[before] != before).any():
        total += total[:, before]
        before = before[before]
    run = total + sums
    columns = [conv, arc, *total, conv[before], arc[before], last]
    columns = [pa.array(c) for c in columns] + [pa.array(conv_after, mask=final), *map(pa.array, (arc_after, *run))]
    out = pa.Table.from_arrays(columns, [c.split()[0] for c in _STEP.split(", ")])
    yield from out.to_batches(max_chunksize=100_000)


def _pairs(arcs: DataFrame, turn: int) -> DataFrame:
    """One round of joining arcs with their successors: those that draw 1 take a successor that drew 0."""

    def draw(conv: str, arc: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(turn), conv, arc), F.lit(2))

    takes = F.coalesce((draw("conv_id", "arc") == 1) & (draw("next_conv", "next_arc") == 0) & F.col("next_conv").isNotNull(), F.lit(False))
    given = draw("conv_id", "arc") == 0
    first = arcs.where(takes).select(*[F.col(c).alias(f"a_{c}") for c in arcs.columns])
    second = arcs.where(given)
    met = second.join(first, (F.col("a_next_conv") == F.col("conv_id")) & (F.col("a_next_arc") == F.col("arc")), "left")
    zero, alone = F.lit(0).cast("long"), F.col("a_conv_id").isNull()

    def row(conv, arc, leaves, saved, head_conv, head_arc, last, run_leaves, run_saved, next_conv="next_conv", next_arc="next_arc"):
        values = [conv, arc, leaves, saved, head_conv, head_arc, last, next_conv, next_arc, run_leaves, run_saved]
        names = [c.split()[0] for c in _STEP.split(", ")]
        return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(n) for v, n in zip(values, names)])

    single = row("conv_id", "arc", zero, zero, "conv_id", "arc", F.lit(True), "leaves", "saved")
    head = row("a_conv_id", "a_arc", zero, zero, "a_conv_id", "a_arc", F.lit(False), zero, zero)
    follower = row("conv_id", "arc", "a_leaves", "a_saved", "a_conv_id", "a_arc", F.lit(True),
                   F.col("leaves") + F.col("a_leaves"), F.col("saved") + F.col("a_saved"))
    joined = met.select(F.explode(F.when(alone, F.array(single)).otherwise(F.array(head, follower))).alias("s")).select("s.*")
    return joined.union(arcs.where(~takes & ~given).select(single.alias("s")).select("s.*"))
