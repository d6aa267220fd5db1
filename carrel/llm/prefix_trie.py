"""What conversations share from their first turn on, as a tree with totals for each subtree.

Conversations that begin with the same turns share a path from the root. A
node is named by its depth and its smallest conversation: no other node of that depth
has it. To sum over subtrees without walking them, the tree is laid out as a
tour (Euler's): one arc enters each node and one leaves it. Each arc knows the next one,
list ranking numbers them all, and a subtree's total is the difference between
two running sums, where its top is left and where it is entered.

Nothing here depends on few children, few copies or short conversations: all
running values are scans that split busy keys over partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.llm.list_ranking import list_positions
from carrel.operators.scan import PART, Running, range_partition, running
from carrel.session import cut_lineage

ENTER, LEAVE = 0, 1
_PIECES = ("a", "b", "c", "d")


def number_turns(turns: DataFrame) -> DataFrame:
    """The rows of ``turns (conv_id, turn, role, text)`` with their ``position`` from 1 in their conversation.

    They are ordered by turn (null first), then role and text. Null roles and
    texts are empty. Rows without conv_id belong to no conversation and are left out.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Partition bounds are sampled on the driver, so they hold only the beginnings of texts.
    dealt = range_partition(rows.withColumn("opening", F.left("text", F.lit(100))), "conv_id", ["turn", "role", "opening"])
    return running(cut_lineage(dealt.drop("opening")), "conv_id", ["turn", "role", "text"],
                   [Running("position", "sum", F.lit(1), inclusive=True)]).select("conv_id", "position", "role", "text")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the tree of ``turns (conv_id, position, role, text)``, positions counting from 1.

    ``conversations (conv_id)`` may also name conversations without turns;
    they end at the root. Returns one row per node:

    - conv_id, the smallest conversation that passes or ends here, and depth;
    - parent_conv_id, that of the node above (null at the root);
    - n_convs, n_children and n_leaves, the childless nodes in its subtree;
    - saved_tokens, summed over its subtree: the characters of a node's last
      text, once for each conversation but one;
    - ends_sha256, a digest of the conversations that end here: their ids, ascending, joined by commas.

    Turns are equal if role and text are; a role or text must not be null.
    Equal conversations share all nodes. Without conversations there is no root.
    """
    if conversations is None:
        conversations = turns.select("conv_id")
    conversations = conversations.distinct()
    paths = _paths(turns)
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = cut_lineage(
        paths.groupBy("node").agg(
            F.first("parent").alias("parent"), F.first("position").alias("depth"), F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"), F.first("chars").alias("chars"))
        .unionByName(root.select(_node(F.lit(0), [F.lit(0)] * 4).alias("node"), F.lit(None).alias("parent"),
                                 F.lit(0).cast("bigint").alias("depth"), "conv_id", "n_convs", F.lit(0).alias("chars"))))
    tree = cut_lineage(_with_family(nodes))
    subtrees = _subtree_totals(tree)
    ends = (conversations.join(paths.groupBy("conv_id").agg(F.max_by("node", "position").alias("node")), "conv_id", "left")
            .select("conv_id", F.coalesce("node", _node(F.lit(0), [F.lit(0)] * 4)).alias("node")))
    return (tree.join(subtrees, ["conv_id", "depth"]).join(_digests(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))


def _node(depth: Column, sums: list[Column]) -> Column:
    """The name of a sequence of turns: 128 bits from its length and the sums over its turns."""
    values = [c.cast("bigint") for c in (depth, *sums)]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _paths(turns: DataFrame) -> DataFrame:
    """The node that each conversation reaches with each turn, and the node before.

    A turn adds four 32-bit numbers, hashed from its position, role and text.
    Their running sums tell sequences apart, and can be summed up in pieces.
    """
    content = [F.col("position").cast("bigint"), F.col("role"), F.col("text")]
    hashes = F.xxhash64(*content), F.xxhash64(F.lit(1), *content)
    halves = [half for h in hashes for half in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    rows = turns.select("conv_id", "position", F.length("text").alias("chars"),
                        *[half.alias(f"of_{p}") for p, half in zip(_PIECES, halves)])
    summed = running(rows, "conv_id", ["position"], [Running(p, "sum", F.col(f"of_{p}"), inclusive=True) for p in _PIECES])
    return cut_lineage(summed.select(
        "conv_id", F.col("position").cast("bigint").alias("position"), "chars",
        _node(F.col("position"), [F.col(p) for p in _PIECES]).alias("node"),
        _node(F.col("position") - 1, [F.col(p) - F.col(f"of_{p}") for p in _PIECES]).alias("parent")))


def _with_family(nodes: DataFrame) -> DataFrame:
    """Add each node's parent_conv_id, the sibling before it, n_children and its last child."""
    # Each family: first the parent, then its children by conv_id.
    family = (nodes.select(F.col("node").alias("family"), F.lit(None).cast(nodes.schema["conv_id"].dataType).alias("child"),
                           F.col("conv_id").alias("top"), F.lit(None).alias("row"))
              .unionByName(nodes.where("parent IS NOT NULL").select(
                  F.col("parent").alias("family"), F.col("conv_id").alias("child"), F.lit(None).alias("top"),
                  F.struct("node", "depth", "conv_id", "n_convs", "chars").alias("row"))))
    placed = running(family, "family", ["child"], [Running("parent_conv_id", "max", F.col("top")),
                                                   Running("sibling", "max", F.col("child"))])
    children = (nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
                .agg(F.count("*").alias("n_children"), F.max("conv_id").alias("last_child")))
    return (placed.where("row IS NOT NULL").select("row.*", "parent_conv_id", "sibling")
            .unionByName(nodes.where("parent IS NULL").select("node", "depth", "conv_id", "n_convs", "chars"), True)
            .join(children, "node", "left").fillna(0, ["n_children"]))


def _arc(conv_id: str, depth: Column, side: int) -> Column:
    return F.struct(F.col(conv_id).alias("conv_id"), (depth * 2 + side).alias("step"))


def _subtree_totals(tree: DataFrame) -> DataFrame:
    """n_leaves and saved_tokens of the subtree below each node (conv_id, depth)."""
    depth = F.col("depth")
    entered = tree.where("depth > 0").select(
        F.when(F.col("sibling").isNull(), _arc("parent_conv_id", depth - 1, ENTER))
        .otherwise(_arc("sibling", depth, LEAVE)).alias("item"), _arc("conv_id", depth, ENTER).alias("next"))
    left = tree.select(
        F.when(F.col("n_children") == 0, _arc("conv_id", depth, ENTER))
        .otherwise(_arc("last_child", depth + 1, LEAVE)).alias("item"), _arc("conv_id", depth, LEAVE).alias("next"))
    tour = list_positions(entered.unionByName(left)).select(
        "item.conv_id", F.floor(F.col("item.step") / 2).alias("depth"), "position", (F.col("item.step") % 2 == ENTER).alias("enters"))
    own = [F.when(F.col("enters"), value).otherwise(0).cast("bigint").alias(name) for name, value in (
        ("leaf", (F.col("n_children") == 0).cast("int")), ("saved", (F.col("n_convs") - 1) * F.col("chars")))]
    arcs = tour.join(tree, ["conv_id", "depth"]).select("conv_id", "depth", "position", *own, F.lit(0).alias("tour"))
    sums = running(arcs, "tour", ["position"], [Running("n_leaves", "sum", F.col("leaf"), inclusive=True),
                                                Running("saved_tokens", "sum", F.col("saved"), inclusive=True)])
    # Sums never fall, and where a node is entered they already hold its own share.
    return sums.groupBy("conv_id", "depth").agg(*[
        (F.max(total) - F.min(total) + F.max(own)).alias(total) for total, own in (("n_leaves", "leaf"), ("saved_tokens", "saved"))])


def _digests(ends: DataFrame) -> DataFrame:
    """A digest of the conv_ids of each node in ``ends (conv_id, node)``.

    A digest has to be taken in order. Partitions first join their ids to
    texts, so that a node where very many conversations end becomes few rows.
    """
    dealt = range_partition(ends, "node", ["conv_id"])
    texts = (dealt.groupBy("node", PART).agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
             .select("node", PART, F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None
        done: list = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["node"] != node:
                    if sha:
                        done.append({"node": node, "ends_sha256": sha.hexdigest()})
                    node, sha = row["node"], hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(row["ids"].encode())
            kind = batch.schema.field("node").type
            yield pa.RecordBatch.from_pylist(done, pa.schema([("node", kind), ("ends_sha256", pa.string())]))
            done = []
        if sha:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": sha.hexdigest()}],
                                             pa.schema([("node", kind), ("ends_sha256", pa.string())]))

    return (texts.repartition("node").sortWithinPartitions("node", PART)
            .mapInArrow(digest, "node struct<a: bigint, b: bigint>, ends_sha256 string"))
