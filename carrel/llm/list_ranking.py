"""Number the items of a linked list that is spread over a table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.session import cut_lineage


def list_positions(links: DataFrame, small: int = 10_000) -> DataFrame:
    """Positions, from 1, of all items of the list that ``links (item, next)`` describes.

    Items of any comparable type may be linked, each once. As long as more
    than ``small`` items are left, about a third of them leave the list: those
    whose random number, drawn anew each time, is below that of both
    neighbours. The item before takes over the distance to the item behind.
    The rest of the list is walked in one task. Then the items come back in
    reverse order, each a known distance before one whose place is known. All
    rounds together move a few times as many rows as the list has.
    """
    items = cut_lineage(
        links.select(F.col("item").alias("id"), "next", F.lit(None).alias("previous"), F.lit(1).cast("bigint").alias("step"))
        .unionByName(links.select(F.col("next").alias("id"), F.lit(None).alias("next"), F.col("item").alias("previous"),
                                  F.lit(0).cast("bigint").alias("step")))
        .groupBy("id").agg(F.max("next").alias("next"), F.max("previous").alias("previous"), F.sum("step").alias("step")))
    total = left = items.count()
    if not total:
        return links.select("item", F.lit(0).cast("bigint").alias("position"))
    rounds = []
    while left > small:
        drawn = lambda c: F.xxhash64(F.lit(len(rounds)), c)
        leaves = F.coalesce((drawn("id") < drawn("previous")) & (drawn("id") < drawn("next"))
                            & F.col("previous").isNotNull() & F.col("next").isNotNull(), F.lit(False))
        gone = items.where(leaves)
        none = F.lit(None)
        # A neighbour's new link counts before its own, which still names the item that left.
        told = (items.where(~leaves).select("id", none.alias("new_next"), none.alias("new_previous"), "next", "previous", "step")
                .unionByName(gone.select(F.col("previous").alias("id"), F.col("next").alias("new_next"), none.alias("new_previous"),
                                         none.alias("next"), none.alias("previous"), "step"))
                .unionByName(gone.select(F.col("next").alias("id"), none.alias("new_next"), F.col("previous").alias("new_previous"),
                                         none.alias("next"), none.alias("previous"), F.lit(0).cast("bigint").alias("step"))))
        rounds.append(gone.select("id", "next", "step"))
        items = cut_lineage(told.groupBy("id").agg(
            F.coalesce(F.max("new_next"), F.max("next")).alias("next"),
            F.coalesce(F.max("new_previous"), F.max("previous")).alias("previous"), F.sum("step").alias("step")))
        left = items.count()
    behind = items.coalesce(1).mapInArrow(
        _walk, f"id {links.schema['item'].dataType.simpleString()}, behind bigint")
    for gone in reversed(rounds):
        behind = cut_lineage(behind)
        behind = behind.unionByName(gone.join(behind.withColumnRenamed("id", "next"), "next")
                                    .select("id", (F.col("behind") + F.col("step")).alias("behind")))
    return behind.select(F.col("id").alias("item"), (F.lit(total) - F.col("behind")).alias("position"))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many items lie behind each one of a short list."""
    first, *others = batches
    items = [item for batch in (first, *others) for item in batch.to_pylist()]
    follower = {repr(item["previous"]): item for item in items}
    order, item, behind = [], follower.get("None"), sum(item["step"] for item in items)
    while item is not None:
        order.append({"id": item["id"], "behind": behind})
        behind -= item["step"]
        item = follower.get(repr(item["id"]))
    yield pa.RecordBatch.from_pylist(order, pa.schema([first.schema.field("id"), ("behind", pa.int64())]))
