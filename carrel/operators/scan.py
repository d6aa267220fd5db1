"""Running aggregates per key that stay distributed when one key holds most rows.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task. Here rows are range-partitioned on ``(key, order)`` instead, so a busy
key is split across consecutive partitions by its order columns. Running
aggregates are computed inside each ``(partition, key)`` group, and only the
keys at the two edges of a partition can continue into a neighbour: their
per-partition totals (at most two rows per partition, a bound set by the
partition count, not the data) are combined into carry-in values that are
joined back and folded into the local results. Supported operations are the
associative ``max`` and ``sum``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carrel.session import cut_lineage

PART = "_scan_part"


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``op`` of ``value`` over the earlier rows of the key.

    ``inclusive`` also counts the current row.
    """

    name: str
    op: str
    value: Column
    inclusive: bool = False


def _agg(op: str, c: Column) -> Column:
    return {"max": F.max, "sum": F.sum}[op](c)


def _combine(op: str, a: Column, b: Column) -> Column:
    if op == "max":
        return F.greatest(a, b)
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def range_partition(df: DataFrame, key: str, order: list[str],
                    partitions: int | None = None) -> DataFrame:
    """Range-partition on ``(key, order)`` and record the partition in ``_scan_part``."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, key, *order).withColumn(PART, F.spark_partition_id())


def running(df: DataFrame, key: str, order: list[str], specs: list[Running],
            partitions: int | None = None) -> DataFrame:
    """Add each spec's running aggregate per ``key`` in ``order`` (a total order per key).

    If ``df`` already carries ``_scan_part`` from :func:`range_partition`
    (for example from an earlier call), its partitioning is reused.
    """
    if PART not in df.columns:
        # Materialised once: every branch below must see the same partitioning,
        # and the range bounds come from sampling.
        df = cut_lineage(range_partition(df, key, order, partitions))
    local_w = Window.partitionBy(PART, key).orderBy(*order)
    before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df
    for s in specs:
        local = local.withColumn(f"_loc_{s.name}",
                                 _agg(s.op, s.value).over(upto if s.inclusive else before))
    # Keys at the edges of each partition, and their totals there.
    edges = df.groupBy(PART).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    edge_keys = (edges.select(PART, F.col("_first").alias(key))
                 .unionByName(edges.select(PART, F.col("_last").alias(key))).distinct())
    totals = (df.join(F.broadcast(edge_keys), [PART, key], "left_semi")
              .groupBy(PART, key)
              .agg(*[_agg(s.op, s.value).alias(f"_tot_{s.name}") for s in specs]))
    # Carry into (partition, key): the totals of the same key in earlier partitions.
    # The table has at most two rows per partition.
    carry_w = (Window.partitionBy(key).orderBy(PART)
               .rowsBetween(Window.unboundedPreceding, -1))
    carries = totals.select(PART, key, *[_agg(s.op, F.col(f"_tot_{s.name}")).over(carry_w)
                                         .alias(f"_carry_{s.name}") for s in specs])
    joined = local.join(F.broadcast(carries), [PART, key], "left")
    for s in specs:
        joined = joined.withColumn(s.name, _combine(s.op, F.col(f"_carry_{s.name}"),
                                                    F.col(f"_loc_{s.name}")))
    return joined.drop(*[f"_loc_{s.name}" for s in specs], *[f"_carry_{s.name}" for s in specs])
