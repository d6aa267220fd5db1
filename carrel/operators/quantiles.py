"""Exact per-group order statistics without sorting a whole group in one task.

The k-th smallest value of a group is found in two histogram passes: counts
per coarse bucket locate the bucket holding rank k, then counts per exact
value inside that one bucket locate the value. Both passes aggregate with
map-side combining, and the ranking windows run over the small count tables,
whose size is bounded by the value range, not by the number of rows. A group
holding a third of all rows therefore costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _pick(counts: DataFrame, group: list[str], order: str, rank: Column) -> DataFrame:
    """Row of ``counts`` whose cumulative count first reaches ``rank``."""
    w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w))
    return cum.filter((F.col("_cum") - F.col("_c") < rank) & (rank <= F.col("_cum")))


def kth_smallest(df: DataFrame, group: list[str], value: str, rank: Column,
                 bucket_width: int) -> DataFrame:
    """``(group..., _k, value)``: the ``_k``-th smallest integer ``value`` per group.

    ``rank`` is an expression over ``_n`` (the group's row count) giving the
    1-based rank wanted, for example ``ceil(_n / 2)`` for the lower median.
    """
    coarse = (df.groupBy(*group, F.floor(F.col(value) / bucket_width).alias("_b"))
              .agg(F.count(F.lit(1)).alias("_c")))
    totals = coarse.groupBy(*group).agg(F.sum("_c").alias("_n"))
    coarse = coarse.join(totals, group).withColumn("_k", rank)
    target = (_pick(coarse, group, "_b", F.col("_k"))
              .select(*group, "_b", "_n", "_k",
                      (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r")))
    inside = (df.withColumn("_b", F.floor(F.col(value) / bucket_width))
              .join(target.select(*group, "_b"), [*group, "_b"], "left_semi")
              .groupBy(*group, F.col(value)).agg(F.count(F.lit(1)).alias("_c")))
    inside = inside.join(target.select(*group, "_n", "_k", "_r"), group)
    return _pick(inside, group, value, F.col("_r")).select(*group, "_n", "_k", value)
