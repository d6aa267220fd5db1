"""Identifiers: serial ids for new rows, request-derived UUIDs, check-in codes.

Serial ids continue after the largest stored id in the order of the commands
that create them. Numbering is done without a single-partition window: rows
are range-partitioned on the order, each partition counts its rows, and a
small table of per-partition offsets (one row per partition) is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from carrel.session import cut_lineage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def number_rows(df: DataFrame, order: list[str], name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Add a dense 1-based ``name`` following the total order ``order``.

    ``order`` must be unique per row (add a key as a tie-breaker), so that
    the numbering is deterministic and re-computation after a lost executor
    gives the same numbers.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local = (df.repartitionByRange(n, *order)
             .sortWithinPartitions(*order)
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_local", F.monotonically_increasing_id()
                         .bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    # Materialise once so that the counts and the rows come from one evaluation.
    local = cut_lineage(local)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition, so this window and broadcast are bounded by the
    # partition count, not by the data.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1)
            .drop("_part", "_local", "_offset"))


def max_id(table: DataFrame, column: str = "id") -> Column:
    """Scalar subquery: the largest id of ``table``, 0 when it is empty."""
    return table.select(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def with_new_ids(df: DataFrame, table: DataFrame, order: list[str], name: str,
                 column: str = "id") -> DataFrame:
    """Give each row of ``df`` a fresh serial id above every id of ``table``, in ``order``."""
    return (number_rows(df, order, name="_n")
            .withColumn(name, (max_id(table, column) + F.col("_n")).cast("bigint"))
            .drop("_n"))


def uuid_from(*parts: Column) -> Column:
    """A UUID-shaped lower-case id derived from the request (version-4 layout).

    Deterministic, so that a repeated run assigns the same id, unlike ``uuid()``.
    """
    h = F.md5(F.concat_ws(":", F.lit("carrel"), *[p.cast("string") for p in parts]))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.concat(F.lit("8"), F.substring(h, 18, 3)),
                       F.substring(h, 21, 12))


def six_digit_code(secret: str, *parts: Column) -> Column:
    """Six decimal digits, leading zeros kept, from a keyed SHA-256 of ``parts``.

    The same inputs always give the same code; without ``secret`` the code
    cannot be derived from the parts. Codes need not be unique.
    """
    h = F.sha2(F.concat_ws(":", F.lit(secret), *[p.cast("string") for p in parts]), 256)
    value = F.conv(F.substring(h, 1, 12), 16, 10).cast("decimal(20,0)")
    return F.lpad((value % 1000000).cast("bigint").cast("string"), 6, "0")
