"""Reservations laid out for lookups: by page of the list, and by user, seat and time at once."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions.ids import number_rows
from carrel.operators.listing import newest_first

#: Pages that share a folder.
PAGES_PER_SECTION = 5_000
_BITS = 8


def with_pages(reservations: DataFrame, page_size: int = 20) -> DataFrame:
    """All rows with their ``position`` in the list, newest first, and their ``page``, both from 1.

    Positions come from row counts per range partition, not from one global window.
    """
    numbered = number_rows(reservations, newest_first(), "position")
    return numbered.withColumn("page", F.floor((F.col("position") - 1) / page_size) + 1)


def page_index(paged: DataFrame) -> DataFrame:
    """One row per page: how many reservations it holds, and its first and last one."""
    edge = F.struct("created_at", "id")
    return (paged.groupBy("page").agg(F.count("*").alias("reservations"), F.min_by(edge, "position").alias("first"),
                                      F.max_by(edge, "position").alias("last"))
            .select("page", "reservations", *[F.col(f"{side}.{c}").alias(f"{side}_{c}")
                                              for side in ("first", "last") for c in ("created_at", "id")]))


def _section(page: Column) -> Column:
    return F.floor((page - 1) / PAGES_PER_SECTION).cast("int")


def write_pages(paged: DataFrame, path: str) -> None:
    """Write rows with pages to a new folder, in order, with a subfolder for each run of pages."""
    (paged.withColumn("section", _section(F.col("page"))).sortWithinPartitions("section", "position")
     .write.partitionBy("section").parquet(path))


def read_page(spark: SparkSession, path: str, page: int) -> DataFrame:
    """One page, in order. Only its subfolder is opened, and there only row groups that can hold it."""
    rows = spark.read.parquet(path)
    return rows.filter((F.col("section") == _section(F.lit(page))) & (F.col("page") == page)).orderBy("position").drop("section", "page")


def clustering_key(reservations: DataFrame) -> DataFrame:
    """Add ``cluster``, which interleaves the bits of user, seat and start time.

    Each is first cut into up to 256 ranges with about equally many rows, so that
    busy users and seats do not take up the key. Rows close in all three get close keys.
    """
    names = ("user_id", "seat_id", "start")
    rows = reservations.withColumn("start", F.unix_seconds(F.col("start_time").cast("timestamp")).cast("double"))
    cuts = rows.approxQuantile(list(names), [i / (1 << _BITS) for i in range(1, 1 << _BITS)], 0.001)
    splits = [[float("-inf"), *sorted({0.0, *c}), float("inf")] for c in cuts]
    ranged = Bucketizer(splitsArray=splits, inputCols=list(names), outputCols=[f"{n}_range" for n in names]).transform(
        rows.withColumns({n: F.col(n).cast("double") for n in names}))
    # Columns with few ranges spread them over all bits, or they would count for less.
    spread = {name: F.floor(F.col(f"{name}_range") * (1 << _BITS) / len(found)).cast("int") for name, found in zip(names, splits)}
    bits = [F.shiftleft(F.shiftright(spread[name], bit).bitwiseAND(F.lit(1)), len(names) * bit + place)
            for place, name in enumerate(names) for bit in range(_BITS)]
    return (ranged.withColumn("cluster", reduce(Column.bitwiseOR, bits)).withColumns({n: F.col(n).cast("bigint") for n in names[:2]})
            .select(*reservations.columns, "cluster"))


def write_clustered(reservations: DataFrame, path: str, rows_per_part: int) -> None:
    """Write ``reservations`` to a new folder so that close rows share files."""
    parts = max(1, -(-reservations.count() // rows_per_part))
    (clustering_key(reservations).repartitionByRange(parts, "cluster", "id").sortWithinPartitions("cluster", "id")
     .drop("cluster").write.parquet(path))


def zones(spark: SparkSession, path: str) -> DataFrame:
    """What each file of a clustered folder can hold: row count, ranges of user, seat and time, statuses."""
    ranges = [F.struct(F.min(c).alias("first"), F.max(c).alias("last")).alias(c) for c in ("user_id", "seat_id", "start_time")]
    return (spark.read.schema(S.RESERVATIONS).parquet(path).groupBy(F.col("_metadata.file_name").alias("file"))
            .agg(F.count("*").alias("reservations"), *ranges, F.array_sort(F.collect_set("status")).alias("statuses")))
