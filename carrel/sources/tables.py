"""Typed scans and writes of the stored tables and request logs.

Parquet is the storage format: one folder (or file) per table under a root
path, read with its declared schema so that no job depends on inference.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from carrel import schema as S


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``name.parquet`` if present, else ``name``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if "://" in root or os.path.exists(candidate):
        return candidate
    return f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    Column pruning and predicate pushdown reach the Parquet reader, so callers
    should select and filter as early as convenient and let Catalyst push it.
    """
    return spark.read.schema(S.TABLES[name]).parquet(table_path(root, name))


def read_jdbc(spark: SparkSession, url: str, name: str, *, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """Scan one table from a relational database, split on an integer column.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one single-connection scan.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in S.TABLES[name].fields])


def write_table(df: DataFrame, path: str, *, mode: str = "errorifexists",
                partition_by: list[str] | None = None, sort_within: list[str] | None = None) -> None:
    """Write a snapshot as Parquet to a new path.

    Jobs write next snapshots to fresh paths and never over their inputs, so
    a failed run can simply be repeated. ``sort_within`` clusters rows inside
    each file (for row-group skipping on later lookups) without a global sort.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, column: str, path: str, *, mode: str = "errorifexists") -> None:
    """Write one prepared JSON text column as a folder of JSON-lines files."""
    df.select(column).write.mode(mode).text(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completely written folder lies at ``path``, in whatever store."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


class Tables:
    """Lazily read bundle of the eight tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def users(self) -> DataFrame:
        return self._read("users")

    @cached_property
    def rooms(self) -> DataFrame:
        return self._read("rooms")

    @cached_property
    def seats(self) -> DataFrame:
        return self._read("seats")

    @cached_property
    def reservations(self) -> DataFrame:
        return self._read("reservations")

    @cached_property
    def violations(self) -> DataFrame:
        return self._read("violations")

    @cached_property
    def booking_log(self) -> DataFrame:
        return self._read("booking_log")

    @cached_property
    def admin_requests(self) -> DataFrame:
        return self._read("admin_requests")

    @cached_property
    def admin_sessions(self) -> DataFrame:
        return self._read("admin_sessions")
