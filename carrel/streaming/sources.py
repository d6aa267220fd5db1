"""Streaming sources and sinks shared by the streaming jobs.

The booking log is read with the file source and its declared schema. Event
time is the request's ``ts``; watermarks need a zoned timestamp, so it is
converted from the stored UTC wall time by its epoch value, which does not
depend on the session time zone.

Sinks write each micro-batch to a folder named after the batch id with
overwrite, so a batch that is run again after a failure or restart replaces
its own output instead of adding a second copy: exactly-once output on top
of the engine's at-least-once batch execution.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions.timefmt import ntz
from carrel.sources.tables import table_path

EPOCH = datetime(1970, 1, 1)
BATCH_COLUMN = "batch_id"


def stream_path(root: str, name: str) -> str:
    """Path the file source can watch: the table folder, or a glob for a single-file table."""
    path = table_path(root, name)
    return f"{path}*" if os.path.isfile(path) else path


def read_stream(spark: SparkSession, root: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows appended to one table, with its declared schema."""
    reader = spark.readStream.schema(S.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(root, name))


def event_time(ts: Column) -> Column:
    """A zoned timestamp for watermarks, equal in epoch value to the UTC wall time ``ts``."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(EPOCH), ts))


def wall_time(ts: Column) -> Column:
    """Back from an event-time timestamp to UTC wall time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), ntz(EPOCH))


def deduplicated(stream: DataFrame, lateness: str) -> DataFrame:
    """One row per request: copies sharing ``seq`` within the allowed lateness collapse.

    Rows arriving more than ``lateness`` behind the latest event time seen
    are dropped by the watermark; the job that needs every row finds them by
    comparing its output with the log.
    """
    return (stream.withColumn("_event", event_time(F.col("ts")))
            .withWatermark("_event", lateness)
            .dropDuplicatesWithinWatermark(["seq"]))


def write_batch(df: DataFrame, target: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``target/batch_id=N``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{target}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame:
    """All batches written by :func:`write_batch`, with the ``batch_id`` column."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} long")
    return reader.parquet(target)


def read_some_batches(spark: SparkSession, target: str, schema: str, batch_ids: Iterable[int]) -> DataFrame:
    """The named batches only, so that the cost does not grow with the age of the stream."""
    return (spark.read.schema(f"{schema}, {BATCH_COLUMN} long").option("basePath", target)
            .parquet(*[f"{target}/{BATCH_COLUMN}={batch_id}" for batch_id in batch_ids]))


def latest_per_key(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The last written row per key of an upsert log written by :func:`write_batch`."""
    df = read_batches(spark, target)
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
