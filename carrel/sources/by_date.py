"""Reservations stored by start date, so that work on a time window reads only the days it needs.

Each write goes to a new version folder: ``FOLDER/VERSION/reservations`` with
one partition per UTC start date, then ``FOLDER/VERSION/days`` with one row per
date. Readers take the newest version whose ``days`` are complete, so a write
that is repeated replaces the earlier one, and one that failed is never seen.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions.timefmt import ntz
from carrel.sources.tables import write_table


def reservation_days(reservations: DataFrame) -> DataFrame:
    """Per start date: number of reservations, earliest start and latest end."""
    return reservations.groupBy(F.to_date("start_time").alias("start_date")).agg(
        F.count(F.lit(1)).alias("reservations"), F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"))


def write_by_date(reservations: DataFrame, folder: str) -> None:
    """Write a new version of all ``reservations`` under ``folder``."""
    version = f"{folder}/{time.time_ns():020d}"
    dated = reservations.withColumn("start_date", F.to_date("start_time"))
    # Dates and hours spread a busy date over several tasks.
    write_table(dated.repartition("start_date", F.hour("start_time")), f"{version}/reservations",
                partition_by=["start_date"], sort_within=["start_date", "start_time"])
    written = reservations.sparkSession.read.schema(S.RESERVATIONS).parquet(f"{version}/reservations")
    write_table(reservation_days(written), f"{version}/days")


def _newest(spark: SparkSession, folder: str) -> str:
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/days/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    if not found:
        raise FileNotFoundError(f"no complete version in {folder}")
    return max(str(status.getPath().getParent().getParent()) for status in found)


def read_window(spark: SparkSession, folder: str, start: datetime, end: datetime) -> DataFrame:
    """Reservations that overlap ``[start, end)``, from the partitions that can hold any."""
    version = _newest(spark, folder)
    first = (spark.read.parquet(f"{version}/days")
             .filter((F.col("last_end") > ntz(start)) & (F.col("first_start") < ntz(end)))
             .agg(F.min("start_date")).first()[0])
    rows = spark.read.parquet(f"{version}/reservations")
    days = F.col("start_date").between(F.lit(first).cast("date"), F.lit(end.date()))
    return (rows.filter(days & (F.col("start_time") < ntz(end)) & (F.col("end_time") > ntz(start)))
            .select(*S.RESERVATIONS.fieldNames()))
