"""A stored copy of a table in hash buckets, brought up to date by rewriting only those that changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.session import cut_lineage


def changed_rows(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """Compare two states of a table row by row.

    Returns one row per key that is on one side only, or differs: the key,
    ``change`` (inserted, deleted or updated) and ``changed_columns``, sorted
    names for updated rows, otherwise empty.
    """
    values = sorted(set(before.columns) - {key})
    both = (before.select(key, F.struct(*values).alias("old"))
            .join(after.select(key, F.struct(*values).alias("new")), key, "full"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    change = (F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted")
              .when(F.size(differing) > 0, "updated"))
    return (both.select(key, change.alias("change"), F.when(change == "updated", differing)
                        .otherwise(F.array().cast("array<string>")).alias("changed_columns")).filter("change IS NOT NULL"))


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


def write_buckets(table: DataFrame, path: str, buckets: int, key: str = "id") -> None:
    """Write ``table`` to the new folder ``path``, dealt into ``buckets`` by a hash of its key."""
    table.select("*", _bucket(key, buckets)).repartition("bucket").write.partitionBy("bucket").parquet(path)


def read_buckets(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """The rows of a copy."""
    return spark.read.parquet(path).filter(F.col(key).isNotNull()).drop("bucket")


def update_buckets(after: DataFrame, path: str, buckets: int, key: str = "id") -> DataFrame:
    """Make the copy in ``path`` equal to ``after`` and return the rows that changed.

    Buckets without a changed row keep their files. A repeated run finds
    nothing to change; one that follows a failure completes it.
    """
    spark = after.sparkSession
    changes = cut_lineage(changed_rows(read_buckets(spark, path, key), after, key))
    # At most as many numbers as there are buckets.
    touched = [row.bucket for row in changes.select(_bucket(key, buckets)).distinct().collect()]
    if touched:
        rows = after.select("*", _bucket(key, buckets)).filter(F.col("bucket").isin(touched))
        # A row without key replaces the files of a bucket that has lost all others.
        marks = spark.createDataFrame([(b,) for b in touched], "bucket int")
        (rows.unionByName(marks, allowMissingColumns=True).repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))
    return changes
