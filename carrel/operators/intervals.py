"""Interval overlap joins on a shared key (a seat) without per-key pair blow-up.

Two half-open intervals overlap when ``a.start < b.end and a.end > b.start``;
touching ends do not overlap. A plain equi-join on the seat compares every
pair of rows of a seat, which is quadratic for a busy seat. But of two
overlapping intervals, the later one starts inside the earlier one. So each
interval is covered by at most two time buckets of a width that suits its
length, and each start is looked up in its bucket of every width that the seat
has. Intervals of any length take this path, and each pair is found once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions.timefmt import ntz
from carrel.operators.scan import Running, running

EPOCH = datetime(1970, 1, 1)
#: Narrowest bucket; the others are 2, 4, 8, ... times as wide.
BUCKET_SECONDS = 4 * 3600


def _bucket(ts: Column, level: Column) -> Column:
    """Index of the time bucket holding ``ts``, among those ``2 ** level`` times the narrowest width."""
    seconds = F.timestamp_diff("SECOND", ntz(EPOCH), ts)
    return F.floor(seconds / (F.lit(BUCKET_SECONDS) * F.pow(F.lit(2.0), level))).cast("bigint")


def overlaps(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    return (a_start < b_end) & (a_end > b_start)


def ending_after(spans: DataFrame, end: str, asked: DataFrame, start: str) -> DataFrame:
    """Those ``spans`` that end after the earliest ``start`` in ``asked``; the others overlap nothing there."""
    return spans.filter(F.col(end) > asked.select(F.min(start)).scalar())


def _starting_inside(points: DataFrame, point: str, spans: DataFrame, start: str, end: str,
                     key: str) -> DataFrame:
    """Pairs of a row of ``points`` and one of ``spans`` whose buckets meet."""
    length = F.timestamp_diff("SECOND", F.col(start), F.col(end))
    level = F.greatest(F.ceil(F.log2(F.greatest(length, F.lit(1)) / BUCKET_SECONDS)), F.lit(0)).cast("int")
    covered = spans.filter(F.col(end) > F.col(start)).withColumn("_level", level)
    # A key has at most a few dozen widths.
    widths = covered.groupBy(key).agg(F.collect_set("_level").alias("_levels"))
    covered = covered.withColumn("_bucket", F.explode(F.sequence(_bucket(F.col(start), F.col("_level")),
                                                                 _bucket(F.col(end), F.col("_level")))))
    asked = (points.join(widths, key).withColumn("_level", F.explode("_levels")).drop("_levels")
             .withColumn("_bucket", _bucket(F.col(point), F.col("_level"))))
    return asked.join(covered, [key, "_level", "_bucket"]).drop("_level", "_bucket")


def overlap_pairs(left: DataFrame, right: DataFrame, key: str,
                  left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """Every pair of a left and a right row on the same ``key`` whose intervals overlap.

    Column names of the two sides must be distinct apart from ``key``. Each
    overlapping pair appears exactly once.
    """
    (start, end), (other_start, other_end) = left_span, right_span
    right_later = (_starting_inside(right, other_start, left, start, end, key)
                   .filter(F.col(start) <= F.col(other_start)))
    left_later = (_starting_inside(left, start, right, other_start, other_end, key)
                  .filter(F.col(other_start) < F.col(start)))
    columns = [key, *[c for c in left.columns + right.columns if c != key]]
    return (right_later.select(columns).unionByName(left_later.select(columns))
            .filter(overlaps(F.col(start), F.col(end), F.col(other_start), F.col(other_end))))


def without_overlap(left: DataFrame, right: DataFrame, key: str,
                    left_span: tuple[str, str], right_span: tuple[str, str]) -> DataFrame:
    """Left rows that overlap no right row on the same key (an interval anti-join).

    No pair is built. A left row overlaps some right row exactly when the
    latest end among right rows that start before its end lies after its
    start, which one running maximum per key tells. Right rows that are over
    before any left row starts take no part. ``left`` is read twice.
    """
    (start, end), (other_start, other_end) = left_span, right_span
    asked = left.select(F.col(key).alias("_key"), F.col(end).alias("_at"), F.lit(0).alias("_held"),
                        F.lit(None).cast(right.schema[other_end].dataType).alias("_end"),
                        F.col(start).alias("_start"), F.struct("*").alias("_row"))
    held = ending_after(right, other_end, left, start).filter(F.col(key).isNotNull()).select(
        F.col(key).alias("_key"), F.col(other_start).alias("_at"), F.lit(1).alias("_held"),
        F.col(other_end).alias("_end"))
    # At equal times the left row comes first: touching ends do not overlap.
    scanned = running(asked.unionByName(held, allowMissingColumns=True), "_key", ["_at", "_held"],
                      [Running("_latest", "max", F.col("_end"))])
    clear = F.coalesce(F.col("_latest") <= F.col("_start"), F.lit(True))
    return scanned.filter((F.col("_held") == 0) & clear).select("_row.*")
