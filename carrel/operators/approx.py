"""Approximate reports: bounded-memory sketches instead of exact distinct counts and sorts.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) keep a fixed-size, mergeable buffer per group, so a room
holding a third of all bookings costs the same memory as any other and the
partial buffers combine map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions import timefmt as tf

# Relative standard deviation of the distinct-count sketch, well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def _room_bookings(reservations: DataFrame, seats: DataFrame) -> DataFrame:
    return (reservations.filter(F.col("status") != "canceled")
            .join(seats.select(F.col("id").alias("seat_id"), "room_id"), "seat_id"))


def distinct_users_per_room_day(reservations: DataFrame, seats: DataFrame,
                                rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per room and local day: exact bookings and an estimate of distinct users."""
    return (_room_bookings(reservations, seats)
            .groupBy("room_id", tf.local_date(F.col("start_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")))


def duration_quantiles(reservations: DataFrame, seats: DataFrame,
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per room: exact bookings and approximate median, 90th and 99th percentile length (minutes)."""
    minutes = tf.minutes_between(F.col("end_time"), F.col("start_time"))
    q = F.percentile_approx(minutes, [0.5, 0.9, 0.99], accuracy)
    return (_room_bookings(reservations, seats)
            .groupBy("room_id")
            .agg(F.count(F.lit(1)).alias("bookings"), q.alias("_q"))
            .select("room_id", "bookings", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p90"),
                    F.col("_q")[2].cast("double").alias("p99")))


def frequent_requesters(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Users sending at least ``share`` of all distinct requests, with their request counts.

    Copies of a request share ``seq``. Plain row counts, which need no
    shuffle of the log, leave few candidates; copies are removed for those
    only. The number of all requests is an estimate, so users up to a tenth
    below the share may also appear.
    """
    total = log.select(F.approx_count_distinct("seq", DISTINCT_RSD)).first()[0]
    least = 0.95 * share * total
    # No more users than 1 / share, times the average number of copies, send so many rows.
    candidates = log.groupBy("user_id").count().filter(F.col("count") >= least).select("user_id")
    return (log.select("user_id", "seq").join(F.broadcast(candidates), "user_id").distinct()
            .groupBy("user_id").agg(F.count(F.lit(1)).cast("double").alias("requests_estimate"))
            .filter(F.col("requests_estimate") >= least))
