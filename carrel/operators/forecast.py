"""Seat demand forecast per room and hour for the week after a moment.

The forecast for an hour of the coming week is a seasonal average: the mean
number of bookings in the same room, local weekday and local hour over the
past ``weeks`` weeks. Bookings that were already made for that hour are a
floor. Only what was known at the moment of the forecast counts.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions import timefmt as tf
from carrel.functions.timefmt import ntz

WEEK = timedelta(days=7)


def _local_hour(start: Column) -> Column:
    local = tf.to_local(start)
    return F.make_timestamp_ntz(F.year(local), F.month(local), F.dayofmonth(local), F.hour(local), F.lit(0), F.lit(0))


def seat_demand_forecast(reservations: DataFrame, seats: DataFrame, as_of: datetime,
                         weeks: int = 8) -> DataFrame:
    """``(room_id, hour_start, history_mean, booked, forecast)`` for the 168 hours from ``as_of``.

    ``hour_start`` is a campus-local hour. Hours without any past or present
    booking in a room have no row: their forecast is zero.
    """
    now = ntz(as_of)
    known = (reservations.filter((F.col("status") != "canceled") & (F.col("created_at") < now)
                                 & (F.col("start_time") >= ntz(as_of - weeks * WEEK))
                                 & (F.col("start_time") < ntz(as_of + WEEK)))
             .join(seats.select(F.col("id").alias("seat_id"), "room_id"), "seat_id"))
    # Each past hour counts for the hour of the coming week that lies whole weeks later.
    ago = F.ceil(F.timestamp_diff("SECOND", F.col("start_time"), now) / F.lit(WEEK.total_seconds()))
    ahead = F.when(F.col("start_time") < now, F.greatest(ago, F.lit(1))).otherwise(F.lit(0)).cast("int")
    past = F.col("start_time") < now
    target = _local_hour(F.col("start_time")) + F.make_dt_interval(ahead * 7)
    return (known.groupBy("room_id", target.alias("hour_start"))
            .agg((F.count_if(past) / F.lit(float(weeks))).alias("history_mean"),
                 F.count_if(~past).cast("double").alias("booked"))
            .withColumn("forecast", F.greatest("history_mean", "booked")))
