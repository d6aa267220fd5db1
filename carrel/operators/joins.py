"""Joins between the stored tables and of requests against them.

Dimension sides (rooms, seats) are left to Spark's size-checked broadcast
choice (``spark.sql.autoBroadcastJoinThreshold`` with adaptive execution), so
a side is only broadcast when its measured size allows it; otherwise the join
is a shuffle join whose skewed seat keys adaptive execution splits.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions.timefmt import ntz
from carrel.operators.intervals import overlap_pairs, without_overlap
from carrel.operators.scan import PART, Running, running


def blocking(reservations: DataFrame) -> DataFrame:
    """Reservations that hold their seat: reserved or checked in."""
    return reservations.filter(F.col("status").isin(*S.BLOCKING_STATUSES))


def seats_with_room(seats: DataFrame, rooms: DataFrame) -> DataFrame:
    """Seat columns plus ``room_name, open_time, close_time``; seats of unknown rooms drop out."""
    r = rooms.select(F.col("id").alias("_room"), F.col("name").alias("room_name"),
                     "open_time", "close_time")
    return (seats.join(r, seats["room_id"] == r["_room"])
            .select("id", "room_id", "number", "has_socket", "is_available",
                    "room_name", "open_time", "close_time"))


def seat_rooms(seats: DataFrame, rooms: DataFrame) -> DataFrame:
    """``(seat_id, room_id, room_code)`` for seats whose room exists."""
    r = rooms.select(F.col("id").alias("room_id"), F.col("code").alias("room_code"))
    return seats.select(F.col("id").alias("seat_id"), "room_id").join(r, "room_id")


def reservations_with_room_code(reservations: DataFrame, seats: DataFrame,
                                rooms: DataFrame) -> DataFrame:
    """Reservation columns plus the current code of the seat's room (three-way inner join)."""
    codes = seat_rooms(seats, rooms).select("seat_id", "room_code")
    return reservations.join(codes, "seat_id").select(*S.RESERVATIONS.fieldNames(), "room_code")


def on_available_seats(requests: DataFrame, seats: DataFrame) -> DataFrame:
    """Requests whose seat exists and is open for booking (a semi-join)."""
    open_seats = seats.filter(F.col("is_available")).select(F.col("id").alias("seat_id"))
    return requests.join(open_seats, "seat_id", "left_semi")


def without_conflicts(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Requests that overlap no reserved or checked-in booking on their seat.

    Cancelled and no-show bookings never block. Requests are not compared
    with each other.
    """
    held = blocking(reservations).select("seat_id", F.col("start_time").alias("_held_start"),
                                         F.col("end_time").alias("_held_end"))
    return without_overlap(requests, held, "seat_id",
                           ("start_time", "end_time"), ("_held_start", "_held_end"))


def overlap_audit(reservations: DataFrame) -> DataFrame:
    """Unordered pairs of blocking bookings holding one seat at overlapping times."""
    held = blocking(reservations)
    a = held.select("seat_id", F.col("id").alias("first_id"),
                    F.col("start_time").alias("a_start"), F.col("end_time").alias("a_end"))
    b = held.select("seat_id", F.col("id").alias("second_id"),
                    F.col("start_time").alias("b_start"), F.col("end_time").alias("b_end"))
    pairs = overlap_pairs(a, b, "seat_id", ("a_start", "a_end"), ("b_start", "b_end"))
    return (pairs.filter(F.col("first_id") < F.col("second_id"))
            .select("seat_id", "first_id", "second_id",
                    F.greatest("a_start", "b_start").alias("overlap_start"),
                    F.least("a_end", "b_end").alias("overlap_end")))


def number_chains(requests: DataFrame, key: str, request_id: str) -> DataFrame:
    """Add ``_chain``, the number of each request's chain within its ``key``.

    Requests are ordered by start within a key; a request opens a new chain
    when it starts at or after the latest end seen so far on that key
    (touching intervals do not overlap). Chains are connected groups of
    overlapping requests and never overlap each other. Zero and negative
    lengths must be filtered out by the caller.

    Both running values (latest end so far, chain number) are distributed
    scans, so a key holding most of the rows is still split across tasks.
    """
    order = ["start_time", "end_time", request_id]
    reach = running(requests, key, order, [Running("_reach", "max", F.col("end_time"))])
    flagged = reach.withColumn("_new", F.when(F.col("_reach").isNull()
                                              | (F.col("start_time") >= F.col("_reach")), 1)
                               .otherwise(0))
    return (running(flagged, key, order, [Running("_chain", "sum", F.col("_new"), inclusive=True)])
            .drop(PART, "_reach", "_new"))


def chain_ids(requests: DataFrame, key: str, request_id: str) -> DataFrame:
    """Add ``_chain`` (see :func:`number_chains`), ``_chain_start``, ``_chain_end`` and ``_chain_size``.

    Chain sizes and bounds are aggregated per ``(key, chain)``.
    """
    chained = number_chains(requests, key, request_id)
    stats = chained.groupBy(key, "_chain").agg(F.min("start_time").alias("_chain_start"),
                                               F.max("end_time").alias("_chain_end"),
                                               F.count(F.lit(1)).alias("_chain_size"))
    return chained.join(stats, [key, "_chain"])


def conflict_chains(requests: DataFrame, request_id: str = "seq") -> DataFrame:
    """Per seat, connected groups of overlapping requests (chains).

    Chains are the independent units of sequential admission: a decision in
    one chain never depends on another. Zero and negative lengths take no part.
    """
    valid = requests.filter(F.col("end_time") > F.col("start_time"))
    return chain_ids(valid, "seat_id", request_id).select(
        request_id, "seat_id", F.col("_chain_start").alias("chain_start"),
        F.col("_chain_end").alias("chain_end"), F.col("_chain_size").alias("chain_size"))


def free_seats_for_window(seats: DataFrame, reservations: DataFrame, start: datetime,
                          end: datetime) -> DataFrame:
    """Available seats with no blocking booking overlapping ``[start, end)``.

    The window's bounds are pushed to the reservations scan as range filters.
    """
    lo = ntz(start)
    hi = ntz(end)
    taken = (blocking(reservations)
             .filter((F.col("start_time") < hi) & (F.col("end_time") > lo))
             .select(F.col("seat_id").alias("id")))
    return (seats.filter(F.col("is_available")).join(taken, "id", "left_anti")
            .select(F.col("id").alias("seat_id"), "room_id", "number"))
