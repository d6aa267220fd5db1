"""Room figures day by day, kept from changes to seats alone.

Only seats that requests touch are looked at. What counts is each one's state
at the end of a local day, so a seat has at most one row per day, however
often it changes. The difference from its last state goes to its room.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carrel.functions.timefmt import local_date
from carrel.operators.ordered_changes import OrderedChanges
from carrel.operators.reports import room_usage

FIGURES = ("available_seats", "occupied_seats", "socket_seats")


def _seat_days(changes: OrderedChanges) -> DataFrame:
    """What changed about each seat on each local day; day is null for the stored state of such seats."""
    created = changes.created_seats.select("id", "ts", "seq", "room_id", "has_socket", "is_available")
    patched = changes.seat_patches.select(F.col("_target").alias("id"), "ts", "seq", "has_socket", "is_available")
    deleted = changes.judged.filter("route = 'delete_seat' AND outcome = 'applied'").select(
        F.col("path_id").alias("id"), "ts", "seq", F.lit(True).alias("deleted"))
    touched = patched.select("id").unionByName(deleted.select("id")).distinct()
    stored = changes.tables["seats"].join(touched, "id", "left_semi").select("id", "room_id", "has_socket", "is_available")
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [created, patched, deleted, stored])
    last = lambda c: F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("ts", "seq"))).alias(c)
    first = F.max("room_id").alias("room_id")
    days = events.filter("ts IS NOT NULL").groupBy("id", local_date(F.col("ts")).alias("day")).agg(
        first, last("has_socket"), last("is_available"), F.max("deleted").alias("deleted"))
    return days.unionByName(events.filter("ts IS NULL").drop("ts", "seq").withColumn("day", F.lit(None).cast("date")))


def room_usage_history(changes: OrderedChanges) -> DataFrame:
    """One row per room and local day at whose end a figure differs from the day before.

    Returns room_id, day and the figures of the room usage report at the end
    of the day. Seats of rooms that never existed count nowhere.
    """
    by_day = Window.partitionBy("id").orderBy("day")
    known = lambda c: F.last(c, ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias(c)
    there = F.col("deleted").isNull()
    figure = dict(zip(FIGURES, (F.col("is_available"), ~F.col("is_available"), F.col("has_socket"))))
    states = _seat_days(changes).select("id", "day", known("room_id"), known("has_socket"), known("is_available"), "deleted").select(
        "id", "day", "room_id", *[(there & held).cast("int").alias(name) for name, held in figure.items()])
    moved = states.select("day", "room_id", *[
        (F.col(name) - F.coalesce(F.lag(name).over(by_day), F.lit(0))).alias(name) for name in FIGURES]).filter("day IS NOT NULL")
    rooms = changes.lives.filter(F.col("table") == "rooms").select(F.col("id").alias("room_id"))
    daily = (moved.groupBy("room_id", "day").agg(*[F.sum(name).alias(name) for name in FIGURES])
             .filter(" OR ".join(f"{name} <> 0" for name in FIGURES)).join(rooms, "room_id", "left_semi"))
    start = room_usage(changes.tables["rooms"], changes.tables["seats"]).select(
        F.col("id").alias("room_id"), *[F.col(name).alias(f"stored_{name}") for name in FIGURES])
    so_far = Window.partitionBy("room_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.join(start, "room_id", "left").select("room_id", "day", *[
        (F.coalesce(f"stored_{name}", F.lit(0)) + F.sum(name).over(so_far)).cast("bigint").alias(name) for name in FIGURES])


def current_room_usage(changes: OrderedChanges, history: DataFrame) -> DataFrame:
    """The room usage report after the last request: stored figures, replaced by a room's latest row."""
    latest = history.groupBy(F.col("room_id").alias("id")).agg(
        F.max_by(F.struct(*FIGURES), "day").alias("now"))
    stored = room_usage(changes.tables["rooms"], changes.tables["seats"]).drop("name")
    return (changes.next_tables["rooms"].select("id", "name").join(stored, "id", "left").join(latest, "id", "left")
            .select("id", "name", *[F.coalesce(f"now.{name}", name, F.lit(0)).cast("bigint").alias(name) for name in FIGURES]))
