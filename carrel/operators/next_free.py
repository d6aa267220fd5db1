"""When a seat is next free for as long as a refused request asked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.operators.intervals import ending_after
from carrel.operators.joins import blocking
from carrel.policy import DEFAULT_POLICY, Policy
from carrel.session import cut_lineage


def _days(start: Column, end: Column) -> Column:
    """The dates on which the time from ``start`` up to ``end`` lies."""
    return F.sequence(F.to_date(start), F.to_date(end - F.expr("INTERVAL 1 MICROSECOND")))


def _after_bookings() -> Column:
    """The earliest start from ``free_from`` on that no booking of the day stands in the way of.

    Bookings come by their start, so each one that is in the way moves the start to its end.
    """
    before = lambda b: b["since"].isNull() | (b["since"] < F.col("at"))
    return F.aggregate(
        F.coalesce("held", F.array()), F.col("free_from"),
        lambda t, b: F.when(before(b) & (b["start_time"] < t + F.col("length")) & (b["end_time"] > t), b["end_time"]).otherwise(t))


def next_free_starts(verdicts: DataFrame, reservations: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The seat's next free start for each request refused with ``conflict``.

    ``verdicts`` come from :func:`carrel.operators.booking.admit_bookings`. Bookings in the way
    are stored ones that block, and requests accepted earlier. Each seat's bookings lie in
    one short list per day. A request looks at the day of its start and goes on
    to the next one only as long as it finds no room, so most need one lookup.

    Returns seq, seat_id and next_start, null if that is later than bookings may be made.
    """
    verdicts = cut_lineage(verdicts.select("seq", "ts", "seat_id", "start_time", "end_time", "verdict"))
    columns = ["seat_id", "start_time", "end_time"]
    order = F.struct("ts", "seq")
    refused = verdicts.filter("verdict = 'conflict'")
    stored = ending_after(blocking(reservations), "end_time", refused, "start_time")
    bookings = stored.select(*columns).unionByName(
        verdicts.filter("verdict = 'accepted'").select(*columns, order.alias("since")), allowMissingColumns=True)
    held = cut_lineage(
        bookings.withColumn("day", F.explode(_days(F.col("start_time"), F.col("end_time")))).groupBy("seat_id", "day")
        .agg(F.array_sort(F.collect_list(F.struct("start_time", "end_time", "since"))).alias("held")))
    waiting = refused.select(
        "seq", "seat_id", order.alias("at"), F.col("start_time").alias("free_from"),
        (F.col("end_time") - F.col("start_time")).alias("length"), F.to_date("start_time").alias("day"),
        (F.col("ts") + F.expr(f"INTERVAL {int(policy.max_advance.total_seconds())} SECONDS")).alias("latest"))
    answers = None
    while True:
        looked = cut_lineage(waiting.join(held, ["seat_id", "day"], "left").withColumn("free_from", _after_bookings()).drop("held"))
        done = (F.col("free_from") > F.col("latest")) | (
            F.col("free_from") + F.col("length") <= F.date_add("day", 1).cast("timestamp_ntz"))
        found = looked.filter(done).select("seq", "seat_id", F.when(
            F.col("free_from") <= F.col("latest"), F.col("free_from")).alias("next_start"))
        answers = found if answers is None else answers.unionByName(found)
        waiting = looked.filter(~done).withColumn("day", F.date_add("day", 1))
        if waiting.isEmpty():
            return answers
