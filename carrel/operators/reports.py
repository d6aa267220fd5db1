"""Aggregate reports over the stored tables.

Aggregations are pre-computed per key before any join to a dimension
(rooms, users), so each join sees one row per key instead of one per
booking, and Spark combines partial aggregates map-side before shuffling.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carrel import schema as S
from carrel.functions import timefmt as tf
from carrel.functions.timefmt import ntz
from carrel.operators.joins import blocking
from carrel.operators.quantiles import kth_smallest
from carrel.operators.scan import Running, running


def room_usage(rooms: DataFrame, seats: DataFrame) -> DataFrame:
    """Per room: available, flagged-occupied and socket seats; zeros for empty rooms."""
    counts = seats.groupBy("room_id").agg(
        F.count_if(F.col("is_available")).alias("available_seats"),
        F.count_if(~F.col("is_available")).alias("occupied_seats"),
        F.count_if(F.col("has_socket")).alias("socket_seats"),
    )
    joined = rooms.select("id", "name").join(
        counts.withColumnRenamed("room_id", "id"), "id", "left")
    return joined.select(
        "id", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("available_seats", "occupied_seats", "socket_seats")])


def user_behavior_stats(users: DataFrame, reservations: DataFrame, violations: DataFrame,
                        fan_out: bool = True) -> DataFrame:
    """Per user: completed bookings, violations, and the latest booking end.

    With ``fan_out`` the counts are those of the service's statistics query,
    which joins bookings and violations to the user independently so that
    rows multiply: ``C * max(V, 1)`` and ``V * max(R, 1)``. Without it the
    counts are the true ones. Both come from per-user pre-aggregates.
    """
    per_booking = reservations.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_r"),
        F.count_if(F.col("status") == "completed").alias("_c"),
        F.max("end_time").alias("last_reservation_time"))
    per_violation = violations.groupBy("user_id").agg(F.count(F.lit(1)).alias("_v"))
    joined = (users.select(F.col("id").alias("user_id"))
              .join(per_booking, "user_id", "left").join(per_violation, "user_id", "left"))
    r = F.coalesce(F.col("_r"), F.lit(0))
    c = F.coalesce(F.col("_c"), F.lit(0))
    v = F.coalesce(F.col("_v"), F.lit(0))
    if fan_out:
        completed = c * F.greatest(v, F.lit(1))
        violated = v * F.greatest(r, F.lit(1))
    else:
        completed, violated = c, v
    return joined.select(F.col("user_id").alias("id"),
                         completed.cast("bigint").alias("completed_count"),
                         violated.cast("bigint").alias("violation_count"),
                         "last_reservation_time")


def count_rooms(rooms: DataFrame, is_active: bool | None = None) -> DataFrame:
    """Exactly one row: all rooms and the active and inactive ones (filtered if asked)."""
    df = rooms if is_active is None else rooms.filter(F.col("is_active") == F.lit(is_active))
    return df.agg(F.count(F.lit(1)).alias("total"),
                  F.count_if(F.col("is_active")).alias("active"),
                  F.count_if(~F.col("is_active")).alias("inactive"))


def checkin_delay_stats(reservations: DataFrame, seats: DataFrame,
                        late_after: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Per room: check-ins, mean and lower-median delay after start, share of late ones."""
    delays = (reservations
              .filter((F.col("status") == "completed") & (F.col("checkin_time") >= F.col("start_time")))
              .join(seats.select(F.col("id").alias("seat_id"), "room_id"), "seat_id")
              .select("room_id",
                      F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("checkin_time"))
                      .alias("_us")))
    summary = delays.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("checkins"),
        (F.avg("_us") / 60e6).alias("mean_delay_minutes"),
        (F.count_if(F.col("_us") > int(late_after.total_seconds() * 1e6))
         / F.count(F.lit(1))).alias("late_share"))
    median = kth_smallest(delays, ["room_id"], "_us", F.ceil(F.col("_n") / 2), 1_000_000)
    return (summary.join(median.select("room_id", (F.col("_us") / 60e6).alias("median_delay_minutes")),
                         "room_id")
            .select("room_id", "checkins", "mean_delay_minutes", "median_delay_minutes",
                    "late_share"))


def daily_violation_counts(violations: DataFrame) -> DataFrame:
    """Violations and distinct users per local day and kind of reason."""
    kind = (F.when(F.col("reason") == S.REASON_DEFAULT, "default")
            .when(F.col("reason") == S.REASON_NO_CHECK_IN, "no_check_in")
            .otherwise("written"))
    return (violations.select(tf.local_date(F.col("created_at")).alias("day"),
                              kind.alias("reason_kind"), "user_id")
            .groupBy("day", "reason_kind")
            .agg(F.count(F.lit(1)).alias("violations"),
                 F.countDistinct("user_id").alias("users")))


def latest_reservation_per_user(reservations: DataFrame) -> DataFrame:
    """Each user's booking with the latest start (then latest creation, then smallest id).

    The rank filter becomes a per-partition group limit before the shuffle,
    so a user with many bookings sends one row per input partition.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("start_time").desc(),
                                              F.col("created_at").desc(), F.col("id").asc())
    return (reservations.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1)
            .select("user_id", F.col("id").alias("reservation_id"), "start_time", "status"))


def idle_seats(seats: DataFrame, reservations: DataFrame, as_of: datetime,
               days: int = 30) -> DataFrame:
    """Seats with no non-cancelled booking starting in the ``days`` before ``as_of``."""
    end = ntz(as_of)
    start = ntz(as_of - timedelta(days=days))
    per_seat = (reservations.filter((F.col("status") != "canceled") & (F.col("start_time") < end))
                .groupBy("seat_id")
                .agg(F.max("start_time").alias("last_start"),
                     F.count_if(F.col("start_time") >= start).alias("_recent")))
    return (seats.select(F.col("id").alias("seat_id"), "room_id")
            .join(per_seat, "seat_id", "left")
            .filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("seat_id", "room_id", "last_start"))


def user_study_sessions(reservations: DataFrame, gap: timedelta = timedelta(minutes=15)) -> DataFrame:
    """Each user's attended bookings merged into sessions split by gaps over ``gap``.

    The latest end so far and the session number are distributed running
    scans per user, so a user with most of the bookings is split across tasks.
    """
    done = reservations.filter(F.col("status") == "completed").select(
        "user_id", "id", "seat_id", "start_time", "end_time")
    order = ["start_time", "end_time", "id"]
    reach = running(done, "user_id", order, [Running("_reach", "max", F.col("end_time"))])
    opened = reach.withColumn("_new", F.when(
        F.col("_reach").isNull() | (F.col("start_time") > F.col("_reach") + tf.interval(gap)), 1)
        .otherwise(0))
    sessions = running(opened, "user_id", order,
                       [Running("_session", "sum", F.col("_new"), inclusive=True)])
    return (sessions.groupBy("user_id", "_session")
            .agg(F.min("start_time").alias("session_start"),
                 F.max("end_time").alias("session_end"),
                 F.count(F.lit(1)).alias("bookings"),
                 F.countDistinct("seat_id").alias("seats"))
            .drop("_session"))


def room_daily_occupancy(reservations: DataFrame, seats: DataFrame, rooms: DataFrame) -> DataFrame:
    """Per room and local day: booked seat-hours against the seat-hours the room offers."""
    seat_room = seats.select(F.col("id").alias("seat_id"), "room_id")
    room_ids = rooms.select(F.col("id").alias("room_id"), "open_time", "close_time")
    booked = (blocking(reservations).join(seat_room, "seat_id")
              .groupBy("room_id", tf.local_date(F.col("start_time")).alias("day"))
              .agg(F.count(F.lit(1)).alias("bookings"),
                   F.sum(tf.hours_between(F.col("end_time"), F.col("start_time")))
                   .alias("booked_hours")))
    capacity = (seats.groupBy("room_id").agg(F.count(F.lit(1)).alias("_seats"))
                .join(room_ids, "room_id")
                .select("room_id", (F.col("_seats") * (F.col("close_time") - F.col("open_time"))
                                    / 3600.0).alias("capacity_hours")))
    return (booked.join(capacity, "room_id")
            .select("room_id", "day", "bookings", "booked_hours", "capacity_hours",
                    F.when(F.col("capacity_hours") > 0,
                           F.col("booked_hours") / F.col("capacity_hours")).alias("utilization")))


def hourly_room_demand(reservations: DataFrame, seats: DataFrame) -> DataFrame:
    """Non-cancelled bookings per room, local weekday (1 = Monday) and local hour."""
    local = tf.to_local(F.col("start_time"))
    return (reservations.filter(F.col("status") != "canceled")
            .join(seats.select(F.col("id").alias("seat_id"), "room_id"), "seat_id")
            .groupBy("room_id", (F.weekday(local) + 1).cast("int").alias("weekday"),
                     F.hour(local).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("bookings")))


def no_show_rate_by_department(reservations: DataFrame, users: DataFrame) -> DataFrame:
    """Share of decided bookings (checked in or no-show) that were no-shows, per department."""
    decided = (reservations.filter(F.col("status").isin("completed", "violated"))
               .groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("_d"),
                    F.count_if(F.col("status") == "violated").alias("_v")))
    return (decided.join(users.select(F.col("id").alias("user_id"), "department"), "user_id")
            .groupBy("department")
            .agg(F.sum("_d").cast("bigint").alias("decided"),
                 F.sum("_v").cast("bigint").alias("no_shows"))
            .withColumn("no_show_rate", F.col("no_shows") / F.col("decided")))


def repeat_offenders(violations: DataFrame, days: int = 30, threshold: int = 3) -> DataFrame:
    """Users with at least ``threshold`` violations inside some ``days``-day span.

    For each violation at ``t`` the count in ``[t, t + days]`` is the number
    of the user's violations up to ``t + days`` minus those before ``t``: two
    running counts read at marker rows placed at ``t`` (before the events at
    ``t``) and at ``t + days`` (after the events there). The running count is
    a distributed scan, so a user with most violations is split across tasks.
    """
    v = violations.select("user_id", F.col("id").alias("_vid"), "created_at")
    events = v.select("user_id", F.col("created_at").alias("_t"), F.lit(1).alias("_o"),
                      "_vid", F.lit(1).alias("_w"))
    opens = v.select("user_id", F.col("created_at").alias("_t"), F.lit(0).alias("_o"),
                     "_vid", F.lit(0).alias("_w"))
    closes = v.select("user_id", (F.col("created_at") + tf.interval(timedelta(days=days))).alias("_t"),
                      F.lit(2).alias("_o"), "_vid", F.lit(0).alias("_w"))
    counted = running(events.unionByName(opens).unionByName(closes), "user_id",
                      ["_t", "_o", "_vid"], [Running("_before", "sum", F.col("_w"))])
    spans = (counted.filter(F.col("_o") != 1)
             .groupBy("user_id", "_vid")
             .agg((F.sum(F.when(F.col("_o") == 2, F.col("_before")))
                   - F.sum(F.when(F.col("_o") == 0, F.col("_before")))).alias("_in_span"))
             .groupBy("user_id").agg(F.max("_in_span").alias("max_in_30_days")))
    totals = v.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"),
                                      F.min("created_at").alias("first_violation"),
                                      F.max("created_at").alias("last_violation"))
    return (spans.filter(F.col("max_in_30_days") >= threshold).join(totals, "user_id")
            .select("user_id", F.col("max_in_30_days").cast("bigint").alias("max_in_30_days"),
                    "total", "first_violation", "last_violation"))


def top_seats_per_room(reservations: DataFrame, seats: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` seats of each room by attended bookings (ties: smaller seat id)."""
    used = (reservations.filter(F.col("status") == "completed")
            .groupBy("seat_id").agg(F.count(F.lit(1)).alias("completed"))
            .join(seats.select(F.col("id").alias("seat_id"), "room_id"), "seat_id"))
    w = Window.partitionBy("room_id").orderBy(F.col("completed").desc(), F.col("seat_id").asc())
    return (used.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("room_id", "rank", "seat_id", "completed"))


def cancellation_lead_times(cancels: DataFrame, reservations: DataFrame, seats: DataFrame,
                            late_within: timedelta = timedelta(hours=2)) -> DataFrame:
    """Per room and local day of the booking's start: how long before the start users cancel.

    ``cancels`` are accepted cancellations ``(ts, reservation_id)``. Returns the
    number of cancellations, the lower median of the lead time in minutes
    (exact, by histogram passes) and the share cancelled within ``late_within``.
    """
    booked = reservations.select(F.lower(F.col("id")).alias("reservation_id"), "start_time",
                                 "seat_id")
    leads = (cancels.select("reservation_id", "ts").join(booked, "reservation_id")
             .join(seats.select(F.col("id").alias("seat_id"), "room_id"), "seat_id")
             .select("room_id", tf.local_date(F.col("start_time")).alias("day"),
                     F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("start_time")).alias("_us")))
    summary = leads.groupBy("room_id", "day").agg(
        F.count(F.lit(1)).alias("cancellations"),
        (F.count_if(F.col("_us") < int(late_within.total_seconds() * 1e6)) / F.count(F.lit(1)))
        .alias("late_share"))
    median = kth_smallest(leads, ["room_id", "day"], "_us", F.ceil(F.col("_n") / 2), 60_000_000)
    return (summary.join(median.select("room_id", "day",
                                       (F.col("_us") / 60e6).alias("median_lead_minutes")),
                         ["room_id", "day"])
            .select("room_id", "day", "cancellations", "median_lead_minutes", "late_share"))


def no_show_streaks(reservations: DataFrame, minimum: int = 3) -> DataFrame:
    """Runs of at least ``minimum`` consecutive no-shows among a user's decided bookings.

    Decided bookings (checked in or no-show) are ordered by start per user;
    each attended booking ends a run. The run number is the count of attended
    bookings before a row, a distributed running count.
    """
    decided = reservations.filter(F.col("status").isin("completed", "violated")).select(
        "user_id", "id", "start_time", (F.col("status") == "completed").cast("int").alias("_attended"))
    numbered = running(decided, "user_id", ["start_time", "id"],
                       [Running("_run", "sum", F.col("_attended"))])
    return (numbered.filter(F.col("_attended") == 0)
            .groupBy("user_id", "_run")
            .agg(F.min("start_time").alias("streak_start"), F.max("start_time").alias("streak_end"),
                 F.count(F.lit(1)).alias("no_shows"))
            .filter(F.col("no_shows") >= minimum)
            .select("user_id", "streak_start", "streak_end", "no_shows"))


def account_share_by_room_day(reservations: DataFrame, seats: DataFrame, user_id: int) -> DataFrame:
    """Per room and local day: bookings, those made by one account, and its share."""
    return (reservations.filter(F.col("status") != "canceled")
            .join(seats.select(F.col("id").alias("seat_id"), "room_id"), "seat_id")
            .groupBy("room_id", tf.local_date(F.col("start_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count_if(F.col("user_id") == user_id).alias("account_bookings"))
            .withColumn("account_share", F.col("account_bookings") / F.col("bookings")))


def seat_turnover_gaps(reservations: DataFrame, min_gap: timedelta = timedelta(hours=1)) -> DataFrame:
    """Per seat and local day: idle gaps longer than ``min_gap`` between attended bookings.

    A seat's attended bookings are ordered by start; the gap before a booking
    is its start minus the latest end of the seat's earlier attended
    bookings, counted on the local day the booking starts when that end falls
    on the same day. The latest earlier end is a distributed running scan.
    """
    done = reservations.filter(F.col("status") == "completed").select(
        "seat_id", "id", "start_time", "end_time")
    reach = running(done, "seat_id", ["start_time", "end_time", "id"],
                    [Running("_reach", "max", F.col("end_time"))])
    day = tf.local_date(F.col("start_time"))
    gap_us = F.timestamp_diff("MICROSECOND", F.col("_reach"), F.col("start_time"))
    gaps = reach.filter(F.col("_reach").isNotNull()
                        & (tf.local_date(F.col("_reach")) == day)
                        & (gap_us > int(min_gap.total_seconds() * 1e6)))
    return (gaps.groupBy("seat_id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("gaps"), (F.sum(gap_us) / 3600e6).alias("idle_hours")))


def simultaneous_seat_holds(reservations: DataFrame) -> DataFrame:
    """Unbroken periods in which a user holds at least two different seats at every moment.

    Overlapping bookings of one seat are cut into pieces that do not overlap.
    Each piece adds one seat at its start and removes it at its end; changes at
    one moment are summed, and their running sum is the number of seats held.
    All running values are distributed scans, so a busy account is split.
    """
    held = (blocking(reservations).filter("end_time > start_time AND user_id IS NOT NULL AND seat_id IS NOT NULL")
            .select(F.struct("user_id", "seat_id").alias("hold"), "start_time", "end_time"))
    reach = running(held, "hold", ["start_time", "end_time"], [Running("_reach", "max", F.col("end_time"))])
    pieces = (reach.withColumn("start_time", F.greatest("start_time", "_reach"))
              .filter(F.col("end_time") > F.col("start_time")))
    changes = (pieces.select("hold.user_id", F.inline(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")))))
        .groupBy("user_id", "at").agg(F.sum("change").alias("change")).filter("change <> 0"))
    counted = running(changes, "user_id", ["at"], [Running("seats", "sum", F.col("change"), inclusive=True)])
    before = F.col("seats") - F.col("change")
    opens = F.when((F.col("seats") >= 2) & (before < 2), 1).otherwise(0)
    periods = running(counted.withColumn("_opens", opens), "user_id", ["at"],
                      [Running("_period", "sum", F.col("_opens"), inclusive=True)])
    return (periods.filter((F.col("seats") >= 2) | (before >= 2)).groupBy("user_id", "_period")
            .agg(F.min("at").alias("period_start"), F.max("at").alias("period_end"), F.max("seats").alias("max_seats"))
            .drop("_period"))
