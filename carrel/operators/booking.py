"""Booking rules: screening, admission, cancellation, check-in, and the no-show sweep.

Commands are decoded booking-log rows (see ``carrel.sources.booking_log``),
one per request, decided in ``(ts, seq)`` order. Each operator returns the
per-request verdicts and a :class:`~carrel.operators.change.Change` with the
next reservations snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions import rules as R
from carrel.functions.ids import uuid_from, with_new_ids
from carrel.functions.timefmt import interval, ntz
from carrel.operators.admission import admit
from carrel.operators.change import Change
from carrel.operators.intervals import ending_after, overlap_pairs, without_overlap
from carrel.operators.joins import blocking, seat_rooms
from carrel.policy import DEFAULT_POLICY, Policy
from carrel.session import cut_lineage


def never():
    """The "never checked in" timestamp as a column."""
    return ntz(S.NEVER)


@dataclass
class Decision:
    """Per-request verdicts of a writer, and the change they make."""

    verdicts: DataFrame
    change: Change


def screen_requests(commands: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Book commands with ``verdict``: malformed, bad_lead_time, bad_duration or ok.

    Lead time and duration bounds are inclusive. No table is read.
    """
    books = commands.filter(F.col("kind") == "book")
    lead_ok = ((F.col("start_time") >= F.col("ts") + interval(policy.min_advance))
               & (F.col("start_time") <= F.col("ts") + interval(policy.max_advance)))
    length = F.col("end_time") - F.col("start_time")
    duration_ok = (length >= interval(policy.min_duration)) & (length <= interval(policy.max_duration))
    verdict = R.first_failure([("malformed", F.col("verdict") == "malformed"),
                               ("bad_lead_time", ~lead_ok),
                               ("bad_duration", ~duration_ok)], "ok")
    return books.withColumn("verdict", verdict)


def admit_bookings(commands: DataFrame, reservations: DataFrame, seats: DataFrame,
                   users: DataFrame, policy: Policy = DEFAULT_POLICY) -> Decision:
    """Admit booking requests in arrival order without seat-time conflicts.

    Verdicts, first failing check wins: malformed, bad_lead_time,
    bad_duration, seat_not_found, seat_unavailable, conflict (with a stored
    blocking booking or an earlier accepted request), user_not_found,
    duplicate (the given id is taken), accepted. ``verdicts`` has
    ``seq, ts, user_id, verdict, reservation_id``; accepted requests carry the
    given id lower-cased or a new id derived from the request.
    """
    screened = screen_requests(commands, policy)
    seat_flags = seats.select(F.col("id").alias("seat_id"), F.col("is_available").alias("_open"))
    checked = screened.join(seat_flags, "seat_id", "left")
    static = R.first_failure([("seat_not_found", F.col("_open").isNull()),
                              ("seat_unavailable", ~F.col("_open"))], "ok")
    # Decoded and seat-checked requests feed several branches below: materialise once.
    checked = cut_lineage(checked.withColumn("verdict", F.when(F.col("verdict") == "ok", static)
                                             .otherwise(F.col("verdict"))))
    ok = checked.filter(F.col("verdict") == "ok")
    # Conflicts with stored blocking bookings need no order.
    held = blocking(reservations).select("seat_id", F.col("start_time").alias("_held_start"),
                                         F.col("end_time").alias("_held_end"))
    clear = without_overlap(
        ok.select("seat_id", "seq", "start_time", "end_time"), held, "seat_id",
        ("start_time", "end_time"), ("_held_start", "_held_end")).select("seq").distinct()
    judged = cut_lineage(ok.join(clear.withColumn("_clear", F.lit(True)), "seq", "left"))
    stored_clash = judged.filter("_clear IS NULL").drop("_clear")
    free = judged.filter("_clear").drop("_clear")
    known_users = users.select(F.col("id").alias("user_id")).withColumn("user_ok", F.lit(True))
    candidates = cut_lineage(free.join(known_users, "user_id", "left")
                             .withColumn("user_ok", F.coalesce(F.col("user_ok"), F.lit(False)))
                             .withColumn("rid", F.lower(F.col("reservation_id"))))
    stored_ids = reservations.select(F.lower(F.col("id")).alias("rid"))
    walked = admit(candidates.select("seq", "ts", "seat_id", "start_time", "end_time", "user_ok",
                                     "rid"), stored_ids)
    decided = (candidates.drop("verdict").join(walked, "seq")
               .unionByName(stored_clash.withColumn("verdict", F.lit("conflict")),
                            allowMissingColumns=True)
               .unionByName(checked.filter(F.col("verdict") != "ok"), allowMissingColumns=True))
    new_id = F.coalesce(F.lower(F.col("reservation_id")), uuid_from(F.lit("booking"), F.col("seq")))
    verdicts = decided.select(
        "seq", "ts", "user_id", "seat_id", "start_time", "end_time", "verdict",
        F.when(F.col("verdict") == "accepted", new_id).alias("reservation_id"))
    accepted = verdicts.filter(F.col("verdict") == "accepted").select(
        F.col("reservation_id").alias("id"), "user_id", "seat_id", "start_time", "end_time",
        F.lit("reserved").alias("status"), never().alias("checkin_time"),
        F.col("ts").alias("created_at"))
    table = reservations.unionByName(accepted)
    return Decision(verdicts, Change(table, accepted, verdicts.filter(F.col("verdict") != "accepted")))


def alternative_seats(verdicts: DataFrame, reservations: DataFrame, seats: DataFrame) -> DataFrame:
    """Free seats in the same room for requests whose seat was taken or closed.

    ``verdicts`` come from :func:`admit_bookings`. A seat is free if it is
    open and neither a stored booking nor a request accepted earlier overlaps
    the requested time. Returns ``(seq, room_id, free_seats,
    alternative_seat_id)``, the id being the smallest free one. Only bookings
    that do overlap are paired with a request; a room's seats are one array.
    """
    verdicts = cut_lineage(verdicts.select("seq", "ts", "seat_id", "start_time", "end_time", "verdict"))
    refused = (verdicts.filter(F.col("verdict").isin("conflict", "seat_unavailable"))
               .join(seats.select(F.col("id").alias("seat_id"), "room_id"), "seat_id")
               .select("seq", "ts", "room_id", "start_time", "end_time"))
    taken = ("seat_id", F.col("start_time").alias("_held_start"), F.col("end_time").alias("_held_end"))
    open_seats = seats.filter("is_available").select(F.col("id").alias("seat_id"), "room_id")
    held = cut_lineage(
        ending_after(blocking(reservations), "end_time", refused, "start_time").select(*taken)
        .unionByName(verdicts.filter(F.col("verdict") == "accepted").select(
            *taken, F.struct("ts", "seq").alias("_since")), allowMissingColumns=True)
        .join(open_seats, "seat_id"))
    busy = (overlap_pairs(refused, held, "room_id", ("start_time", "end_time"), ("_held_start", "_held_end"))
            .filter(F.col("_since").isNull() | (F.col("_since") < F.struct("ts", "seq")))
            .groupBy("seq").agg(F.collect_set("seat_id").alias("_busy")))
    in_room = open_seats.groupBy("room_id").agg(F.collect_list("seat_id").alias("_open"))
    none = F.array().cast("array<bigint>")
    free = F.array_except(F.coalesce("_open", none), F.coalesce("_busy", none))
    # The rooms' long lists come last, so that they are not dealt out once per request.
    return (refused.join(busy, "seq", "left").join(in_room, "room_id", "left")
            .select("seq", "room_id", F.size(free).cast("bigint").alias("free_seats"),
                    F.array_min(free).alias("alternative_seat_id")))


def _match_stored(requests: DataFrame, reservations: DataFrame) -> DataFrame:
    """Requests with the stored reservation they name (ids compared ignoring case)."""
    stored = reservations.select(
        F.lower(F.col("id")).alias("_rid"), F.col("id").alias("_stored_id"),
        F.col("user_id").alias("_owner"), F.col("seat_id").alias("_seat"),
        F.col("start_time").alias("_start"), F.col("status").alias("_status"))
    return requests.withColumn("_rid", F.lower(F.col("reservation_id"))).join(stored, "_rid", "left")


def _first_per_reservation(df: DataFrame, passing: str, first_verdict: str,
                           later_verdict: str) -> DataFrame:
    """Among rows whose verdict is ``passing``, the earliest per reservation gets
    ``first_verdict`` and later ones ``later_verdict`` (its state has changed).

    The earliest is found by an aggregation (partial per partition), not a
    window, so a reservation named by many requests is not sorted in one task.
    """
    passed = df.filter(F.col("verdict") == passing)
    first = passed.groupBy("_rid").agg(F.min(F.struct("ts", "seq")).alias("_first"))
    return (df.join(first, "_rid", "left")
            .withColumn("verdict", F.when(F.col("verdict") != passing, F.col("verdict"))
                        .when(F.struct("ts", "seq") == F.col("_first"), F.lit(first_verdict))
                        .otherwise(F.lit(later_verdict)))
            .drop("_first"))


def cancel_bookings(commands: DataFrame, reservations: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> Decision:
    """Apply cancel requests to stored reservations under the notice rule.

    Verdicts: malformed, invalid_id, not_found, too_late, not_cancellable,
    canceled. Ownership is not checked. Only the first valid cancel of a
    booking succeeds; later ones find it cancelled.
    """
    cancels = commands.filter(F.col("kind") == "cancel")
    matched = _match_stored(cancels, reservations)
    verdict = R.first_failure([
        ("malformed", F.col("verdict") == "malformed"),
        ("invalid_id", ~R.is_uuid(F.col("reservation_id"))),
        ("not_found", F.col("_stored_id").isNull()),
        ("too_late", F.col("ts") + interval(policy.cancel_notice) > F.col("_start")),
        ("not_cancellable", ~((F.col("_start") > F.col("ts")) & (F.col("_status") == "reserved"))),
    ], "canceled")
    decided = _first_per_reservation(matched.withColumn("verdict", verdict), "canceled", "canceled",
                                     "not_cancellable")
    verdicts = decided.select("seq", "ts", "user_id",
                              F.when(F.col("_stored_id").isNotNull(), F.col("_rid"))
                              .alias("reservation_id"), "verdict")
    done = verdicts.filter(F.col("verdict") == "canceled").select(
        F.col("reservation_id").alias("_rid"), F.lit(True).alias("_hit")).distinct()
    table = (reservations.withColumn("_rid", F.lower(F.col("id"))).join(done, "_rid", "left")
             .withColumn("status", F.when(F.col("_hit"), F.lit("canceled")).otherwise(F.col("status")))
             .select(*S.RESERVATIONS.fieldNames()))
    return Decision(verdicts, Change(table, verdicts.filter(F.col("verdict") == "canceled"),
                                     verdicts.filter(F.col("verdict") != "canceled")))


def check_in(commands: DataFrame, reservations: DataFrame, seats: DataFrame,
             rooms: DataFrame) -> Decision:
    """Apply check-ins with room codes to stored reservations.

    Verdicts: malformed, invalid_id, not_found (reservation, its seat or its
    room missing), wrong_code (exact comparison), not_owner, not_started,
    not_reserved, checked_in. No upper time limit applies. The first valid
    check-in of a booking succeeds; later ones find it completed.
    """
    checkins = commands.filter(F.col("kind") == "check_in")
    codes = seat_rooms(seats, rooms).select(F.col("seat_id").alias("_seat"), "room_id", "room_code")
    matched = _match_stored(checkins, reservations).join(codes, "_seat", "left")
    verdict = R.first_failure([
        ("malformed", F.col("verdict") == "malformed"),
        ("invalid_id", ~R.is_uuid(F.col("reservation_id"))),
        ("not_found", F.col("_stored_id").isNull() | F.col("room_code").isNull()),
        ("wrong_code", F.col("code") != F.col("room_code")),
        ("not_owner", F.col("user_id") != F.col("_owner")),
        ("not_started", F.col("_start") > F.col("ts")),
        ("not_reserved", F.col("_status") != "reserved"),
    ], "checked_in")
    decided = _first_per_reservation(matched.withColumn("verdict", verdict), "checked_in",
                                     "checked_in", "not_reserved")
    verdicts = decided.select("seq", "ts", "user_id", "room_id", "_owner",
                              F.when(F.col("_stored_id").isNotNull(), F.col("_rid"))
                              .alias("reservation_id"), "verdict")
    done = verdicts.filter(F.col("verdict") == "checked_in").select(
        F.col("reservation_id").alias("_rid"), F.col("ts").alias("_at"))
    table = (reservations.withColumn("_rid", F.lower(F.col("id"))).join(done, "_rid", "left")
             .withColumn("status", F.when(F.col("_at").isNotNull(), F.lit("completed"))
                         .otherwise(F.col("status")))
             .withColumn("checkin_time", F.coalesce(F.col("_at"), F.col("checkin_time")))
             .select(*S.RESERVATIONS.fieldNames()))
    public = verdicts.drop("_owner")
    return Decision(public, Change(table, public.filter(F.col("verdict") == "checked_in"),
                                   public.filter(F.col("verdict") != "checked_in")))


def expire_no_shows(reservations: DataFrame, users: DataFrame, violations: DataFrame,
                    as_of: datetime, minutes: int = 15,
                    limit: int | None = None) -> tuple[DataFrame, Change, Change]:
    """Sweep bookings still reserved ``minutes`` past their start (strictly before ``as_of``).

    Returns the notices ``(reservation_id, user_id, email)``, the reservations
    change (those rows become violated; ``checkin_time`` unchanged) and the
    violations change (one new violation each, reason "no check-in in time").
    All eligible rows are taken in one run unless ``limit`` caps the batch
    (then the earliest starts go first, ties by id, so batches are
    deterministic and repeating them drains the backlog). Both changes derive
    from the same set, so a rerun on the written output finds nothing more.
    """
    cutoff = ntz(as_of - timedelta(minutes=minutes))
    eligible = (reservations.filter((F.col("status") == "reserved") & (F.col("start_time") < cutoff))
                .join(users.select(F.col("id").alias("user_id"), "email"), "user_id")
                .select(F.col("id").alias("reservation_id"), "user_id", "email", "start_time"))
    if limit is not None:
        # A bounded top-k: each partition keeps at most ``limit`` rows.
        eligible = eligible.orderBy("start_time", "reservation_id").limit(limit)
    notices = eligible.select("reservation_id", "user_id", "email")
    hit = eligible.select(F.col("reservation_id").alias("id"), F.lit(True).alias("_hit"))
    table = (reservations.join(hit, "id", "left")
             .withColumn("status", F.when(F.col("_hit"), F.lit("violated")).otherwise(F.col("status")))
             .select(*S.RESERVATIONS.fieldNames()))
    new = with_new_ids(eligible, violations, ["start_time", "reservation_id"], "id").select(
        "id", "user_id", "reservation_id", F.lit(S.REASON_NO_CHECK_IN).alias("reason"),
        F.lit("unresolved").alias("status"), ntz(as_of).alias("created_at"))
    return (notices,
            Change(table, eligible.select(F.col("reservation_id").alias("id")),
                   reservations.limit(0).select(F.col("id"))),
            Change(violations.unionByName(new), new, new.limit(0)))
