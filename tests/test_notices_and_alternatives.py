"""Reminders, alternative seats and frequent bookers on hand-made rows with known results."""

import datetime as dt

from pyspark.sql import functions as F

from carrel import schema as S
from carrel.operators import approx, booking, deadlines
from carrel.operators.intervals import without_overlap

DAY = dt.datetime(2024, 12, 8)
NEVER = dt.datetime(1970, 1, 1)


def at(hour, minute=0):
    return DAY + dt.timedelta(hours=hour, minutes=minute)


def bookings(spark, rows):
    """Reservations from (id, user, seat, start, end, status, checkin)."""
    return spark.createDataFrame([(*row, DAY) for row in rows], S.RESERVATIONS)


def test_reminders_by_status_and_window(spark):
    users = spark.createDataFrame([(1, "ann", "x", "student", "Physics", "ann@example.com", DAY)], S.USERS)
    stored = bookings(spark, [
        ("reserved", 1, 1, at(9), at(10), "reserved", NEVER),
        ("cancelled", 1, 1, at(11), at(12), "canceled", NEVER),
        ("no-show", 1, 2, at(9), at(10), "violated", at(9, 15)),
        ("early", 1, 3, at(9), at(10), "completed", at(9, 10)),
        ("late", 1, 4, at(9), at(10), "completed", at(9, 11)),
        ("on the edge", 1, 5, at(8, 15), at(9), "reserved", NEVER),
        ("nobody", 7, 6, at(9), at(10), "reserved", NEVER)])
    soon = deadlines.start_reminders(stored, users, at(8), at(11)).collect()
    assert {r.reservation_id: (r.due_at, r.start_local) for r in soon} == {
        "reserved": (at(8, 45), "17:00:00"), "cancelled": (at(10, 45), "19:00:00"), "no-show": (at(8, 45), "17:00:00"),
        "early": (at(8, 45), "17:00:00"), "late": (at(8, 45), "17:00:00")}
    late = deadlines.late_reminders(stored, users, at(8), at(9, 10)).collect()
    assert {r.reservation_id: r.due_at for r in late} == {
        "reserved": at(9, 10), "no-show": at(9, 10), "late": at(9, 10), "on the edge": at(8, 25)}


def test_alternative_seats(spark):
    seats = spark.createDataFrame([(1, 1, "A", True, True), (2, 1, "B", True, True), (3, 1, "C", True, True),
                                   (4, 1, "D", True, False), (5, 2, "E", True, False)], S.SEATS)
    stored = bookings(spark, [("a", 1, 1, at(9), at(10), "reserved", NEVER),
                              ("b", 1, 2, at(8), at(9), "completed", at(8)),
                              ("c", 1, 3, at(9), at(10), "canceled", NEVER)])
    verdicts = spark.createDataFrame([
        (1, at(0), 1, 1, at(9), at(10), "conflict"),           # 2 ends as this begins; 3 was cancelled
        (2, at(1), 1, 2, at(9), at(11), "accepted"),
        (3, at(2), 1, 4, at(9), at(10), "seat_unavailable"),   # 2 is taken by now
        (4, at(2), 1, 5, at(9), at(10), "seat_unavailable"),   # the room has no open seat
        (5, at(2), 1, 1, at(9), at(10), "bad_lead_time")],
        "seq long, ts timestamp_ntz, user_id long, seat_id long, start_time timestamp_ntz, "
        "end_time timestamp_ntz, verdict string")
    got = booking.alternative_seats(verdicts, stored, seats).collect()
    assert {tuple(r) for r in got} == {(1, 1, 2, 2), (3, 1, 1, 3), (4, 2, 0, None)}


def test_frequent_requesters_ignore_copies(spark):
    # User 1 sends 5 of 200 requests; user 2 sends one, ten times over.
    log = spark.createDataFrame([(1, n) for n in range(5)] + [(2, 5)] * 10 + [(n, n) for n in range(6, 200)],
                                "user_id long, seq long")
    assert [tuple(r) for r in approx.frequent_requesters(log, 0.02).collect()] == [(1, 5.0)]


def test_lists_of_seats_are_joined_to_requests_last(spark):
    seats = spark.createDataFrame([(1, 1, "A", True, True), (2, 1, "B", True, True)], S.SEATS)
    verdicts = spark.createDataFrame(
        [(1, DAY, 1, at(9), at(10), "conflict")],
        "seq long, ts timestamp_ntz, seat_id long, start_time timestamp_ntz, end_time timestamp_ntz, verdict string")
    found = booking.alternative_seats(verdicts, bookings(spark, [("a", 1, 1, at(9), at(10), "reserved", NEVER)]), seats)
    assert [tuple(r) for r in found.collect()] == [(1, 1, 1, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert "room_id" in joins[0] and "seq" in joins[1]


def counted(spark, df, column):
    """The same rows, and a counter of how often ``column`` was read from one."""
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    return df.withColumn(column, F.udf(count, df.schema[column].dataType).asNondeterministic()(column)), seen


def test_alternative_seats_read_stored_bookings_once(spark):
    seats = spark.createDataFrame([(1, 1, "A", True, True), (2, 1, "B", True, True)], S.SEATS)
    verdicts = spark.createDataFrame(
        [(1, DAY, 1, at(9), at(10), "conflict")],
        "seq long, ts timestamp_ntz, seat_id long, start_time timestamp_ntz, end_time timestamp_ntz, verdict string")
    stored, seen = counted(spark, bookings(spark, [("a", 1, 1, at(9), at(10), "reserved", NEVER), ("b", 1, 2, at(7), at(9), "reserved", NEVER),
                                                   ("c", 1, 2, at(9, 30), at(11), "completed", NEVER)]), "seat_id")
    assert [tuple(r) for r in booking.alternative_seats(verdicts, stored, seats).collect()] == [(1, 1, 0, None)]
    assert seen.value <= 3


def admission(spark, ids):
    """Arguments of an admission: made-up requests 1, 2, ... for one hour each, one after the other, giving ``ids``."""
    asked = [(n, DAY, "book", 1, rid, 1, at(8 + n), at(9 + n), None, "ok") for n, rid in enumerate(ids, 1)]
    return [spark.createDataFrame(asked, "seq long, ts timestamp_ntz, kind string, user_id long, reservation_id string, seat_id long, "
                                         "start_time timestamp_ntz, end_time timestamp_ntz, code string, verdict string"),
            bookings(spark, [("old", 1, 1, at(1), at(2), "completed", NEVER), ("b", 1, 1, at(13, 30), at(14), "reserved", NEVER)]),
            spark.createDataFrame([(1, 1, "A", True, True)], S.SEATS),
            spark.createDataFrame([(1, "ann", "x", "student", "Physics", "ann@example.com", DAY)], S.USERS)]


def test_admission_looks_given_ids_up_once(spark):
    commands, stored, seats, users = admission(spark, ["OLD", "new", "New", None, None])
    stored, seen = counted(spark, stored, "id")
    verdicts = booking.admit_bookings(commands, stored, seats, users).verdicts.collect()
    assert {r.seq: r.verdict for r in verdicts} == {1: "duplicate", 2: "accepted", 3: "duplicate", 4: "accepted", 5: "conflict"}
    assert seen.value == 2


def test_users_stored_twice_do_not_repeat_clashes_with_stored_bookings(spark):
    commands, stored, seats, users = admission(spark, [None] * 5)
    verdicts = booking.admit_bookings(commands.filter("seq > 3"), stored, seats, users.unionByName(users)).verdicts.collect()
    assert [r.verdict for r in verdicts if r.seq == 5] == ["conflict"]


def test_bookings_without_times_clash_as_far_as_known(spark):
    kind = "seat_id long, {0}_start timestamp_ntz, {0}_end timestamp_ntz"
    asked = spark.createDataFrame([(1, at(9), at(10)), (2, at(9), at(10)), (3, at(9), at(10)), (4, at(9), at(10)), (None, at(9), at(10))],
                                  kind.format("a"))
    held = spark.createDataFrame([(1, None, at(11)), (2, at(9), None), (3, at(1), at(9)), (4, at(9, 30), at(9, 45)), (None, at(9), at(10))],
                                 kind.format("b"))
    free = without_overlap(asked, held, "seat_id", ("a_start", "a_end"), ("b_start", "b_end")).collect()
    assert {r.seat_id for r in free} == {2, 3, None}
    assert without_overlap(asked, held.limit(0), "seat_id", ("a_start", "a_end"), ("b_start", "b_end")).count() == 5
