"""Sequential admission against a plain-Python model that decides one request at a time."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from carrel.operators import admission, booking
from carrel.operators.joins import chain_ids
from carrel.sources.booking_log import decode_booking_log
from carrel.sources.tables import Tables
from helpers import data_dir

MIN30 = dt.timedelta(minutes=30)


def model(commands, reservations, seats, users):
    """The booking rules as read, one request at a time in (ts, seq) order."""
    held = {}
    for r in reservations:
        if r["status"] in ("reserved", "completed"):
            held.setdefault(r["seat_id"], []).append((r["start_time"], r["end_time"]))
    taken = {r["id"].lower() for r in reservations}
    seat_open = {s["id"]: s["is_available"] for s in seats}
    known = {u["id"] for u in users}
    out = {}
    for c in sorted(commands, key=lambda c: (c["ts"], c["seq"])):
        if c["kind"] != "book":
            continue
        s, e, ts = c["start_time"], c["end_time"], c["ts"]
        if c["verdict"] == "malformed":
            v = "malformed"
        elif not (ts + MIN30 <= s <= ts + dt.timedelta(days=7)):
            v = "bad_lead_time"
        elif not (MIN30 <= e - s <= dt.timedelta(hours=4)):
            v = "bad_duration"
        elif c["seat_id"] not in seat_open:
            v = "seat_not_found"
        elif not seat_open[c["seat_id"]]:
            v = "seat_unavailable"
        elif any(a < e and b > s for a, b in held.get(c["seat_id"], [])):
            v = "conflict"
        elif c["user_id"] not in known:
            v = "user_not_found"
        elif c["reservation_id"] is not None and c["reservation_id"].lower() in taken:
            v = "duplicate"
        else:
            v = "accepted"
            held.setdefault(c["seat_id"], []).append((s, e))
            if c["reservation_id"] is not None:
                taken.add(c["reservation_id"].lower())
        out[c["seq"]] = v
    return out


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_admission_matches_sequential_model(spark, scale):
    t = Tables(spark, data_dir(scale))
    commands = decode_booking_log(t.booking_log)
    got = booking.admit_bookings(commands, t.reservations, t.seats, t.users).verdicts
    got_rows = _rows(got.select("seq", "verdict", "reservation_id"))
    want = model(_rows(commands), _rows(t.reservations), _rows(t.seats), _rows(t.users))
    assert {r["seq"]: r["verdict"] for r in got_rows} == want
    accepted = [r["reservation_id"] for r in got_rows if r["verdict"] == "accepted"]
    assert all(a is not None for a in accepted)
    assert len(set(accepted)) == len(accepted)
    assert all(r["reservation_id"] is None for r in got_rows if r["verdict"] != "accepted")


def _ts(h, m=0, day=10):
    return dt.datetime(2024, 12, day, h, m)


def _small_tables(spark):
    seats = spark.createDataFrame([(1, 1, "A-01", True, True), (2, 1, "A-02", False, True),
                                   (3, 1, "A-03", True, False)],
                                  "id long, room_id long, number string, has_socket boolean, "
                                  "is_available boolean")
    users = spark.createDataFrame([(7, "u7")], "id long, username string")
    reservations = spark.createDataFrame(
        [("00000000-0000-4000-8000-000000000001", 7, 2, _ts(10), _ts(12), "reserved",
          dt.datetime(1970, 1, 1), _ts(1, day=9))],
        "id string, user_id long, seat_id long, start_time timestamp_ntz, end_time timestamp_ntz, "
        "status string, checkin_time timestamp_ntz, created_at timestamp_ntz")
    return seats, users, reservations


def _commands(spark, rows):
    return spark.createDataFrame(
        [(seq, ts, "book", user, rid, seat, s, e, None, "ok") for seq, ts, user, rid, seat, s, e in rows],
        "seq long, ts timestamp_ntz, kind string, user_id long, reservation_id string, seat_id long, "
        "start_time timestamp_ntz, end_time timestamp_ntz, code string, verdict string")


def test_chain_of_three_accepts_first_and_last(spark):
    seats, users, reservations = _small_tables(spark)
    now = _ts(0)
    cmds = _commands(spark, [(1, now, 7, None, 1, _ts(9), _ts(11)),
                             (2, now, 7, None, 1, _ts(10), _ts(13)),
                             (3, now, 7, None, 1, _ts(12), _ts(14))])
    got = booking.admit_bookings(cmds, reservations, seats, users).verdicts
    assert {r.seq: r.verdict for r in got.collect()} == {1: "accepted", 2: "conflict", 3: "accepted"}


def test_touching_stored_booking_does_not_conflict(spark):
    seats, users, reservations = _small_tables(spark)
    now = _ts(0)
    cmds = _commands(spark, [(1, now, 7, None, 2, _ts(12), _ts(13)),
                             (2, now, 7, None, 2, _ts(11, 59), _ts(13)),
                             (3, now, 7, None, 3, _ts(12), _ts(13)),
                             (4, now, 99, None, 1, _ts(12), _ts(13)),
                             (5, now, 7, None, 4, _ts(12), _ts(13))])
    got = {r.seq: r.verdict for r in booking.admit_bookings(cmds, reservations, seats, users)
           .verdicts.collect()}
    assert got == {1: "accepted", 2: "conflict", 3: "seat_unavailable", 4: "user_not_found",
                   5: "seat_not_found"}


def test_repeated_id_across_seats_is_a_duplicate_and_does_not_block(spark):
    seats, users, reservations = _small_tables(spark)
    now = _ts(0)
    rid = "AAAAAAAA-0000-4000-8000-000000000009"
    cmds = _commands(spark, [(1, now, 7, rid, 1, _ts(9), _ts(11)),
                             (2, now, 7, rid.lower(), 2, _ts(14), _ts(16)),
                             (3, now, 7, None, 2, _ts(15), _ts(17)),
                             (4, now, 7, "00000000-0000-4000-8000-000000000001", 1, _ts(15), _ts(16))])
    got = booking.admit_bookings(cmds, reservations, seats, users).verdicts.collect()
    verdicts = {r.seq: r.verdict for r in got}
    assert verdicts == {1: "accepted", 2: "duplicate", 3: "accepted", 4: "duplicate"}
    assert {r.seq: r.reservation_id for r in got}[1] == rid.lower()


def test_lead_time_and_duration_bounds_are_inclusive(spark):
    seats, users, reservations = _small_tables(spark)
    now = _ts(0)
    cmds = _commands(spark, [(1, now, 7, None, 1, _ts(0, 30), _ts(1)),
                             (2, now, 7, None, 1, _ts(0, 29), _ts(1)),
                             (3, now, 7, None, 1, _ts(5), _ts(9)),
                             (4, now, 7, None, 1, _ts(10), _ts(14, 1)),
                             (5, now, 7, None, 1, _ts(0, 0, day=17), _ts(1, 0, day=17))])
    got = {r.seq: r.verdict for r in booking.admit_bookings(cmds, reservations, seats, users)
           .verdicts.collect()}
    assert got == {1: "accepted", 2: "bad_lead_time", 3: "accepted", 4: "bad_duration",
                   5: "accepted"}


def test_long_chains_decided_in_parallel_equal_the_walk(spark):
    rng = random.Random(9)
    begin = dt.datetime(2024, 12, 9)
    rows = []
    for seq in range(4000):
        start = begin + dt.timedelta(minutes=5 * rng.randrange(4000))
        rows.append((seq, begin + dt.timedelta(seconds=rng.randrange(3000)), rng.choice([1, 1, 1, 2]), start,
                     start + dt.timedelta(minutes=5 * rng.randint(6, 48)), rng.random() < 0.9, rng.random() < 0.1))
    requests = spark.createDataFrame(rows, "seq bigint, ts timestamp_ntz, seat_id bigint, start_time timestamp_ntz, "
                                           "end_time timestamp_ntz, user_ok boolean, dup boolean")
    held, expected = {1: [], 2: []}, {}
    for seq, _, seat, start, end, user_ok, dup in sorted(rows, key=lambda r: (r[1], r[0])):
        clash = any(a < end and b > start for a, b in held[seat])
        expected[seq] = "conflict" if clash else "user_not_found" if not user_ok else "duplicate" if dup else "accepted"
        if expected[seq] == "accepted":
            held[seat].append((start, end))
    chained = chain_ids(requests, "seat_id", "seq")
    assert {r.seq: r.verdict for r in admission.sequential_pass(chained, longest=50).collect()} == expected
    # Most of one seat's single chain is decided before anything is walked.
    decided, rest = admission.thin_out(chained, longest=50)
    assert decided.count() + rest.count() == len(rows) and rest.count() < len(rows) / 4
