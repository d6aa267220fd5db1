"""The lifecycle replay against a plain global model that applies every event in time order."""

from __future__ import annotations

import datetime as dt
import heapq

import pytest

from carrel.operators.lifecycle import as_state, replay
from carrel.plans import lifecycle
from carrel.sources.booking_log import decode_booking_log
from carrel.sources.tables import Tables
from helpers import counted_bookings, data_dir, small_library

UUID = __import__("re").compile(
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
M = dt.timedelta(minutes=1)


def model(commands, reservations, seats, rooms, users, start, end):
    code_of = {r["id"]: r["code"] for r in rooms}
    seat_info = {s["id"]: (s["is_available"], code_of.get(s["room_id"])) for s in seats}
    known = {u["id"] for u in users}
    bookings, by_rid, per_seat, due, notices = {}, {}, {}, [], []

    def add(key, b):
        bookings[key] = b
        per_seat.setdefault(b["seat"], []).append(key)
        if b["rid"] is not None:
            by_rid.setdefault(b["rid"], key)
        for kind, minutes in (("start_reminder", -15), ("late_reminder", 10), ("no_show", 15)):
            d = b["start"] + minutes * M
            if start < d <= end:
                heapq.heappush(due, (d, kind, key))

    for r in reservations:
        add(("s", r["id"]), {"rid": r["id"].lower(), "seat": r["seat_id"], "start": r["start_time"],
                             "end": r["end_time"], "status": r["status"], "checkin": r["checkin_time"],
                             "user": r["user_id"], "book_seq": None})

    def fire(until, inclusive):
        while due and (due[0][0] < until or (inclusive and due[0][0] == until)):
            d, kind, key = heapq.heappop(due)
            b = bookings[key]
            if kind != "start_reminder" and b["status"] != "reserved":
                continue
            if b["user"] in known:
                notices.append((b["rid"], b["book_seq"], kind, b["user"], d))
            if kind == "no_show":
                b["status"] = "violated"
                b["checkin"] = d

    verdicts = {}
    for c in sorted(commands, key=lambda c: (c["ts"], c["seq"])):
        ts = c["ts"]
        fire(ts, False)
        kind = c["kind"]
        if c["verdict"] == "malformed":
            verdicts[c["seq"]] = "malformed"
            continue
        if kind == "book":
            s, e, seat = c["start_time"], c["end_time"], c["seat_id"]
            rid = c["reservation_id"].lower() if c["reservation_id"] is not None else None
            if not (ts + 30 * M <= s <= ts + dt.timedelta(days=7)):
                v = "bad_lead_time"
            elif not (30 * M <= e - s <= dt.timedelta(hours=4)):
                v = "bad_duration"
            elif seat not in seat_info:
                v = "seat_not_found"
            elif not seat_info[seat][0]:
                v = "seat_unavailable"
            elif any(bookings[k]["status"] in ("reserved", "completed")
                     and bookings[k]["start"] < e and bookings[k]["end"] > s
                     for k in per_seat.get(seat, [])):
                v = "conflict"
            elif c["user_id"] not in known:
                v = "user_not_found"
            elif rid is not None and rid in by_rid:
                v = "duplicate"
            else:
                v = "accepted"
                add(("r", c["seq"]), {"rid": rid, "seat": seat, "start": s, "end": e,
                                      "status": "reserved", "checkin": dt.datetime(1970, 1, 1),
                                      "user": c["user_id"], "book_seq": c["seq"]})
            verdicts[c["seq"]] = v
            continue
        if not UUID.match(c["reservation_id"]):
            verdicts[c["seq"]] = "invalid_id"
            continue
        key = by_rid.get(c["reservation_id"].lower())
        b = bookings.get(key)
        if kind == "cancel":
            if b is None:
                v = "not_found"
            elif ts + 30 * M > b["start"]:
                v = "too_late"
            elif not (b["start"] > ts and b["status"] == "reserved"):
                v = "not_cancellable"
            else:
                v = "canceled"
                b["status"] = "canceled"
        else:
            room_code = seat_info.get(b["seat"], (None, None))[1] if b else None
            if b is None or room_code is None:
                v = "not_found"
            elif c["code"] != room_code:
                v = "wrong_code"
            elif c["user_id"] != b["user"]:
                v = "not_owner"
            elif b["start"] > ts:
                v = "not_started"
            elif b["status"] != "reserved":
                v = "not_reserved"
            else:
                v = "checked_in"
                b["status"] = "completed"
                b["checkin"] = ts
        verdicts[c["seq"]] = v
    fire(end, True)
    finals = {(b["rid"] if b["book_seq"] is None else b["rid"], b["book_seq"]): (b["status"], b["checkin"])
              for b in bookings.values()}
    return verdicts, finals, notices


def _rows(df):
    return [r.asDict() for r in df.collect()]


def told(notices):
    """Notices as the model lists them, sorted."""
    return sorted(((r.reservation_id and r.reservation_id.lower(), r.book_seq, r.kind, r.user_id, r.due_at)
                   for r in notices.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_matches_global_model(spark, scratch_dir, scale):
    root = data_dir(scale)
    t = Tables(spark, root)
    commands = _rows(decode_booking_log(t.booking_log))
    want_verdicts, want_finals, want_notices = model(
        commands, _rows(t.reservations), _rows(t.seats), _rows(t.rooms), _rows(t.users),
        lifecycle.REPLAY_START, lifecycle.REPLAY_END)
    got_verdicts = {r.seq: r.verdict for r in lifecycle.replay_verdicts(spark, root).collect()}
    assert got_verdicts == want_verdicts
    got = {}
    for r in lifecycle.replay_lifecycle(spark, root).collect():
        rid = r.reservation_id.lower() if r.reservation_id is not None else None
        got[(rid, r.book_seq)] = (r.status, r.checkin_time)
    assert got == want_finals
    lifecycle.run_replay_lifecycle(spark, root, scratch_dir)
    notices = spark.read.parquet(f"{scratch_dir}/notices")
    assert told(notices) == sorted(want_notices, key=repr)


def test_verdicts_need_no_look_up_of_their_requests(spark):
    """The walk tells each request's kind, and requests that reach no booking are not sought again."""
    t = Tables(spark, data_dir("sf0.001"))
    commands = decode_booking_log(t.booking_log)
    verdicts = lifecycle.replay_verdicts(spark, data_dir("sf0.001"))
    plan = verdicts._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner" not in plan and "Join LeftAnti" not in plan
    assert ({(r.seq, r.kind) for r in verdicts.collect()} == {(r.seq, r.kind) for r in commands.collect()})
    assert verdicts.count() == commands.count()


def test_replay_looks_through_its_state_once(spark):
    tables = small_library(spark)
    reservations, seen = counted_bookings(spark, tables["reservations"])
    result = replay(decode_booking_log(tables["booking_log"]), as_state(reservations), tables["seats"], tables["rooms"],
                    tables["users"], lifecycle.REPLAY_START, lifecycle.REPLAY_END)
    assert {r["seq"]: r["verdict"] for r in result.verdicts.collect()} == {1: "conflict", 2: "canceled", 3: "accepted"}
    assert seen.value == tables["reservations"].count()
