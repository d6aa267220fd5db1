"""Verdicts on single made-up values, and small cases worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions import rules
from carrel.operators import joins, listing, lookups
from carrel.operators.forecast import seat_demand_forecast
from carrel.operators.lifecycle import as_state, replay
from carrel.sources.admin_requests import decode_admin_requests
from carrel.sources.booking_log import decode_booking_log
from carrel.sources.tables import Tables

UUID = "0b2f4f1e-1111-4222-8333-123456789abc"
NEVER = dt.datetime(1970, 1, 1)


@pytest.mark.parametrize("rule, good, bad", [
    (rules.is_uuid, [UUID, UUID.upper()], [UUID + "\n", " " + UUID, UUID[:-1]]),
    (rules.is_digits, ["0", "12"], ["12\n", "+1", "", "１"]),
    (rules.email_ok, ["a@b.c", "名@例.公司"], ["a@b.c\n", "a　b@c.d", "a@b .c", "a@@b.c", "a@b"]),
])
def test_values_are_matched_whole(spark, rule, good, bad):
    df = spark.createDataFrame([(v,) for v in good + bad], "v string").select("v", rule(F.col("v")).alias("ok"))
    assert {r.v for r in df.collect() if r.ok} == set(good)


def test_bodies_are_one_object_with_whole_numbers(spark):
    seat = '{"room_id": 1, "seat_num": "A"}'
    bodies = {seat: "ok", seat + " trailing": "malformed", seat + ", " + seat: "malformed", f"[{seat}]": "malformed",
              '{"room_id": 1.0}': "malformed", '{"room_id": 1e0}': "malformed", "": "malformed", "null": "malformed",
              seat + ',"#end"': "malformed", '{"room_id": 2, "seats": [{"id": 3.0}]}': "malformed",
              '{"room_id": 2, "seats": [{"id": 3}, {"id": 4}]}': "ok", '  {"seat_num": "1.0e"} ': "ok"}
    rows = [(i, dt.datetime(2024, 12, 9), 1, "create_seat", None, body) for i, body in enumerate(bodies)]
    df = decode_admin_requests(spark.createDataFrame(rows, S.ADMIN_REQUESTS))
    assert {r.body: r.verdict for r in df.collect()} == bodies


def test_short_booking_before_the_replay_still_becomes_a_no_show(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    start = dt.datetime(2024, 12, 9)
    at = lambda h, m: dt.datetime(2024, 12, 8, h, m)
    stored = [(UUID, 1, 1, at(23, 50), at(23, 58), "reserved", NEVER, at(1, 0)),
              (UUID[:-1] + "d", 1, 2, at(23, 40), at(23, 44), "reserved", NEVER, at(1, 0))]
    state = as_state(spark.createDataFrame(stored, S.RESERVATIONS))
    done = replay(decode_booking_log(t.booking_log.limit(0)), state, t.seats, t.rooms, t.users, start,
                  start + dt.timedelta(days=1)).bookings.collect()
    assert {r.id: (r.status, r.checkin_time) for r in done} == {
        UUID: ("violated", dt.datetime(2024, 12, 9, 0, 5)), UUID[:-1] + "d": ("reserved", NEVER)}


def test_requests_without_conflicts(spark):
    at = lambda h: dt.datetime(2024, 12, 9, h)
    held = [(str(i), 1, seat, at(a), at(b), status, NEVER, at(0)) for i, (seat, a, b, status) in enumerate(
        [(1, 8, 20, "reserved"), (1, 9, 10, "reserved"), (2, 8, 9, "completed"), (2, 9, 12, "canceled")])]
    asked = [(1, 1, at(12), at(13)), (2, 1, at(20), at(21)), (3, 1, at(7), at(8)), (4, 2, at(9), at(10)),
             (5, 2, at(1), at(23)), (6, 3, at(8), at(9)), (7, None, at(8), at(9)), (8, 2, at(7), at(9))]
    requests = spark.createDataFrame(asked, "seq long, seat_id long, start_time timestamp_ntz, end_time timestamp_ntz")
    free = joins.without_conflicts(requests, spark.createDataFrame(held, S.RESERVATIONS))
    assert free.columns == requests.columns
    assert sorted(r.seq for r in free.collect()) == [2, 3, 4, 6, 7]


def test_keys_are_distinct_and_ranks_limited_before_the_shuffle(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
        assert "HashAggregate" in plan(lookups.get_seats(t.seats, t.booking_log, "seat_id"))
        history = plan(listing.reservation_history(t.reservations, t.booking_log))
        assert history.rindex("WindowGroupLimit") > history.index("Window ") and "Partial" in history
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_forecast_of_a_past_week_beats_the_plain_average(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    as_of, week = dt.datetime(2024, 11, 25), dt.timedelta(days=7)
    local = dt.timedelta(hours=8)
    got = {(r.room_id, r.hour_start): r.forecast
           for r in seat_demand_forecast(t.reservations, t.seats, as_of).collect()}
    assert all(as_of + local <= hour < as_of + local + week for _, hour in got)
    seats = {r.id: r.room_id for r in t.seats.collect()}
    past, actual = {}, {}
    for r in t.reservations.filter("status <> 'canceled'").collect():
        room, hour = seats[r.seat_id], (r.start_time + local).replace(minute=0)
        if as_of - 8 * week <= r.start_time < as_of:
            past[room] = past.get(room, 0) + 1 / (8 * 168)
        elif as_of <= r.start_time < as_of + week:
            actual[room, hour] = actual.get((room, hour), 0) + 1
    hours = [as_of + local + dt.timedelta(hours=h) for h in range(168)]
    error = lambda guess: sum(abs(actual.get((room, h), 0) - guess(room, h)) for room in past for h in hours)
    assert error(lambda room, h: got.get((room, h), 0)) < error(lambda room, h: past[room])
