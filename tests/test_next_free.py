"""Next free starts against a search through all bookings of a seat."""

import datetime as dt

import pytest

from carrel import schema as S
from carrel.operators import next_free
from carrel.operators.next_free import next_free_starts
from carrel.plans import booking
from carrel.session import cut_lineage
from carrel.sources.tables import Tables
from helpers import data_dir

WEEK = dt.timedelta(days=7)


def _expected(verdicts, reservations):
    held = [(r.seat_id, r.start_time, r.end_time, None) for r in reservations if r.status in ("reserved", "completed")]
    held += [(v.seat_id, v.start_time, v.end_time, (v.ts, v.seq)) for v in verdicts if v.verdict == "accepted"]
    by_seat = {}
    for seat, *rest in held:
        by_seat.setdefault(seat, []).append(rest)
    out = {}
    for v in verdicts:
        if v.verdict != "conflict":
            continue
        taken = [(a, b) for a, b, since in by_seat[v.seat_id] if since is None or since < (v.ts, v.seq)]
        length = v.end_time - v.start_time
        free = [b for _, b in taken if b > v.start_time and not any(x < b + length and y > b for x, y in taken)]
        out[v.seq] = (v.seat_id, min(free) if min(free) <= v.ts + WEEK else None)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_starts_equal_a_search(spark, scale):
    root = data_dir(scale)
    reservations, verdicts = Tables(spark, root).reservations, booking._admission(spark, root).verdicts
    expected = _expected(verdicts.collect(), reservations.collect())
    assert expected and {r.seq: (r.seat_id, r.next_start) for r in next_free_starts(verdicts, reservations).collect()} == expected


def test_over_midnight_and_beyond_a_week(spark):
    at = lambda day, hour: dt.datetime(2024, 12, day, hour)
    stored = [("a", 1, 1, at(10, 20), at(11, 0)), ("b", 1, 1, at(11, 1), at(11, 5)), ("c", 1, 1, at(11, 7), at(11, 8))] + [
        (f"d{day}{hour}", 1, 2, at(day, hour), at(day, hour + 3)) for day in range(9, 20) for hour in range(0, 21, 3)] + [
        (f"e{day}", 1, 2, at(day, 21), at(day + 1, 0)) for day in range(9, 20)]
    reservations = spark.createDataFrame([(*r, "reserved", at(9, 0), at(9, 0)) for r in stored], S.RESERVATIONS)
    asked = [(1, at(9, 0), 1, at(10, 21), at(10, 23), "conflict"), (2, at(9, 0), 1, at(10, 21), at(11, 0), "conflict"),
             (3, at(9, 0), 2, at(10, 21), at(10, 23), "conflict"), (4, at(9, 0), 3, at(10, 21), at(10, 23), "accepted")]
    verdicts = spark.createDataFrame(asked, "seq bigint, ts timestamp_ntz, seat_id bigint, start_time timestamp_ntz, "
                                            "end_time timestamp_ntz, verdict string")
    assert sorted(map(tuple, next_free_starts(verdicts, reservations).collect())) == [
        (1, 1, at(11, 5)), (2, 1, at(11, 8)), (3, 2, None)]


def test_past_bookings_are_left_out(spark, monkeypatch):
    at = lambda day, hour: dt.datetime(2024, 12, day, hour)
    # Made-up bookings: one is long over, one comes twice, one has no end.
    stored = [("past", 1, 1, at(1, 9), at(1, 10)), ("a", 1, 1, at(10, 9), at(10, 11)), ("a", 1, 1, at(10, 9), at(10, 11)), ("endless", 1, 1, at(10, 11), None)]
    reservations = spark.createDataFrame([(*r, "reserved", at(9, 0), at(9, 0)) for r in stored], S.RESERVATIONS)
    verdicts = spark.createDataFrame([(1, at(9, 0), 1, at(10, 10), at(10, 11), "conflict")],
                                     "seq bigint, ts timestamp_ntz, seat_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, verdict string")
    kept = []
    monkeypatch.setattr(next_free, "cut_lineage", lambda df: kept.append(cut_lineage(df)) or kept[-1])
    assert [tuple(r) for r in next_free_starts(verdicts, reservations).collect()] == [(1, 1, at(10, 11))]
    assert [r.day for df in kept if "held" in df.columns for r in df.collect()] == [dt.date(2024, 12, 10)]
