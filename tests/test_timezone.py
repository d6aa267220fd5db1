"""Results do not depend on the session time zone (all times are UTC wall times)."""

from __future__ import annotations

import pytest

from carrel.plans import booking, reads, streams
from helpers import assert_same_rows, data_dir, duckdb_rows

JOBS = [
    (reads.list_reservations, reads.LIST_RESERVATIONS_SQL),
    (reads.free_seats_for_window, reads.FREE_SEATS_FOR_WINDOW_SQL),
    (reads.daily_violation_counts, reads.DAILY_VIOLATION_COUNTS_SQL),
    (reads.hourly_room_demand, reads.HOURLY_ROOM_DEMAND_SQL),
    (reads.idle_seats, reads.IDLE_SEATS_SQL),
    (booking.decode_booking_log, booking.DECODE_BOOKING_LOG_SQL),
    (booking.export_reservations_json, booking.EXPORT_RESERVATIONS_JSON_SQL),
    (booking.mark_no_shows, booking.MARK_NO_SHOWS_SQL),
    (streams.stream_command_counts, streams.STREAM_COMMAND_COUNTS_SQL),
]


@pytest.fixture
def shifted_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_same_rows_in_another_zone(shifted_zone, job, sql):
    root = data_dir("sf0.001")
    columns, rows = duckdb_rows(root, sql)
    assert_same_rows(job(shifted_zone, root), columns, rows, job.__name__)
