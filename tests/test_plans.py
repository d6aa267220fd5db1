"""Physical plan properties: pushdown, pruning, partial aggregation, no pairwise joins."""

from __future__ import annotations

import contextlib
import io

import pytest

from carrel.plans import booking, reads
from helpers import data_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_password_column_is_never_read(spark):
    plan = plan_of(reads.public_users(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<id:bigint,username:string," in plan
    assert "password" not in plan


def test_reservation_search_filters_reach_the_scan(spark):
    plan = plan_of(reads.list_reservations(spark, data_dir("sf0.001")))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line][0]
    for fragment in ("GreaterThanOrEqual(start_time", "LessThanOrEqual(end_time",
                     "EqualTo(status,completed)"):
        assert fragment in pushed


def test_window_bounds_reach_the_reservations_scan(spark):
    plan = plan_of(reads.free_seats_for_window(spark, data_dir("sf0.001")))
    assert "LessThan(start_time,2024-12-10T03:00)" in plan
    assert "GreaterThan(end_time,2024-12-10T01:00)" in plan


def test_room_usage_aggregates_before_joining(spark):
    plan = plan_of(reads.room_usage(spark, data_dir("sf0.001")))
    assert "partial_count" in plan
    assert plan.index("HashAggregate") < plan.index("Join") or "LeftOuter" in plan


@pytest.mark.parametrize("job", [booking.without_conflicts, reads.overlap_audit,
                                 booking.conflict_chains, reads.user_study_sessions])
def test_interval_work_has_no_pairwise_join(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [reads.room_usage, reads.checkin_delay_stats, reads.repeat_offenders,
                                 booking.decode_booking_log, booking.without_conflicts,
                                 booking.cancel_bookings, booking.export_reservations_json])
def test_no_python_in_expression_jobs(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
