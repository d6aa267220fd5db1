"""Approximate reports against exact answers within their error budgets; the risk model's quality."""

from __future__ import annotations

import math

import pytest

from carrel.plans import insights
from helpers import data_dir, duckdb_rows

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_users_within_budget(spark, scale):
    root = data_dir(scale)
    _, exact = duckdb_rows(root, """
        SELECT s.room_id, CAST(r.start_time + INTERVAL 8 HOUR AS DATE) AS day, count(*),
               count(DISTINCT r.user_id)
        FROM reservations r JOIN seats s ON s.id = r.seat_id WHERE r.status <> 'canceled'
        GROUP BY 1, 2""")
    got = {(r.room_id, r.day): r for r in
           insights.approx_distinct_users_per_room_day(spark, root).collect()}
    assert len(got) == len(exact)
    for room, day, bookings, users in exact:
        row = got[(room, day)]
        assert row.bookings == bookings
        budget = 1 if users < 20 else 0.05 * users
        assert abs(row.users_estimate - users) <= budget


@pytest.mark.parametrize("scale", SCALES)
def test_duration_quantiles_rank_within_one_percent(spark, scale):
    root = data_dir(scale)
    _, rows = duckdb_rows(root, """
        SELECT s.room_id, (epoch_us(r.end_time) - epoch_us(r.start_time)) / 60e6 AS minutes
        FROM reservations r JOIN seats s ON s.id = r.seat_id WHERE r.status <> 'canceled'""")
    by_room: dict[int, list[float]] = {}
    for room, minutes in rows:
        by_room.setdefault(room, []).append(minutes)
    got = insights.approx_duration_quantiles(spark, root).collect()
    assert {r.room_id for r in got} == set(by_room)
    for r in got:
        values = sorted(by_room[r.room_id])
        n = len(values)
        assert r.bookings == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= slack for k in ranks), (r.room_id, q, v)


@pytest.mark.parametrize("scale", SCALES)
def test_frequent_bookers_threshold(spark, scale):
    root = data_dir(scale)
    _, rows = duckdb_rows(root, """
        WITH d AS (SELECT DISTINCT seq, user_id FROM booking_log)
        SELECT user_id, count(*), (SELECT count(DISTINCT seq) FROM booking_log) FROM d GROUP BY 1""")
    exact = {u: c for u, c, _ in rows}
    total = rows[0][2]
    got = {r.user_id: r.requests_estimate for r in insights.approx_frequent_bookers(spark, root).collect()}
    must = {u for u, c in exact.items() if c >= 0.01 * total}
    may = {u for u, c in exact.items() if c >= 0.009 * total}
    assert must <= set(got) <= may
    for u, est in got.items():
        assert abs(est - exact[u]) <= 0.001 * total


def test_risk_model_quality_and_scope(spark):
    root = data_dir("sf0.001")
    features, model, auc = insights._risk(spark, root)
    assert auc >= 0.6
    scores = insights.no_show_risk_model(spark, root).collect()
    _, upcoming = duckdb_rows(root, """
        SELECT id FROM reservations
        WHERE status = 'reserved' AND start_time >= TIMESTAMP '2024-12-09 00:00:00'""")
    assert {r.reservation_id for r in scores} == {u for (u,) in upcoming}
    assert all(0.0 <= r.no_show_probability <= 1.0 for r in scores)


def test_risk_features_use_only_the_past(spark):
    root = data_dir("sf0.001")
    from carrel.operators import risk
    from carrel.sources.tables import Tables
    t = Tables(spark, root)
    feats = {r.id: r for r in risk.booking_features(t.reservations, t.seats, t.violations).collect()}
    res = [r for r in t.reservations.collect()]
    viols = t.violations.collect()
    sample = sorted(res, key=lambda r: r.id)[:60]
    import datetime as dt
    for b in sample:
        decided = [r for r in res if r.user_id == b.user_id and r.status in ("completed", "violated")
                   and max(r.start_time + dt.timedelta(minutes=15),
                           r.checkin_time if r.status == "completed" else r.start_time) < b.created_at]
        no_shows = sum(r.status == "violated" for r in decided)
        prior_v = sum(1 for v in viols if v.user_id == b.user_id and v.created_at < b.created_at)
        f = feats[b.id]
        assert f.prior_decided == len(decided)
        assert f.prior_no_shows == no_shows
        assert f.prior_violations == prior_v
