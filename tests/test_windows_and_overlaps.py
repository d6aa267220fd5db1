"""Overlap joins against a comparison of all pairs; reservations stored by date."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from carrel.operators.intervals import overlap_pairs
from carrel.plans import booking, reads
from carrel.sources.by_date import read_window
from carrel.sources.tables import Tables
from helpers import data_dir
from test_plans import plan_of


def test_overlap_pairs_of_any_length(spark):
    """Lengths from negative to years, made up for the test."""
    pick, origin = random.Random(5), datetime(2024, 12, 1)
    lengths = [-7200, 0, 60, 1800, 14400, 14401, 28800, 10 * 86400, 900 * 86400]

    def side(n):
        rows = []
        for i in range(n):
            start = origin + timedelta(minutes=30 * pick.randrange(400))
            rows.append((i, pick.choice([1, 1, 1, 2]), start, start + timedelta(seconds=pick.choice(lengths))))
        return rows
    left, right = side(120), side(120)
    schema = "{0} bigint, seat_id bigint, {0}_start timestamp_ntz, {0}_end timestamp_ntz"
    found = overlap_pairs(spark.createDataFrame(left, schema.format("a")), spark.createDataFrame(right, schema.format("b")),
                          "seat_id", ("a_start", "a_end"), ("b_start", "b_end"))
    expected = sorted((a[0], b[0]) for a in left for b in right if a[1] == b[1] and a[2] < b[3] and a[3] > b[2])
    assert sorted((r["a"], r["b"]) for r in found.collect()) == expected


def test_reservations_by_date(spark, tmp_path):
    root, target = data_dir("sf0.001"), str(tmp_path / "by-date")
    for _ in range(2):
        booking.run_partition_reservations(spark, root, target)
    start, end = datetime(2024, 12, 2, 23), datetime(2024, 12, 4, 1)
    window = read_window(spark, target, start, end)
    stored = Tables(spark, root).reservations
    expected = stored.filter("start_time < '2024-12-04 01:00:00' AND end_time > '2024-12-02 23:00:00'")
    assert window.columns == stored.columns
    assert window.count() == expected.count() > 0
    assert window.exceptAll(expected).isEmpty()
    pruned = [line for line in plan_of(window).splitlines() if "PartitionFilters" in line]
    assert pruned and "start_date" in pruned[0]
    everything = read_window(spark, target, datetime(2000, 1, 1), datetime(2100, 1, 1))
    assert everything.count() == stored.count()
    assert read_window(spark, target, datetime(2000, 1, 1), datetime(2000, 1, 2)).count() == 0


def test_overlap_audit_compares_no_whole_seats(spark):
    assert "_bucket" in plan_of(reads.overlap_audit(spark, data_dir("sf0.001")))
