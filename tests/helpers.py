"""Shared test helpers: table folders, DuckDB oracle runs, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from carrel import schema as S

TABLE_NAMES = ("users", "rooms", "seats", "reservations", "violations", "booking_log",
               "admin_requests")


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or of the ``odd`` tables.

    The scale folders must exist; the ``odd`` tables (nulls, repeated rows and
    keys) are used when they sit beside them.
    """
    path = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if scale == "odd" and not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over views named after the tables in ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, columns: list[str], rows: list[tuple], label: str = "") -> None:
    """Spark result equals the oracle rows as a multiset, with the same column names."""
    assert spark_df.columns == columns, f"{label}: columns {spark_df.columns} != {columns}"
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(rows)
    assert len(got) == len(want), f"{label}: {len(got)} rows, oracle has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{label}: first difference {g} != {w}"


def small_library(spark) -> dict:
    """One seat, two stored bookings and three requests, all made up for tests."""
    day = lambda d, h=0: dt.datetime(2024, 12, d, h)
    booking = lambda n, d, status: (f"00000000-0000-4000-8000-00000000000{n}", 1, 1, day(d, 8), day(d, 10), status, S.NEVER, day(1))
    ask = lambda seq, kind, rid, start, end: (seq, day(9, seq), day(9, seq), kind, 1, rid, 1, start, end, None)
    times = ("2024-12-10T09:00:00Z", "2024-12-10T11:00:00Z")
    rows = {
        "users": [(1, "ann", "x", "student", "Physics", "ann@example.org", day(1))],
        "rooms": [(1, "Hall", "Physics", 0, 86399, "123456", "", True)],
        "seats": [(1, 1, "A-01", True, True)],
        "reservations": [booking(1, 2, "completed"), booking(2, 10, "reserved")],
        "violations": [(1, 1, booking(1, 2, "")[0], "left a bag", "unresolved", day(2))],
        "booking_log": [ask(1, "book", None, *times), ask(2, "cancel", booking(2, 10, "")[0], None, None),
                        ask(3, "book", None, *times)],
    }
    return {name: spark.createDataFrame(data, S.TABLES[name]) for name, data in rows.items()}


def counted_bookings(spark, reservations):
    """The same rows, and a counter of how many of them were read."""
    seen = spark.sparkContext.accumulator(0)

    def count(value):
        seen.add(1)
        return value

    return reservations.withColumn("id", F.udf(count, "string").asNondeterministic()("id")), seen
