"""Named audit jobs: snapshot loading with a breach report, and constraint audits.

``*_SQL`` constants state results in plain SQL for the tests' DuckDB oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carrel import schema as S
from carrel.operators import audits
from carrel.sources.tables import Tables, write_table

_NULLS = {name: " + ".join(f"count(*) - count({c})" for c in S.TABLES[name].fieldNames())
          for name in S.STORED_TABLES}

LOAD_SNAPSHOTS_SQL = f"""
SELECT 'users' AS table_name, count(*) AS rows, {_NULLS['users']} AS null_cells,
       count(*) - count(DISTINCT id) + count(*) - count(DISTINCT username) AS duplicate_keys,
       CAST(0 AS BIGINT) AS orphan_refs,
       count(*) FILTER (WHERE NOT coalesce(role IN ('student', 'admin'), false)) AS bad_domain
FROM users
UNION ALL
SELECT 'rooms', count(*), {_NULLS['rooms']}, count(*) - count(DISTINCT id), 0, 0 FROM rooms
UNION ALL
SELECT 'seats', count(*), {_NULLS['seats']}, count(*) - count(DISTINCT id),
       count(*) FILTER (WHERE room_id IS NOT NULL AND room_id NOT IN (SELECT id FROM rooms)), 0
FROM seats
UNION ALL
SELECT 'reservations', count(*), {_NULLS['reservations']}, count(*) - count(DISTINCT id),
       count(*) FILTER (WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users))
                           OR (seat_id IS NOT NULL AND seat_id NOT IN (SELECT id FROM seats))),
       count(*) FILTER (WHERE NOT coalesce(status IN ('reserved', 'completed', 'canceled', 'violated'),
                                           false))
FROM reservations
UNION ALL
SELECT 'violations', count(*), {_NULLS['violations']}, count(*) - count(DISTINCT id),
       count(*) FILTER (WHERE (user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users))
                           OR (reservation_id IS NOT NULL AND lower(reservation_id) NOT IN
                               (SELECT lower(id) FROM reservations))),
       count(*) FILTER (WHERE NOT coalesce(status IN ('unresolved', 'resolved'), false))
FROM violations
"""


def load_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per-table breach report of the five stored tables read with their declared schemas."""
    t = Tables(spark, root)
    return audits.breach_report(t.users, t.rooms, t.seats, t.reservations, t.violations)


def run_load_snapshots(spark: SparkSession, root: str, target: str) -> None:
    """Write each stored table as a typed snapshot and the breach report under ``target``."""
    t = Tables(spark, root)
    for name in S.STORED_TABLES:
        write_table(getattr(t, name), f"{target}/{name}")
    write_table(load_snapshots(spark, root), f"{target}/breaches")


_EMAIL = r"[^@\s]+@[^@\s]+\.[^@\s]+"


def _bad_len(c: str, limit: int) -> str:
    return f"({c} IS NULL OR length({c}) < 1 OR length({c}) > {limit})"


AUDIT_FIELD_RULES_SQL = f"""
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS id, 'invalid_username' AS rule FROM users
  WHERE {_bad_len('username', 50)}
UNION ALL SELECT 'users', CAST(id AS VARCHAR), 'invalid_department' FROM users
  WHERE {_bad_len('department', 50)}
UNION ALL SELECT 'users', CAST(id AS VARCHAR), 'invalid_role' FROM users
  WHERE NOT coalesce(role IN ('student', 'admin'), false)
UNION ALL SELECT 'users', CAST(id AS VARCHAR), 'invalid_email' FROM users
  WHERE NOT coalesce(regexp_full_match(email, '{_EMAIL}'), false)
UNION ALL SELECT 'rooms', CAST(id AS VARCHAR), 'invalid_name' FROM rooms WHERE {_bad_len('name', 50)}
UNION ALL SELECT 'rooms', CAST(id AS VARCHAR), 'invalid_department' FROM rooms
  WHERE {_bad_len('department', 50)}
UNION ALL SELECT 'seats', CAST(id AS VARCHAR), 'invalid_number' FROM seats WHERE {_bad_len('number', 10)}
UNION ALL SELECT 'violations', CAST(id AS VARCHAR), 'invalid_reason' FROM violations
  WHERE {_bad_len('reason', 200)}
"""


def audit_field_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every stored value breaking a length, domain or email rule, once per rule."""
    t = Tables(spark, root)
    return audits.field_rule_breaches(t.users, t.rooms, t.seats, t.violations)


def _repeats(table: str, column: str, value: str | None = None) -> str:
    value = value or column
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST({value} AS VARCHAR) AS value, count(*) AS occurrences FROM {table} "
            f"GROUP BY {value} HAVING count(*) > 1")


AUDIT_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join([
    _repeats("users", "id"), _repeats("users", "username"), _repeats("rooms", "id"),
    _repeats("seats", "id"), _repeats("reservations", "id", "lower(id)"),
    _repeats("violations", "id"), _repeats("booking_log", "seq"), _repeats("admin_requests", "seq"),
])


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of key columns: primary keys, usernames, request numbers."""
    t = Tables(spark, root)
    return audits.unique_key_breaches(t.users, t.rooms, t.seats, t.reservations, t.violations,
                                      t.booking_log, t.admin_requests)


def _orphan_sql(table: str, id_col: str, column: str, parent: str, fold: bool = False) -> str:
    value, key = (f"lower({column})", "lower(id)") if fold else (column, "id")
    return (f"SELECT DISTINCT '{table}' AS table_name, CAST({id_col} AS VARCHAR) AS id, "
            f"'{column}' AS column_name, CAST({column} AS VARCHAR) AS value FROM {table} "
            f"WHERE {column} IS NOT NULL AND {value} NOT IN (SELECT {key} FROM {parent})")


AUDIT_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join([
    _orphan_sql("seats", "id", "room_id", "rooms"),
    _orphan_sql("reservations", "id", "user_id", "users"),
    _orphan_sql("reservations", "id", "seat_id", "seats"),
    _orphan_sql("violations", "id", "user_id", "users"),
    _orphan_sql("violations", "id", "reservation_id", "reservations", fold=True),
    _orphan_sql("booking_log", "seq", "user_id", "users"),
    _orphan_sql("booking_log", "seq", "seat_id", "seats"),
])


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """References with no parent row, in the stored tables and the booking log."""
    t = Tables(spark, root)
    return audits.foreign_key_breaches(t.users, t.rooms, t.seats, t.reservations, t.violations,
                                       t.booking_log)


RECONCILE_VIOLATIONS_SQL = """
SELECT * FROM (
  SELECT r.id AS reservation_id, r.status,
         (SELECT count(*) FROM violations v WHERE lower(v.reservation_id) = lower(r.id)) AS violations,
         (SELECT count(*) FROM violations v WHERE lower(v.reservation_id) = lower(r.id)
            AND v.user_id IS DISTINCT FROM r.user_id) AS other_users
  FROM reservations r)
WHERE NOT (other_users = 0 AND violations = CASE WHEN status = 'violated' THEN 1 ELSE 0 END)
"""


def reconcile_violations(spark: SparkSession, root: str) -> DataFrame:
    """Bookings whose violations disagree with their status or user, such as no-shows punished twice."""
    t = Tables(spark, root)
    return audits.violation_mismatches(t.reservations, t.violations)
