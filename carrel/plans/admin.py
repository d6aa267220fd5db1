"""Named jobs over the administrative request log.

Each job decodes the log, takes the well-formed commands of one route, and
applies them to the stored snapshot; it returns the per-command verdicts (or
the changed rows) and the ``run_*`` functions write the next snapshot and
the refused commands. ``apply_admin_requests`` chains every route.
``*_SQL`` constants state results in plain SQL for the tests' DuckDB oracle.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.operators import changes as C
from carrel.operators import usage_history
from carrel.sources.admin_requests import (BOOLEAN_FIELDS, ELEMENT_BOOLEAN, ELEMENT_INTEGER,
                                           ELEMENT_TEXT, INTEGER_FIELDS, KNOWN_FIELDS, TEXT_FIELDS,
                                           commands_for, decode_admin_requests as decode)
from carrel.operators.ordered_changes import TABLES, OrderedChanges
from carrel.session import secret
from carrel.sources.buckets import changed_rows, update_buckets, write_buckets
from carrel.functions.timefmt import RFC3339_PATTERN as _RFC3339
from carrel.plans.booking import utc_sql
from carrel.sources.tables import Tables, path_exists, write_table


def _json_ok(obj: str, field: str, kind: str) -> str:
    t = f"json_type({obj}, '$.{field}')"
    good = {"text": f"{t} = 'VARCHAR'", "integer": f"{t} IN ('BIGINT', 'UBIGINT')",
            "boolean": f"{t} = 'BOOLEAN'"}[kind]
    return f"({t} IS NULL OR {t} = 'NULL' OR {good})"


def _fields_sql(obj: str, text, integer, boolean) -> str:
    return " AND ".join([_json_ok(obj, f, "text") for f in text]
                        + [_json_ok(obj, f, "integer") for f in integer]
                        + [_json_ok(obj, f, "boolean") for f in boolean])


_SEATS_OK = (
    "(json_type(obj, '$.seats') IS NULL OR json_type(obj, '$.seats') = 'NULL' OR "
    "(json_type(obj, '$.seats') = 'ARRAY' AND coalesce(list_bool_and(list_transform("
    "json_extract(obj, '$.seats[*]'), lambda e: json_type(e) = 'OBJECT' AND "
    f"{_fields_sql('e', ELEMENT_TEXT, ELEMENT_INTEGER, ELEMENT_BOOLEAN)})), true)))")

_DECODED_CTE = f"""
dedup AS (SELECT DISTINCT ON (seq) * FROM admin_requests),
j AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
      FROM dedup),
decoded AS (
  SELECT seq, ts, actor_id, route, target_id,
    CASE WHEN route NOT IN ('create_user', 'patch_user', 'patch_profile', 'create_room', 'patch_room',
                            'create_seat', 'patch_seat', 'seat_layout', 'overwrite_seats',
                            'delete_user', 'delete_room', 'delete_seat', 'create_violation',
                            'set_violation_reason', 'set_reservation_status') THEN 'malformed'
         WHEN route NOT IN ('delete_user', 'delete_room', 'delete_seat') AND (obj IS NULL OR NOT (
              {_fields_sql('obj', TEXT_FIELDS, INTEGER_FIELDS, BOOLEAN_FIELDS)} AND {_SEATS_OK}))
           THEN 'malformed'
         WHEN route IN ('patch_user', 'patch_room', 'patch_seat', 'delete_user', 'delete_room',
                        'delete_seat', 'set_violation_reason')
              AND NOT coalesce(regexp_full_match(target_id, '[+-]?[0-9]+')
                               AND TRY_CAST(target_id AS BIGINT) IS NOT NULL, false) THEN 'malformed'
         WHEN route = 'set_reservation_status' AND NOT coalesce(regexp_full_match(target_id,
              '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}'), false)
           THEN 'malformed'
         ELSE 'ok' END AS verdict,
    CAST(CASE WHEN obj IS NULL THEN 0 ELSE
      {" + ".join(f"(CASE WHEN json_type(obj, '$.{f}') IS NULL THEN 0 ELSE 1 END)" for f in KNOWN_FIELDS)}
    END AS INTEGER) AS field_count,
    CASE WHEN regexp_full_match(target_id, '[+-]?[0-9]+') THEN TRY_CAST(target_id AS BIGINT) END
      AS path_id,
    obj
  FROM j)
"""

_EMAIL = r"[^@\s]+@[^@\s]+\.[^@\s]+"


def _text(field: str) -> str:
    return f"json_extract_string(obj, '$.{field}') AS {field}"


def _bad_len(c: str, limit: int) -> str:
    return f"({c} IS NULL OR length({c}) < 1 OR length({c}) > {limit})"


def _present_bad_len(c: str, limit: int) -> str:
    return f"({c} IS NOT NULL AND (length({c}) < 1 OR length({c}) > {limit}))"


_USER_CHECKS = f"""
  WHEN {_bad_len('username', 50)} THEN 'invalid_username'
  WHEN password IS NULL OR strlen(password) < 6 OR strlen(password) > 50 THEN 'invalid_password'
  WHEN role IS NULL OR role NOT IN ('student', 'admin') THEN 'invalid_role'
  WHEN {_bad_len('department', 50)} THEN 'invalid_department'
  WHEN email IS NULL OR NOT regexp_full_match(email, '{_EMAIL}') THEN 'invalid_email'
"""

_USER_FIELDS = ", ".join(_text(f) for f in ("username", "password", "role", "department", "email"))


def _insert_users_sql(taken: str, ok: str) -> str:
    return f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, {_USER_FIELDS} FROM decoded WHERE route = 'create_user' AND verdict = 'ok'),
v AS (SELECT c.*, CASE {_USER_CHECKS}
        WHEN username IN (SELECT username FROM users) THEN '{taken}' ELSE '{ok}' END AS v FROM c),
w AS (SELECT *, row_number() OVER (PARTITION BY username, v ORDER BY ts, seq) AS rn FROM v),
x AS (SELECT seq, ts, CASE WHEN v = '{ok}' AND rn > 1 THEN '{taken}' ELSE v END AS verdict FROM w)
"""


DECODE_ADMIN_REQUESTS_SQL = (f"WITH {_DECODED_CTE} SELECT seq, ts, actor_id, route, target_id, "
                             "verdict, field_count FROM decoded")


def decode_admin_requests(spark: SparkSession, root: str) -> DataFrame:
    """Typed administrative commands, one per request, with verdict and field count."""
    return decode(Tables(spark, root).admin_requests).select(
        "seq", "ts", "actor_id", "route", "target_id", "verdict", "field_count")


def run_decode_admin_requests(spark: SparkSession, root: str, target: str) -> None:
    """Write typed commands per route under ``target/commands/route=...`` and raw malformed rows."""
    decoded = decode(Tables(spark, root).admin_requests)
    write_table(decoded.filter(F.col("verdict") == "ok").drop("body"), f"{target}/commands",
                partition_by=["route"])
    write_table(decoded.filter(F.col("verdict") == "malformed")
                .select("seq", "ts", "actor_id", "route", "target_id", "body"),
                f"{target}/quarantine")


def _commands(t: Tables, route: str) -> DataFrame:
    return commands_for(decode(t.admin_requests), route)


def _pepper(spark: SparkSession) -> str:
    return secret(spark, "spark.carrel.passwordPepper")


def _code_secret(spark: SparkSession) -> str:
    return secret(spark, "spark.carrel.codeSecret")


# ------------------------------------------------------------------ inserts


def _create_users(spark: SparkSession, root: str) -> C.Outcome:
    t = Tables(spark, root)
    return C.create_users(t.users, _commands(t, "create_user"), _pepper(spark))


CREATE_USERS_SQL = _insert_users_sql("duplicate", "created") + """
SELECT seq, verdict,
  CASE WHEN verdict = 'created' THEN (SELECT max(id) FROM users)
       + row_number() OVER (PARTITION BY verdict = 'created' ORDER BY ts, seq) END AS user_id
FROM x
"""


def create_users(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and new id of each account-creation request."""
    return _create_users(spark, root).verdicts.select("seq", "verdict", "user_id")


ENSURE_USERS_SQL = _insert_users_sql("exists", "inserted") + "SELECT seq, verdict FROM x"


def ensure_users(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of each account request when only absent usernames are inserted."""
    t = Tables(spark, root)
    outcome = C.ensure_users(t.users, _commands(t, "create_user"), _pepper(spark))
    return outcome.verdicts.select("seq", "verdict")


def _seconds_sql(c: str) -> str:
    local = f"TRY_CAST(regexp_extract({c}, '{_RFC3339}', 1) || ' ' || regexp_extract({c}, '{_RFC3339}', 2) AS TIMESTAMP)"
    return f"CAST(hour({local}) * 3600 + minute({local}) * 60 + second({local}) AS INTEGER)"


CREATE_ROOMS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, {_text('name')}, {_text('department')}, {_text('open_time')}, {_text('close_time')}
      FROM decoded WHERE route = 'create_room' AND verdict = 'ok'),
v AS (SELECT c.*, CASE WHEN {_bad_len('name', 50)} THEN 'invalid_name'
        WHEN {_bad_len('department', 50)} THEN 'invalid_department'
        WHEN {utc_sql('open_time')} IS NULL THEN 'invalid_open_time'
        WHEN {utc_sql('close_time')} IS NULL THEN 'invalid_close_time'
        ELSE 'created' END AS verdict FROM c)
SELECT seq, verdict,
  CASE WHEN verdict = 'created' THEN {_seconds_sql('open_time')} END AS open_time,
  CASE WHEN verdict = 'created' THEN {_seconds_sql('close_time')} END AS close_time,
  CASE WHEN verdict = 'created' THEN (SELECT max(id) FROM rooms)
       + row_number() OVER (PARTITION BY verdict = 'created' ORDER BY ts, seq) END AS room_id
FROM v
"""


def create_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Verdict, opening hours and new id of each room-creation request."""
    t = Tables(spark, root)
    return C.create_rooms(t.rooms, _commands(t, "create_room"), _code_secret(spark)).verdicts.select(
        "seq", "verdict", "open_time", "close_time", "room_id")


CREATE_SEATS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, TRY_CAST(json_extract(obj, '$.room_id') AS BIGINT) AS room_id,
             json_extract_string(obj, '$.seat_num') AS seat_num,
             TRY_CAST(json_extract(obj, '$.has_socket') AS BOOLEAN) AS has_socket,
             TRY_CAST(json_extract(obj, '$.is_available') AS BOOLEAN) AS is_available
      FROM decoded WHERE route = 'create_seat' AND verdict = 'ok'),
v AS (SELECT c.*, CASE WHEN room_id IS NULL OR room_id < 1 THEN 'invalid_room_id'
        WHEN seat_num IS NULL OR length(seat_num) < 1 OR length(seat_num) > 10 THEN 'invalid_number'
        WHEN room_id NOT IN (SELECT id FROM rooms) THEN 'room_not_found' ELSE 'created' END AS verdict
      FROM c)
SELECT seq, verdict,
  CASE WHEN verdict = 'created' THEN coalesce(has_socket, false) END AS has_socket,
  CASE WHEN verdict = 'created' THEN coalesce(is_available, false) END AS is_available,
  CASE WHEN verdict = 'created' THEN (SELECT max(id) FROM seats)
       + row_number() OVER (PARTITION BY verdict = 'created' ORDER BY ts, seq) END AS seat_id
FROM v
"""


def create_seats(spark: SparkSession, root: str) -> DataFrame:
    """Verdict, flags and new id of each seat-creation request."""
    t = Tables(spark, root)
    return C.create_seats(t.seats, t.rooms, _commands(t, "create_seat")).verdicts.select(
        "seq", "verdict", "has_socket", "is_available", "seat_id")


CREATE_SEAT_LAYOUTS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, TRY_CAST(json_extract(obj, '$.room_id') AS BIGINT) AS room_id,
             json_extract(obj, '$.seats[*]') AS elems,
             json_type(obj, '$.seats') AS seats_type
      FROM decoded WHERE route = 'seat_layout' AND verdict = 'ok'),
v AS (SELECT c.*, CASE WHEN room_id IS NULL OR room_id < 1 THEN 'invalid_room_id'
        WHEN seats_type IS NULL OR seats_type = 'NULL' OR len(elems) = 0 THEN 'invalid_seats'
        WHEN list_bool_or(list_transform(elems, lambda e:
               {_bad_len("json_extract_string(e, '$.seat_num')", 10)})) THEN 'invalid_number'
        WHEN room_id NOT IN (SELECT id FROM rooms) THEN 'room_not_found'
        ELSE 'created' END AS verdict FROM c)
SELECT seq, verdict, CAST(CASE WHEN verdict = 'created' THEN len(elems) ELSE 0 END AS INTEGER) AS seats_added
FROM v
"""


def create_seat_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and number of seats added for each submitted seat list."""
    t = Tables(spark, root)
    return C.create_seat_layouts(t.seats, t.rooms, _commands(t, "seat_layout")).verdicts.select(
        "seq", "verdict", "seats_added")


CREATE_VIOLATIONS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, TRY_CAST(json_extract(obj, '$.user_id') AS BIGINT) AS user_id,
             json_extract_string(obj, '$.reservation_id') AS reservation_id
      FROM decoded WHERE route = 'create_violation' AND verdict = 'ok'),
v AS (SELECT c.*, CASE WHEN user_id IS NULL OR user_id < 1 THEN 'invalid_user_id'
        WHEN reservation_id IS NULL OR NOT regexp_full_match(reservation_id,
             '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
          THEN 'invalid_reservation_id'
        WHEN user_id NOT IN (SELECT id FROM users) THEN 'user_not_found'
        WHEN lower(reservation_id) NOT IN (SELECT lower(id) FROM reservations)
          THEN 'reservation_not_found'
        ELSE 'created' END AS verdict FROM c)
SELECT seq, verdict,
  CASE WHEN verdict = 'created' THEN (SELECT max(id) FROM violations)
       + row_number() OVER (PARTITION BY verdict = 'created' ORDER BY ts, seq) END AS violation_id
FROM v
"""


def create_violations(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and new id of each violation-recording request."""
    t = Tables(spark, root)
    return C.create_violations(t.violations, t.users, t.reservations,
                               _commands(t, "create_violation")).verdicts.select(
        "seq", "verdict", "violation_id")


# ------------------------------------------------------------------ patches


def patch_users(spark: SparkSession, root: str) -> DataFrame:
    """Users changed by accepted patches, with their final public fields."""
    t = Tables(spark, root)
    return C.patch_users(t.users, _commands(t, "patch_user")).change.applied.select(
        "id", "username", "role", "department", "email")


PATCH_PROFILES_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, actor_id AS id, {_text('password')}, {_text('email')} FROM decoded
      WHERE route = 'patch_profile' AND verdict = 'ok'),
v AS (SELECT c.*, CASE
        WHEN password IS NOT NULL AND (strlen(password) < 6 OR strlen(password) > 50) THEN 'invalid_password'
        WHEN email IS NOT NULL AND NOT regexp_full_match(email, '{_EMAIL}') THEN 'invalid_email'
        WHEN id NOT IN (SELECT id FROM users) THEN 'not_found' ELSE 'updated' END AS verdict FROM c),
p AS (SELECT id, arg_max(email, (ts, seq)) FILTER (WHERE email IS NOT NULL) AS email
      FROM v WHERE verdict = 'updated' GROUP BY id)
SELECT u.id, coalesce(p.email, u.email) AS email FROM users u JOIN p ON p.id = u.id
"""


def patch_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Users whose own profile changes were accepted, with their final email."""
    t = Tables(spark, root)
    return C.patch_profiles(t.users, _commands(t, "patch_profile")).change.applied


PATCH_ROOMS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, path_id AS id, {_text('name')}, {_text('department')}, {_text('open_time')},
             {_text('close_time')}, {_text('code')}, {_text('qr_code')},
             TRY_CAST(json_extract(obj, '$.is_active') AS BOOLEAN) AS is_active
      FROM decoded WHERE route = 'patch_room' AND verdict = 'ok'),
v AS (SELECT c.*, {_seconds_sql('open_time')} AS open_s, {_seconds_sql('close_time')} AS close_s,
        CASE WHEN id < 1 THEN 'invalid_id'
        WHEN {_present_bad_len('name', 50)} THEN 'invalid_name'
        WHEN {_present_bad_len('department', 50)} THEN 'invalid_department'
        WHEN open_time IS NOT NULL AND {utc_sql('open_time')} IS NULL THEN 'invalid_open_time'
        WHEN close_time IS NOT NULL AND {utc_sql('close_time')} IS NULL THEN 'invalid_close_time'
        WHEN id NOT IN (SELECT id FROM rooms) THEN 'not_found' ELSE 'updated' END AS verdict FROM c),
p AS (SELECT id, arg_max(name, (ts, seq)) FILTER (WHERE name IS NOT NULL) AS name,
             arg_max(department, (ts, seq)) FILTER (WHERE department IS NOT NULL) AS department,
             arg_max(open_s, (ts, seq)) FILTER (WHERE open_s IS NOT NULL) AS open_time,
             arg_max(close_s, (ts, seq)) FILTER (WHERE close_s IS NOT NULL) AS close_time,
             arg_max(code, (ts, seq)) FILTER (WHERE code IS NOT NULL) AS code,
             arg_max(qr_code, (ts, seq)) FILTER (WHERE qr_code IS NOT NULL) AS qr_code,
             arg_max(is_active, (ts, seq)) FILTER (WHERE is_active IS NOT NULL) AS is_active
      FROM v WHERE verdict = 'updated' GROUP BY id)
SELECT r.id, coalesce(p.name, r.name) AS name, coalesce(p.department, r.department) AS department,
       coalesce(p.open_time, r.open_time) AS open_time, coalesce(p.close_time, r.close_time) AS close_time,
       coalesce(p.code, r.code) AS code, coalesce(p.qr_code, r.qr_code) AS qr_code,
       coalesce(p.is_active, r.is_active) AS is_active
FROM rooms r JOIN p ON p.id = r.id
"""


def patch_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Rooms changed by accepted patches, with their final values."""
    t = Tables(spark, root)
    return C.patch_rooms(t.rooms, _commands(t, "patch_room")).change.applied


PATCH_SEATS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, path_id AS id, {_text('seat_num')},
             TRY_CAST(json_extract(obj, '$.has_socket') AS BOOLEAN) AS has_socket,
             TRY_CAST(json_extract(obj, '$.is_available') AS BOOLEAN) AS is_available
      FROM decoded WHERE route = 'patch_seat' AND verdict = 'ok'),
v AS (SELECT c.*, CASE WHEN id < 1 THEN 'invalid_id'
        WHEN {_present_bad_len('seat_num', 10)} THEN 'invalid_number'
        WHEN id NOT IN (SELECT id FROM seats) THEN 'not_found' ELSE 'updated' END AS verdict FROM c),
p AS (SELECT id, arg_max(seat_num, (ts, seq)) FILTER (WHERE seat_num IS NOT NULL) AS number,
             arg_max(has_socket, (ts, seq)) FILTER (WHERE has_socket IS NOT NULL) AS has_socket,
             arg_max(is_available, (ts, seq)) FILTER (WHERE is_available IS NOT NULL) AS is_available
      FROM v WHERE verdict = 'updated' GROUP BY id)
SELECT s.id, s.room_id, coalesce(p.number, s.number) AS number,
       coalesce(p.has_socket, s.has_socket) AS has_socket,
       coalesce(p.is_available, s.is_available) AS is_available
FROM seats s JOIN p ON p.id = s.id
"""


def patch_seats(spark: SparkSession, root: str) -> DataFrame:
    """Seats changed by accepted patches, with their final values."""
    t = Tables(spark, root)
    return C.patch_seats(t.seats, _commands(t, "patch_seat")).change.applied


OVERWRITE_SEATS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, coalesce(json_extract(obj, '$.seats[*]'), []) AS elems FROM decoded
      WHERE route = 'overwrite_seats' AND verdict = 'ok'),
ok AS (SELECT * FROM c WHERE NOT coalesce(list_bool_or(list_transform(elems, lambda e:
         length(json_extract_string(e, '$.seat_num')) > 10)), false)),
e AS (SELECT seq, ts, unnest(elems) AS e, unnest(range(len(elems))) AS pos FROM ok),
k AS (SELECT CAST(json_extract(e, '$.id') AS BIGINT) AS id, seq, ts, pos,
             coalesce(json_extract_string(e, '$.seat_num'), '') AS number,
             coalesce(TRY_CAST(json_extract(e, '$.has_socket') AS BOOLEAN), false) AS has_socket,
             coalesce(TRY_CAST(json_extract(e, '$.is_available') AS BOOLEAN), false) AS is_available
      FROM e WHERE json_type(e, '$.id') IN ('BIGINT', 'UBIGINT')),
w AS (SELECT id, arg_max(number, (ts, seq, pos)) AS number, arg_max(has_socket, (ts, seq, pos)) AS has_socket,
             arg_max(is_available, (ts, seq, pos)) AS is_available FROM k GROUP BY id)
SELECT s.id, s.room_id, w.number, w.has_socket, w.is_available FROM seats s JOIN w ON w.id = s.id
"""


def overwrite_seats(spark: SparkSession, root: str) -> DataFrame:
    """Seats overwritten from submitted lists, with their final values."""
    t = Tables(spark, root)
    return C.overwrite_seats(t.seats, _commands(t, "overwrite_seats")).change.applied


SET_VIOLATION_REASONS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, path_id AS id, json_extract_string(obj, '$.reason') AS reason
      FROM decoded WHERE route = 'set_violation_reason' AND verdict = 'ok'),
v AS (SELECT c.*, CASE WHEN id < 1 THEN 'invalid_id'
        WHEN reason IS NULL OR length(reason) < 1 OR length(reason) > 100 THEN 'invalid_reason'
        WHEN id NOT IN (SELECT id FROM violations) THEN 'not_found' ELSE 'updated' END AS verdict
      FROM c)
SELECT id, arg_max(reason, (ts, seq)) AS reason FROM v WHERE verdict = 'updated' GROUP BY id
"""


def set_violation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Violations whose reasons were replaced, with the final reason."""
    t = Tables(spark, root)
    return C.set_violation_reasons(t.violations, _commands(t, "set_violation_reason")).change.applied


SET_RESERVATION_STATUS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT seq, ts, target_id, json_extract_string(obj, '$.status') AS status
      FROM decoded WHERE route = 'set_reservation_status' AND verdict = 'ok'),
v AS (SELECT c.*, CASE
        WHEN NOT regexp_full_match(target_id,
             '[0-9a-fA-F]{{8}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{4}}-[0-9a-fA-F]{{12}}')
          THEN 'invalid_id'
        WHEN status IS NULL OR status NOT IN ('reserved', 'completed', 'canceled', 'violated')
          THEN 'invalid_status'
        WHEN lower(target_id) NOT IN (SELECT lower(id) FROM reservations) THEN 'not_found'
        ELSE 'updated' END AS verdict FROM c)
SELECT lower(target_id) AS id, arg_max(status, (ts, seq)) AS status,
       arg_max(ts, (ts, seq)) AS checkin_time
FROM v WHERE verdict = 'updated' GROUP BY lower(target_id)
"""


def set_reservation_status(spark: SparkSession, root: str) -> DataFrame:
    """Reservations whose status was set, with final status and stamp."""
    t = Tables(spark, root)
    return C.set_reservation_status(t.reservations,
                                    _commands(t, "set_reservation_status")).change.applied


# ------------------------------------------------------------------ deletes

_DELETE_TEMPLATE = """
WITH {cte},
c AS (SELECT seq, ts, path_id AS id FROM decoded WHERE route = '{route}' AND verdict = 'ok'),
v AS (SELECT c.*, CASE WHEN id < 1 THEN 'invalid_id'
        WHEN id NOT IN (SELECT id FROM {table}) THEN 'absent'
        WHEN id IN ({refs}) THEN 'referenced' ELSE 'deleted' END AS verdict FROM c),
w AS (SELECT *, row_number() OVER (PARTITION BY id, verdict ORDER BY ts, seq) AS rn FROM v)
SELECT seq, CASE WHEN verdict = 'deleted' AND rn > 1 THEN 'absent' ELSE verdict END AS verdict FROM w
"""

DELETE_USERS_SQL = _DELETE_TEMPLATE.format(
    cte=_DECODED_CTE, route="delete_user", table="users",
    refs="SELECT user_id FROM reservations UNION SELECT user_id FROM violations")
DELETE_ROOMS_SQL = _DELETE_TEMPLATE.format(cte=_DECODED_CTE, route="delete_room", table="rooms",
                                           refs="SELECT room_id FROM seats")
DELETE_SEATS_SQL = _DELETE_TEMPLATE.format(cte=_DECODED_CTE, route="delete_seat", table="seats",
                                           refs="SELECT seat_id FROM reservations")


def delete_users(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of each user deletion (refused while referenced)."""
    t = Tables(spark, root)
    return C.delete_users(t.users, t.reservations, t.violations,
                          _commands(t, "delete_user")).verdicts.select("seq", "verdict")


def delete_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of each room deletion (refused while seats belong to it)."""
    t = Tables(spark, root)
    return C.delete_rooms(t.rooms, t.seats, _commands(t, "delete_room")).verdicts.select(
        "seq", "verdict")


def delete_seats(spark: SparkSession, root: str) -> DataFrame:
    """Verdict of each seat deletion (refused while any reservation refers to it)."""
    t = Tables(spark, root)
    return C.delete_seats(t.seats, t.reservations, _commands(t, "delete_seat")).verdicts.select(
        "seq", "verdict")


# ------------------------------------------------------------------ one route, written

TABLE_OF_ROUTE = {
    "create_user": "users", "patch_user": "users", "patch_profile": "users", "delete_user": "users",
    "create_room": "rooms", "patch_room": "rooms", "delete_room": "rooms",
    "create_seat": "seats", "seat_layout": "seats", "patch_seat": "seats",
    "overwrite_seats": "seats", "delete_seat": "seats",
    "create_violation": "violations", "set_violation_reason": "violations",
    "set_reservation_status": "reservations",
}


def route_outcome(spark: SparkSession, root: str, route: str) -> C.Outcome:
    """Apply the well-formed commands of one route to the stored tables."""
    t = Tables(spark, root)
    cmds = _commands(t, route)
    appliers = {
        "create_user": lambda: C.create_users(t.users, cmds, _pepper(spark)),
        "patch_user": lambda: C.patch_users(t.users, cmds),
        "patch_profile": lambda: C.patch_profiles(t.users, cmds),
        "delete_user": lambda: C.delete_users(t.users, t.reservations, t.violations, cmds),
        "create_room": lambda: C.create_rooms(t.rooms, cmds, _code_secret(spark)),
        "patch_room": lambda: C.patch_rooms(t.rooms, cmds),
        "delete_room": lambda: C.delete_rooms(t.rooms, t.seats, cmds),
        "create_seat": lambda: C.create_seats(t.seats, t.rooms, cmds),
        "seat_layout": lambda: C.create_seat_layouts(t.seats, t.rooms, cmds),
        "patch_seat": lambda: C.patch_seats(t.seats, cmds),
        "overwrite_seats": lambda: C.overwrite_seats(t.seats, cmds),
        "delete_seat": lambda: C.delete_seats(t.seats, t.reservations, cmds),
        "create_violation": lambda: C.create_violations(t.violations, t.users, t.reservations, cmds),
        "set_violation_reason": lambda: C.set_violation_reasons(t.violations, cmds),
        "set_reservation_status": lambda: C.set_reservation_status(t.reservations, cmds),
    }
    return appliers[route]()


def run_admin_route(spark: SparkSession, root: str, target: str, route: str) -> None:
    """Write the next snapshot of the table one route changes, and its refused commands.

    The snapshot goes to ``target/<table>`` and the refusals, with their
    verdicts, to ``target/refused``; passwords are never part of the refusals.
    """
    outcome = route_outcome(spark, root, route)
    write_table(outcome.change.table, f"{target}/{TABLE_OF_ROUTE[route]}")
    write_table(outcome.change.rejected, f"{target}/refused")


# ------------------------------------------------------------------ whole log


def ordered_changes(spark: SparkSession, root: str, sessions: bool = True) -> OrderedChanges:
    """All administrative requests, applied in one order to the stored tables.

    ``sessions`` adds the requests of ``admin_sessions``, whose created rows have known ids.
    """
    t = Tables(spark, root)
    logs = {"admin_requests": False} | ({"admin_sessions": True} if sessions else {})
    commands = [decode(getattr(t, log)).drop("body").withColumn("numbered", F.lit(numbered)) for log, numbered in logs.items()]
    return OrderedChanges({name: getattr(t, name) for name in TABLES}, reduce(DataFrame.unionByName, commands),
                          _pepper(spark), _code_secret(spark))


def apply_admin_requests(spark: SparkSession, root: str) -> DataFrame:
    """Every request of the administrative log with the verdict it gets, all routes in one order."""
    return ordered_changes(spark, root, sessions=False).verdicts.select("seq", "route", "verdict")


def apply_admin_requests_in_order(spark: SparkSession, root: str) -> DataFrame:
    """Every request of both administrative logs, in one order, with its verdict and the number of rows it changed."""
    return ordered_changes(spark, root).verdicts


def _write_changes(changes: OrderedChanges, target: str) -> None:
    for name, table in changes.next_tables.items():
        write_table(table, f"{target}/{name}")
    write_table(changes.verdicts, f"{target}/verdicts")
    write_table(changes.verdicts.filter("verdict <> 'applied'"), f"{target}/refused")


def run_apply_admin_requests(spark: SparkSession, root: str, target: str) -> None:
    """Write the five next snapshots, the verdicts and the refused requests under ``target``."""
    _write_changes(ordered_changes(spark, root, sessions=False), target)


def run_apply_admin_requests_in_order(spark: SparkSession, root: str, target: str) -> None:
    """As ``run_apply_admin_requests``, with the requests of administrators' sessions."""
    _write_changes(ordered_changes(spark, root), target)


def room_usage_history(spark: SparkSession, root: str) -> DataFrame:
    """The room usage figures at the end of each day on which administrators changed them."""
    return usage_history.room_usage_history(ordered_changes(spark, root))


def run_room_usage_history(spark: SparkSession, root: str, target: str) -> None:
    """Write the daily figures, and the usage report after the last request made from them."""
    changes = ordered_changes(spark, root)
    write_table(usage_history.room_usage_history(changes), f"{target}/history")
    history = spark.read.parquet(f"{target}/history")
    write_table(usage_history.current_room_usage(changes, history), f"{target}/room_usage")


def _reported(changes: OrderedChanges, name: str, rows: DataFrame) -> DataFrame:
    # Ids above the last known one were made up for rows whose ids are left open.
    shown = F.col("id").cast("string")
    if name != "reservations":
        shown = F.when(F.col("id") <= changes.last_known_id, shown)
    return rows.select(F.lit(name).alias("table_name"), shown.alias("row_id"), "change", "changed_columns")


def sync_changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows by which the stored tables differ from those after all administrative requests."""
    changes = ordered_changes(spark, root)
    return reduce(DataFrame.unionByName, [
        _reported(changes, name, changed_rows(changes.tables[name], after)) for name, after in changes.next_tables.items()])


def run_sync_changed_rows(spark: SparkSession, root: str, target: str, buckets: int = 64) -> None:
    """Bring the copies in ``target/NAME`` up to date, rewriting only buckets with changed rows.

    The first run makes the copies from the stored tables. The changed rows of each run go to a
    new folder ``target/changes/NUMBER``.
    """
    changes = ordered_changes(spark, root)
    done = []
    for name, after in changes.next_tables.items():
        path = f"{target}/{name}"
        if not path_exists(spark, path):
            write_buckets(changes.tables[name], path, buckets)
        done.append(_reported(changes, name, update_buckets(after, path, buckets)))
    write_table(reduce(DataFrame.unionByName, done), f"{target}/changes/{time.time_ns():020d}")
