"""Declared schemas of the stored tables and the two request logs.

All timestamps are TIMESTAMP_NTZ holding UTC wall-clock time. Opening hours
are seconds after local midnight. ``1970-01-01 00:00:00`` in ``checkin_time``
means "never checked in".
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

NEVER = _dt.datetime(1970, 1, 1)

# Values of the enumerated columns.
ROLES = ("student", "admin")
RESERVATION_STATUSES = ("reserved", "completed", "canceled", "violated")
VIOLATION_STATUSES = ("unresolved", "resolved")
# Reservations in these states hold their seat.
BLOCKING_STATUSES = ("reserved", "completed")

# Violation reasons the service writes itself: the column default
# ("not filled in") and the sweep's text ("no check-in in time").
REASON_DEFAULT = "未填写"
REASON_NO_CHECK_IN = "超时未签到"
# qr_code of a newly created room ("QR code not in use for now").
QR_PLACEHOLDER = "暂时不使用二维码"

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ROOMS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("open_time", T.IntegerType()),
    T.StructField("close_time", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("qr_code", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
])

SEATS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("room_id", T.LongType()),
    T.StructField("number", T.StringType()),
    T.StructField("has_socket", T.BooleanType()),
    T.StructField("is_available", T.BooleanType()),
])

RESERVATIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("seat_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("checkin_time", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

VIOLATIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("reservation_id", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

BOOKING_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("reservation_id", T.StringType()),
    T.StructField("seat_id", T.LongType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("end_time", T.StringType()),
    T.StructField("code", T.StringType()),
])

ADMIN_REQUESTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("actor_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("target_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "users": USERS,
    "rooms": ROOMS,
    "seats": SEATS,
    "reservations": RESERVATIONS,
    "violations": VIOLATIONS,
    "booking_log": BOOKING_LOG,
    "admin_requests": ADMIN_REQUESTS,
    # Requests of administrators' sessions; rows that they create have the request's seq as id.
    "admin_sessions": ADMIN_REQUESTS,
}

STORED_TABLES = ("users", "rooms", "seats", "reservations", "violations")

# Decoded booking-log command, one row per request.
BOOKING_COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("kind", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("reservation_id", T.StringType()),
    T.StructField("seat_id", T.LongType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("code", T.StringType()),
    T.StructField("verdict", T.StringType()),
])
