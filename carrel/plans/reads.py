"""Named read-only jobs over a folder of tables: lookups, listings, joins, reports.

Each job takes ``(spark, root)`` and returns a DataFrame. The ``*_SQL``
constants state the same result in plain SQL over views named after the
tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions.rules import is_digits
from carrel.operators import joins, listing, lookups, reports
from carrel.operators.listing import Page
from carrel.sources.admin_requests import parse_object
from carrel.sources.tables import Tables

SNAPSHOT_AT = datetime(2024, 12, 9)

# ---------------------------------------------------------------- lookups

PUBLIC_USERS_SQL = """
SELECT id, username, role, department, email, created_at FROM users
"""


def public_users(spark: SparkSession, root: str) -> DataFrame:
    """The user table without password hashes."""
    return lookups.public_users(Tables(spark, root).users)


GET_USERS_SQL = """
SELECT id, username, role, department, email, created_at FROM users
WHERE id IN (SELECT actor_id FROM admin_requests)
"""


def get_users(spark: SparkSession, root: str) -> DataFrame:
    """The users who sent administrative requests, without passwords."""
    t = Tables(spark, root)
    return lookups.get_users(t.users, t.admin_requests, key="actor_id")


GET_ROOMS_SQL = r"""
SELECT * FROM rooms WHERE id IN (
  SELECT CAST(target_id AS BIGINT) FROM admin_requests
  WHERE route IN ('patch_room', 'delete_room') AND regexp_full_match(target_id, '[0-9]+')
    AND TRY_CAST(target_id AS BIGINT) IS NOT NULL)
"""


def _digit_keys(requests: DataFrame, routes: tuple[str, ...]) -> DataFrame:
    digits = is_digits(F.col("target_id"))
    return (requests.filter(F.col("route").isin(*routes) & digits)
            .select(F.col("target_id").try_cast("bigint").alias("id"))
            .filter(F.col("id").isNotNull()))


def get_rooms(spark: SparkSession, root: str) -> DataFrame:
    """The rooms named by room update and delete requests."""
    t = Tables(spark, root)
    return lookups.get_rooms(t.rooms, _digit_keys(t.admin_requests, ("patch_room", "delete_room")))


GET_VIOLATIONS_SQL = r"""
SELECT * FROM violations WHERE id IN (
  SELECT TRY_CAST(target_id AS BIGINT) FROM admin_requests
  WHERE route = 'set_violation_reason' AND regexp_full_match(target_id, '[0-9]+'))
"""


def get_violations(spark: SparkSession, root: str) -> DataFrame:
    """The violations whose reasons are being edited."""
    t = Tables(spark, root)
    return lookups.get_violations(t.violations,
                                  _digit_keys(t.admin_requests, ("set_violation_reason",)))


GET_SEATS_SQL = """
SELECT * FROM seats WHERE id IN (
  SELECT seat_id FROM booking_log WHERE kind = 'book' AND seat_id IS NOT NULL)
"""


def get_seats(spark: SparkSession, root: str) -> DataFrame:
    """The seats named in booking requests."""
    t = Tables(spark, root)
    keys = t.booking_log.filter((F.col("kind") == "book") & F.col("seat_id").isNotNull())
    return lookups.get_seats(t.seats, keys, key="seat_id")


GET_RESERVATIONS_SQL = """
SELECT * FROM reservations WHERE lower(id) IN (
  SELECT lower(reservation_id) FROM booking_log
  WHERE kind IN ('cancel', 'check_in') AND reservation_id IS NOT NULL)
"""


def get_reservations(spark: SparkSession, root: str) -> DataFrame:
    """The stored reservations named by cancel and check-in requests."""
    t = Tables(spark, root)
    keys = t.booking_log.filter(F.col("kind").isin("cancel", "check_in")
                                & F.col("reservation_id").isNotNull())
    return lookups.get_reservations(t.reservations, keys, key="reservation_id")


GET_USERS_BY_NAME_SQL = """
SELECT id, username, role, department, email, created_at FROM users
WHERE username IN (
  SELECT json_extract_string(body, '$.username') FROM admin_requests
  WHERE route = 'create_user' AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.username') = 'VARCHAR')
"""


def get_users_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Existing users whose usernames are requested in account-creation bodies."""
    t = Tables(spark, root)
    keys = (t.admin_requests.filter(F.col("route") == "create_user")
            .select(parse_object(F.col("body")).alias("_v")).filter(F.col("_v").isNotNull())
            .select(F.expr("CASE WHEN schema_of_variant(variant_get(_v, '$.username')) = 'STRING' "
                           "THEN variant_get(_v, '$.username', 'string') END").alias("username"))
            .filter(F.col("username").isNotNull()))
    return lookups.get_users_by_name(t.users, keys)


# ---------------------------------------------------------------- listings

LIST_USERS_SQL = """
SELECT id, username, role, department, email, created_at FROM users
WHERE role = 'student' AND department = 'Computer Science'
"""


def list_users(spark: SparkSession, root: str, role: str | None = "student",
               department: str | None = "Computer Science", page: Page | None = None) -> DataFrame:
    """Users of one role and department, without passwords."""
    return listing.list_users(Tables(spark, root).users, role, department, page)


LIST_ROOMS_SQL = "SELECT * FROM rooms WHERE is_active"


def list_rooms(spark: SparkSession, root: str, department: str | None = None,
               is_active: bool | None = True, page: Page | None = None) -> DataFrame:
    """Rooms filtered on activity."""
    return listing.list_rooms(Tables(spark, root).rooms, department, is_active, page)


LIST_SEATS_SQL = "SELECT * FROM seats WHERE has_socket AND is_available"


def list_seats(spark: SparkSession, root: str, room_id: int | None = None,
               has_socket: bool | None = True, is_available: bool | None = True,
               page: Page | None = None) -> DataFrame:
    """Available seats with a power socket."""
    return listing.list_seats(Tables(spark, root).seats, room_id, has_socket, is_available, page)


LIST_RESERVATIONS_SQL = """
SELECT * FROM reservations
WHERE start_time >= TIMESTAMP '2024-12-01 00:00:00' AND end_time <= TIMESTAMP '2024-12-08 00:00:00'
  AND status = 'completed'
"""


def list_reservations(spark: SparkSession, root: str,
                      start: datetime | None = datetime(2024, 12, 1),
                      end: datetime | None = datetime(2024, 12, 8), user_id: int | None = None,
                      seat_id: int | None = None, status: str | None = "completed",
                      page: Page | None = None) -> DataFrame:
    """Reservations lying wholly inside a time range, by status."""
    return listing.list_reservations(Tables(spark, root).reservations, start, end, user_id,
                                     seat_id, status, page)


LIST_VIOLATIONS_SQL = "SELECT * FROM violations WHERE user_id = 2"


def list_violations(spark: SparkSession, root: str, reservation_id: str | None = None,
                    user_id: int | None = 2, page: Page | None = None) -> DataFrame:
    """All violations recorded against one user."""
    return listing.list_violations(Tables(spark, root).violations, reservation_id, user_id, page)


PAGE_RESERVATIONS_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id ASC) AS INTEGER) AS position, *
  FROM reservations)
WHERE position BETWEEN 41 AND 60
"""


def page_reservations(spark: SparkSession, root: str, page: Page = Page(3, 20)) -> DataFrame:
    """One page of the reservation list, newest first, with positions."""
    rows = listing.list_reservations(Tables(spark, root).reservations, page=None)
    return listing.paginate(rows, listing.newest_first(), page, position="position").select(
        "position", "id", "user_id", "seat_id", "start_time", "end_time", "status",
        "checkin_time", "created_at")


RESERVATION_HISTORY_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS INTEGER)
         AS position, *
  FROM reservations WHERE user_id IN (SELECT user_id FROM booking_log))
WHERE position <= 10
"""


def reservation_history(spark: SparkSession, root: str, page: Page = Page(1, 10)) -> DataFrame:
    """First page of their own reservations for every user who sent booking requests."""
    t = Tables(spark, root)
    return listing.reservation_history(t.reservations, t.booking_log, page).select(
        "position", "id", "user_id", "seat_id", "start_time", "end_time", "status",
        "checkin_time", "created_at")


VIOLATION_HISTORY_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id) AS INTEGER)
         AS position, *
  FROM violations WHERE user_id IN (SELECT id FROM users))
WHERE position <= 5
"""


def violation_history(spark: SparkSession, root: str, page: Page = Page(1, 5)) -> DataFrame:
    """First page of their own violations for every stored user."""
    t = Tables(spark, root)
    return listing.violation_history(t.violations, t.users, page).select(
        "position", "id", "user_id", "reservation_id", "reason", "status", "created_at")


# ---------------------------------------------------------------- joins

SEATS_WITH_ROOM_SQL = """
SELECT s.id, s.room_id, s.number, s.has_socket, s.is_available,
       r.name AS room_name, r.open_time, r.close_time
FROM seats s JOIN rooms r ON s.room_id = r.id
"""


def seats_with_room(spark: SparkSession, root: str) -> DataFrame:
    """Each seat with its room's name and opening hours."""
    t = Tables(spark, root)
    return joins.seats_with_room(t.seats, t.rooms)


RESERVATIONS_WITH_ROOM_CODE_SQL = """
SELECT r.*, m.code AS room_code
FROM reservations r JOIN seats s ON r.seat_id = s.id JOIN rooms m ON s.room_id = m.id
"""


def reservations_with_room_code(spark: SparkSession, root: str) -> DataFrame:
    """Each reservation with the current check-in code of its seat's room."""
    t = Tables(spark, root)
    return joins.reservations_with_room_code(t.reservations, t.seats, t.rooms)


FREE_SEATS_FOR_WINDOW_SQL = """
SELECT id AS seat_id, room_id, number FROM seats s
WHERE is_available AND NOT EXISTS (
  SELECT 1 FROM reservations r
  WHERE r.seat_id = s.id AND r.status IN ('reserved', 'completed')
    AND r.start_time < TIMESTAMP '2024-12-10 03:00:00'
    AND r.end_time > TIMESTAMP '2024-12-10 01:00:00')
"""


def free_seats_for_window(spark: SparkSession, root: str,
                          start: datetime = datetime(2024, 12, 10, 1),
                          end: datetime = datetime(2024, 12, 10, 3)) -> DataFrame:
    """Every seat that could be booked for a given window."""
    t = Tables(spark, root)
    return joins.free_seats_for_window(t.seats, t.reservations, start, end)


OVERLAP_AUDIT_SQL = """
SELECT a.seat_id, a.id AS first_id, b.id AS second_id,
       greatest(a.start_time, b.start_time) AS overlap_start,
       least(a.end_time, b.end_time) AS overlap_end
FROM reservations a JOIN reservations b
  ON a.seat_id = b.seat_id AND a.id < b.id
 AND a.start_time < b.end_time AND a.end_time > b.start_time
WHERE a.status IN ('reserved', 'completed') AND b.status IN ('reserved', 'completed')
"""


def overlap_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stored blocking bookings that hold one seat at overlapping times."""
    return joins.overlap_audit(Tables(spark, root).reservations)


# ---------------------------------------------------------------- reports

ROOM_USAGE_SQL = """
SELECT r.id, r.name,
       CAST(coalesce(sum(CASE WHEN s.is_available THEN 1 ELSE 0 END), 0) AS BIGINT) AS available_seats,
       CAST(coalesce(sum(CASE WHEN NOT s.is_available THEN 1 ELSE 0 END), 0) AS BIGINT) AS occupied_seats,
       CAST(coalesce(sum(CASE WHEN s.has_socket THEN 1 ELSE 0 END), 0) AS BIGINT) AS socket_seats
FROM rooms r LEFT JOIN seats s ON s.room_id = r.id
GROUP BY r.id, r.name
"""


def room_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per room: available, flagged-occupied and socket-equipped seats."""
    t = Tables(spark, root)
    return reports.room_usage(t.rooms, t.seats)


_BEHAVIOR_PARTS = """
WITH r AS (SELECT user_id, count(*) AS n, sum(CASE WHEN status = 'completed' THEN 1 ELSE 0 END) AS c,
                  max(end_time) AS last_end FROM reservations GROUP BY user_id),
     v AS (SELECT user_id, count(*) AS n FROM violations GROUP BY user_id)
"""

USER_BEHAVIOR_STATS_SQL = _BEHAVIOR_PARTS + """
SELECT u.id,
       CAST(coalesce(r.c, 0) * greatest(coalesce(v.n, 0), 1) AS BIGINT) AS completed_count,
       CAST(coalesce(v.n, 0) * greatest(coalesce(r.n, 0), 1) AS BIGINT) AS violation_count,
       r.last_end AS last_reservation_time
FROM users u LEFT JOIN r ON r.user_id = u.id LEFT JOIN v ON v.user_id = u.id
"""


def user_behavior_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-user figures as the service's statistics query returns them (join fan-out kept)."""
    t = Tables(spark, root)
    return reports.user_behavior_stats(t.users, t.reservations, t.violations, fan_out=True)


USER_BEHAVIOR_TRUE_COUNTS_SQL = _BEHAVIOR_PARTS + """
SELECT u.id, CAST(coalesce(r.c, 0) AS BIGINT) AS completed_count,
       CAST(coalesce(v.n, 0) AS BIGINT) AS violation_count, r.last_end AS last_reservation_time
FROM users u LEFT JOIN r ON r.user_id = u.id LEFT JOIN v ON v.user_id = u.id
"""


def user_behavior_true_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-user completed bookings, violations and last booking end, without fan-out."""
    t = Tables(spark, root)
    return reports.user_behavior_stats(t.users, t.reservations, t.violations, fan_out=False)


COUNT_ROOMS_SQL = """
SELECT count(*) AS total, CAST(coalesce(sum(CASE WHEN is_active THEN 1 ELSE 0 END), 0) AS BIGINT) AS active,
       CAST(coalesce(sum(CASE WHEN NOT is_active THEN 1 ELSE 0 END), 0) AS BIGINT) AS inactive
FROM rooms
"""


def count_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Rooms overall, active and inactive: exactly one row."""
    return reports.count_rooms(Tables(spark, root).rooms)


CHECKIN_DELAY_STATS_SQL = """
WITH d AS (
  SELECT s.room_id, (epoch_us(r.checkin_time) - epoch_us(r.start_time)) / 60e6 AS delay
  FROM reservations r JOIN seats s ON r.seat_id = s.id
  WHERE r.status = 'completed' AND r.checkin_time >= r.start_time),
ranked AS (
  SELECT room_id, delay, row_number() OVER (PARTITION BY room_id ORDER BY delay) AS rn,
         count(*) OVER (PARTITION BY room_id) AS n FROM d)
SELECT room_id, count(*) AS checkins, avg(delay) AS mean_delay_minutes,
       max(CASE WHEN rn = CAST(ceil(n / 2.0) AS BIGINT) THEN delay END) AS median_delay_minutes,
       sum(CASE WHEN delay > 15 THEN 1 ELSE 0 END) / count(*) AS late_share
FROM ranked GROUP BY room_id
"""


def checkin_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    """How long after the start users check in, per room."""
    t = Tables(spark, root)
    return reports.checkin_delay_stats(t.reservations, t.seats)


DAILY_VIOLATION_COUNTS_SQL = """
SELECT CAST(created_at + INTERVAL 8 HOUR AS DATE) AS day,
       CASE WHEN reason = '未填写' THEN 'default' WHEN reason = '超时未签到' THEN 'no_check_in'
            ELSE 'written' END AS reason_kind,
       count(*) AS violations, count(DISTINCT user_id) AS users
FROM violations GROUP BY 1, 2
"""


def daily_violation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Violations and distinct users per local day and kind of reason."""
    return reports.daily_violation_counts(Tables(spark, root).violations)


LATEST_RESERVATION_PER_USER_SQL = """
SELECT user_id, id AS reservation_id, start_time, status FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY start_time DESC, created_at DESC, id) AS rn
  FROM reservations) WHERE rn = 1
"""


def latest_reservation_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's most recent booking with its status."""
    return reports.latest_reservation_per_user(Tables(spark, root).reservations)


IDLE_SEATS_SQL = """
SELECT s.id AS seat_id, s.room_id,
       (SELECT max(start_time) FROM reservations r
        WHERE r.seat_id = s.id AND r.status <> 'canceled'
          AND r.start_time < TIMESTAMP '2024-12-09 00:00:00') AS last_start
FROM seats s
WHERE NOT EXISTS (
  SELECT 1 FROM reservations r WHERE r.seat_id = s.id AND r.status <> 'canceled'
    AND r.start_time >= TIMESTAMP '2024-11-09 00:00:00'
    AND r.start_time < TIMESTAMP '2024-12-09 00:00:00')
"""


def idle_seats(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AT) -> DataFrame:
    """Seats nobody booked during the 30 days before the snapshot."""
    t = Tables(spark, root)
    return reports.idle_seats(t.seats, t.reservations, as_of)


USER_STUDY_SESSIONS_SQL = """
WITH c AS (SELECT * FROM reservations WHERE status = 'completed'),
o AS (
  SELECT *, max(end_time) OVER (PARTITION BY user_id ORDER BY start_time, end_time, id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM c),
g AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_time > reach + INTERVAL 15 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY user_id ORDER BY start_time, end_time, id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM o)
SELECT user_id, min(start_time) AS session_start, max(end_time) AS session_end,
       count(*) AS bookings, count(DISTINCT seat_id) AS seats
FROM g GROUP BY user_id, session
"""


def user_study_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each user's attended bookings merged into study sessions."""
    return reports.user_study_sessions(Tables(spark, root).reservations)


ROOM_DAILY_OCCUPANCY_SQL = """
WITH b AS (
  SELECT s.room_id, CAST(r.start_time + INTERVAL 8 HOUR AS DATE) AS day, count(*) AS bookings,
         sum((epoch_us(r.end_time) - epoch_us(r.start_time)) / 3600e6) AS booked_hours
  FROM reservations r JOIN seats s ON r.seat_id = s.id JOIN rooms m ON s.room_id = m.id
  WHERE r.status IN ('reserved', 'completed') GROUP BY 1, 2),
c AS (
  SELECT m.id AS room_id, count(*) * (m.close_time - m.open_time) / 3600.0 AS capacity_hours
  FROM seats s JOIN rooms m ON s.room_id = m.id GROUP BY m.id, m.open_time, m.close_time)
SELECT b.room_id, b.day, b.bookings, b.booked_hours, c.capacity_hours,
       CASE WHEN c.capacity_hours > 0 THEN b.booked_hours / c.capacity_hours END AS utilization
FROM b JOIN c ON b.room_id = c.room_id
"""


def room_daily_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Booked seat-hours against offered seat-hours per room and local day."""
    t = Tables(spark, root)
    return reports.room_daily_occupancy(t.reservations, t.seats, t.rooms)


HOURLY_ROOM_DEMAND_SQL = """
SELECT s.room_id, CAST(isodow(r.start_time + INTERVAL 8 HOUR) AS INTEGER) AS weekday,
       CAST(hour(r.start_time + INTERVAL 8 HOUR) AS INTEGER) AS hour, count(*) AS bookings
FROM reservations r JOIN seats s ON r.seat_id = s.id
WHERE r.status <> 'canceled' GROUP BY 1, 2, 3
"""


def hourly_room_demand(spark: SparkSession, root: str) -> DataFrame:
    """Booking demand per room by local weekday and hour."""
    t = Tables(spark, root)
    return reports.hourly_room_demand(t.reservations, t.seats)


NO_SHOW_RATE_BY_DEPARTMENT_SQL = """
SELECT u.department, count(*) AS decided,
       CAST(sum(CASE WHEN r.status = 'violated' THEN 1 ELSE 0 END) AS BIGINT) AS no_shows,
       sum(CASE WHEN r.status = 'violated' THEN 1 ELSE 0 END) / count(*) AS no_show_rate
FROM reservations r JOIN users u ON r.user_id = u.id
WHERE r.status IN ('completed', 'violated') GROUP BY u.department
"""


def no_show_rate_by_department(spark: SparkSession, root: str) -> DataFrame:
    """No-show rates of decided bookings per user department."""
    t = Tables(spark, root)
    return reports.no_show_rate_by_department(t.reservations, t.users)


REPEAT_OFFENDERS_SQL = """
WITH w AS (
  SELECT a.user_id, a.id, count(*) AS in_span
  FROM violations a JOIN violations b ON a.user_id = b.user_id
   AND b.created_at >= a.created_at AND b.created_at <= a.created_at + INTERVAL 30 DAY
  GROUP BY a.user_id, a.id),
m AS (SELECT user_id, max(in_span) AS max_in_30_days FROM w GROUP BY user_id)
SELECT v.user_id, m.max_in_30_days, count(*) AS total, min(v.created_at) AS first_violation,
       max(v.created_at) AS last_violation
FROM violations v JOIN m ON v.user_id = m.user_id
WHERE m.max_in_30_days >= 3
GROUP BY v.user_id, m.max_in_30_days
"""


def repeat_offenders(spark: SparkSession, root: str) -> DataFrame:
    """Users with three or more violations inside some 30-day span."""
    return reports.repeat_offenders(Tables(spark, root).violations)


TOP_SEATS_PER_ROOM_SQL = """
SELECT room_id, rank, seat_id, completed FROM (
  SELECT s.room_id, c.seat_id, c.completed,
         CAST(row_number() OVER (PARTITION BY s.room_id ORDER BY c.completed DESC, c.seat_id)
              AS INTEGER) AS rank
  FROM (SELECT seat_id, count(*) AS completed FROM reservations WHERE status = 'completed'
        GROUP BY seat_id) c JOIN seats s ON s.id = c.seat_id)
WHERE rank <= 5
"""


def top_seats_per_room(spark: SparkSession, root: str) -> DataFrame:
    """The five most used seats of each room by attended bookings."""
    t = Tables(spark, root)
    return reports.top_seats_per_room(t.reservations, t.seats)
