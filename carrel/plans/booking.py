"""Named jobs over the booking log: decoding, screening, admission, cancellations,
check-ins, deadlines, notifications, room codes and export.

Each job takes ``(spark, root)`` and returns a DataFrame; the ``run_*``
functions also write their snapshots and reports under a target folder.
``*_SQL`` constants state results in plain SQL for the tests' DuckDB oracle.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.functions import timefmt as tf
from carrel.functions.ids import six_digit_code
from carrel.operators import booking, deadlines, next_free
from carrel.operators.joins import conflict_chains as chains_of
from carrel.operators.joins import on_available_seats as on_open_seats
from carrel.operators.joins import without_conflicts as free_of_stored
from carrel.session import cut_lineage, scratch_path, secret
from carrel.sources import clustered
from carrel.sources.booking_log import book_requests, decode_booking_log as decode, quarantine
from carrel.sources.by_date import reservation_days, write_by_date
from carrel.sources.tables import Tables, write_json_lines, write_table

SNAPSHOT_AT = datetime(2024, 12, 9)
WINDOW_SINCE = datetime(2024, 12, 8)

_RFC3339 = tf.RFC3339_PATTERN
_UUID = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def utc_sql(c: str) -> str:
    """SQL for the UTC wall time of an RFC 3339 text column (null when invalid)."""
    def g(i):
        return f"regexp_extract({c}, '{_RFC3339}', {i})"
    offset = (f"(CASE WHEN {g(4)} = 'Z' THEN 0 WHEN TRY_CAST({g(6)} AS INTEGER) <= 23 "
              f"AND TRY_CAST({g(7)} AS INTEGER) <= 59 THEN (CASE WHEN {g(5)} = '-' THEN -1 ELSE 1 END) "
              f"* (TRY_CAST({g(6)} AS INTEGER) * 60 + TRY_CAST({g(7)} AS INTEGER)) END)")
    return (f"(CASE WHEN regexp_matches({c}, '{_RFC3339}') THEN "
            f"TRY_CAST({g(1)} || ' ' || {g(2)} AS TIMESTAMP) - {offset} * INTERVAL 1 MINUTE END)")


_DECODED_CTE = f"""
dedup AS (SELECT DISTINCT ON (seq) seq, ts, kind, user_id, reservation_id, seat_id,
                 start_time AS s_txt, end_time AS e_txt, code FROM booking_log),
parsed AS (SELECT *, {utc_sql('s_txt')} AS start_time, {utc_sql('e_txt')} AS end_time FROM dedup),
decoded AS (
  SELECT seq, ts, kind, user_id, reservation_id, seat_id, start_time, end_time, code,
    CASE WHEN kind = 'book' AND (seat_id IS NULL OR seat_id = 0 OR s_txt IS NULL OR s_txt = ''
                                 OR e_txt IS NULL OR e_txt = '' OR start_time IS NULL
                                 OR end_time IS NULL) THEN 'malformed'
         WHEN kind = 'cancel' AND (reservation_id IS NULL OR reservation_id = '') THEN 'malformed'
         WHEN kind = 'check_in' AND (reservation_id IS NULL OR reservation_id = ''
                                     OR code IS NULL OR code = '') THEN 'malformed'
         WHEN kind NOT IN ('book', 'cancel', 'check_in') THEN 'malformed'
         ELSE 'ok' END AS verdict
  FROM parsed)
"""

DECODE_BOOKING_LOG_SQL = f"WITH {_DECODED_CTE} SELECT * FROM decoded"


def decode_booking_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed booking, cancel and check-in commands, one per request."""
    return decode(Tables(spark, root).booking_log)


def run_decode_booking_log(spark: SparkSession, root: str, target: str) -> None:
    """Write typed commands to ``target/commands`` and raw malformed rows to ``target/quarantine``."""
    log = Tables(spark, root).booking_log
    write_table(decode(log), f"{target}/commands", sort_within=["kind", "seq"])
    write_table(quarantine(log), f"{target}/quarantine")


SCREEN_BOOKING_REQUESTS_SQL = f"""
WITH {_DECODED_CTE}
SELECT seq, CASE WHEN verdict = 'malformed' THEN 'malformed'
  WHEN NOT (start_time >= ts + INTERVAL 30 MINUTE AND start_time <= ts + INTERVAL 7 DAY) THEN 'bad_lead_time'
  WHEN NOT (end_time - start_time >= INTERVAL 30 MINUTE AND end_time - start_time <= INTERVAL 4 HOUR)
    THEN 'bad_duration'
  ELSE 'ok' END AS verdict
FROM decoded WHERE kind = 'book'
"""


def screen_booking_requests(spark: SparkSession, root: str) -> DataFrame:
    """Lead-time and duration checks of each booking request, before any table lookup."""
    return booking.screen_requests(decode(Tables(spark, root).booking_log)).select("seq", "verdict")


ON_AVAILABLE_SEATS_SQL = f"""
WITH {_DECODED_CTE}
SELECT seq, seat_id FROM decoded
WHERE kind = 'book' AND verdict = 'ok' AND seat_id IN (SELECT id FROM seats WHERE is_available)
"""


def on_available_seats(spark: SparkSession, root: str) -> DataFrame:
    """Booking requests whose seat exists and is open for booking."""
    t = Tables(spark, root)
    return on_open_seats(book_requests(decode(t.booking_log)), t.seats).select("seq", "seat_id")


WITHOUT_CONFLICTS_SQL = f"""
WITH {_DECODED_CTE}
SELECT seq, seat_id, start_time, end_time FROM decoded d
WHERE kind = 'book' AND verdict = 'ok' AND NOT EXISTS (
  SELECT 1 FROM reservations r WHERE r.seat_id = d.seat_id AND r.status IN ('reserved', 'completed')
    AND r.start_time < d.end_time AND r.end_time > d.start_time)
"""


def without_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Booking requests that clash with no stored active booking on their seat."""
    t = Tables(spark, root)
    # The interval anti-join reads the requests in several branches: parse the log once.
    requests = cut_lineage(book_requests(decode(t.booking_log)).select(
        "seq", "seat_id", "start_time", "end_time"))
    return free_of_stored(requests, t.reservations)


CONFLICT_CHAINS_SQL = f"""
WITH {_DECODED_CTE},
b AS (SELECT seq, seat_id, start_time, end_time FROM decoded
      WHERE kind = 'book' AND verdict = 'ok' AND end_time > start_time),
o AS (SELECT *, max(end_time) OVER (PARTITION BY seat_id ORDER BY start_time, end_time, seq
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM b),
c AS (SELECT *, sum(CASE WHEN reach IS NULL OR start_time >= reach THEN 1 ELSE 0 END)
                 OVER (PARTITION BY seat_id ORDER BY start_time, end_time, seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain FROM o)
SELECT seq, seat_id, min(start_time) OVER w AS chain_start, max(end_time) OVER w AS chain_end,
       count(*) OVER w AS chain_size
FROM c WINDOW w AS (PARTITION BY seat_id, chain)
"""


def conflict_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each seat's booking requests grouped into chains of overlapping intervals."""
    return chains_of(book_requests(decode(Tables(spark, root).booking_log)))


def _admission(spark: SparkSession, root: str) -> booking.Decision:
    t = Tables(spark, root)
    return booking.admit_bookings(decode(t.booking_log), t.reservations, t.seats, t.users)


def admit_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and reservation id of every booking request, decided in arrival order."""
    return _admission(spark, root).verdicts.select("seq", "verdict", "reservation_id")


def alternative_seats(spark: SparkSession, root: str) -> DataFrame:
    """For each request refused because its seat was taken or closed, what was free in the room."""
    t = Tables(spark, root)
    return booking.alternative_seats(_admission(spark, root).verdicts, t.reservations, t.seats)


def next_free_starts(spark: SparkSession, root: str) -> DataFrame:
    """For each request refused because of a conflict, when its seat is next free for as long."""
    return next_free.next_free_starts(_admission(spark, root).verdicts, Tables(spark, root).reservations)


def run_admit_bookings(spark: SparkSession, root: str, target: str) -> None:
    """Write ``target/reservations`` (next snapshot) and ``target/refused``.

    Both outputs go to new paths and the verdicts are deterministic, so a
    failed run can be repeated into a fresh target.
    """
    decision = _admission(spark, root)
    write_table(decision.change.table, f"{target}/reservations", sort_within=["seat_id", "start_time"])
    write_table(decision.change.rejected, f"{target}/refused")


def rejection_summary_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Booking admission outcomes per local day of the request and verdict."""
    verdicts = _admission(spark, root).verdicts
    return (verdicts.groupBy(tf.local_date(F.col("ts")).alias("day"), "verdict")
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("user_id").alias("users")))


_STORED_MATCH = """
m AS (SELECT c.*, r.id AS sid, r.user_id AS owner, r.seat_id AS rseat, r.start_time AS rstart,
             r.status AS rstatus
      FROM c LEFT JOIN reservations r ON lower(c.reservation_id) = lower(r.id))
"""

CANCEL_BOOKINGS_SQL = f"""
WITH {_DECODED_CTE},
c AS (SELECT * FROM decoded WHERE kind = 'cancel'),
{_STORED_MATCH},
v AS (SELECT *, CASE WHEN verdict = 'malformed' THEN 'malformed'
    WHEN NOT regexp_matches(reservation_id, '{_UUID}') THEN 'invalid_id'
    WHEN sid IS NULL THEN 'not_found'
    WHEN ts + INTERVAL 30 MINUTE > rstart THEN 'too_late'
    WHEN NOT (rstart > ts AND rstatus = 'reserved') THEN 'not_cancellable'
    ELSE 'canceled' END AS v FROM m),
w AS (SELECT *, row_number() OVER (PARTITION BY lower(sid), v ORDER BY ts, seq) AS rn FROM v)
SELECT seq, CASE WHEN sid IS NOT NULL THEN lower(sid) END AS reservation_id,
       CASE WHEN v = 'canceled' AND rn > 1 THEN 'not_cancellable' ELSE v END AS verdict
FROM w
"""


def cancel_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of cancel requests under the notice rule."""
    t = Tables(spark, root)
    return booking.cancel_bookings(decode(t.booking_log), t.reservations).verdicts.select(
        "seq", "reservation_id", "verdict")


def run_cancel_bookings(spark: SparkSession, root: str, target: str) -> None:
    """Write ``target/reservations`` with accepted cancels applied, and ``target/refused``."""
    t = Tables(spark, root)
    decision = booking.cancel_bookings(decode(t.booking_log), t.reservations)
    write_table(decision.change.table, f"{target}/reservations")
    write_table(decision.change.rejected, f"{target}/refused")


_CHECK_IN_VERDICTS = f"""
WITH {_DECODED_CTE},
c AS (SELECT * FROM decoded WHERE kind = 'check_in'),
{_STORED_MATCH},
k AS (SELECT m.*, s.room_id, rm.code AS room_code FROM m
      LEFT JOIN seats s ON s.id = m.rseat LEFT JOIN rooms rm ON rm.id = s.room_id),
v AS (SELECT *, CASE WHEN verdict = 'malformed' THEN 'malformed'
    WHEN NOT regexp_matches(reservation_id, '{_UUID}') THEN 'invalid_id'
    WHEN sid IS NULL OR room_code IS NULL THEN 'not_found'
    WHEN code <> room_code THEN 'wrong_code'
    WHEN user_id <> owner THEN 'not_owner'
    WHEN rstart > ts THEN 'not_started'
    WHEN rstatus <> 'reserved' THEN 'not_reserved'
    ELSE 'checked_in' END AS v FROM k),
w AS (SELECT *, row_number() OVER (PARTITION BY lower(sid), v ORDER BY ts, seq) AS rn FROM v),
verdicts AS (
  SELECT seq, ts, user_id, owner, room_id, CASE WHEN sid IS NOT NULL THEN lower(sid) END AS reservation_id,
         CASE WHEN v = 'checked_in' AND rn > 1 THEN 'not_reserved' ELSE v END AS verdict
  FROM w)
"""

CHECK_IN_BOOKINGS_SQL = _CHECK_IN_VERDICTS + "SELECT seq, reservation_id, verdict FROM verdicts"


def _check_in(spark: SparkSession, root: str) -> booking.Decision:
    t = Tables(spark, root)
    return booking.check_in(decode(t.booking_log), t.reservations, t.seats, t.rooms)


def check_in_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts of check-in requests with room codes."""
    return _check_in(spark, root).verdicts.select("seq", "reservation_id", "verdict")


def run_check_in_bookings(spark: SparkSession, root: str, target: str) -> None:
    """Write ``target/reservations`` with accepted check-ins applied, and ``target/refused``."""
    decision = _check_in(spark, root)
    write_table(decision.change.table, f"{target}/reservations")
    write_table(decision.change.rejected, f"{target}/refused")


WRONG_CODE_ATTEMPTS_SQL = _CHECK_IN_VERDICTS + """
SELECT room_id, CAST(ts + INTERVAL 8 HOUR AS DATE) AS day, count(DISTINCT seq) AS attempts,
       count(DISTINCT user_id) AS users,
       sum(CASE WHEN user_id = owner THEN 1 ELSE 0 END) / count(*) AS owners_share
FROM verdicts WHERE verdict = 'wrong_code' GROUP BY 1, 2
"""


def wrong_code_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Check-ins refused for a wrong room code, per room and local day."""
    t = Tables(spark, root)
    checkins = decode(t.booking_log).filter(F.col("kind") == "check_in")
    decided = booking.check_in(checkins, t.reservations, t.seats, t.rooms).verdicts
    owners = t.reservations.select(F.lower(F.col("id")).alias("reservation_id"),
                                   F.col("user_id").alias("_owner"))
    wrong = decided.filter(F.col("verdict") == "wrong_code").join(owners, "reservation_id")
    return (wrong.groupBy("room_id", tf.local_date(F.col("ts")).alias("day"))
            .agg(F.countDistinct("seq").alias("attempts"), F.countDistinct("user_id").alias("users"),
                 (F.count_if(F.col("user_id") == F.col("_owner")) / F.count(F.lit(1)))
                 .alias("owners_share")))


EXPIRE_NO_SHOWS_SQL = """
SELECT r.id AS reservation_id, r.user_id, u.email FROM reservations r JOIN users u ON u.id = r.user_id
WHERE r.status = 'reserved' AND r.start_time < TIMESTAMP '2024-12-09 00:00:00' - INTERVAL 15 MINUTE
"""


def expire_no_shows(spark: SparkSession, root: str, as_of: datetime = SNAPSHOT_AT,
                    minutes: int = 15) -> DataFrame:
    """Bookings still reserved well past their start, with whom to notify."""
    t = Tables(spark, root)
    notices, _, _ = booking.expire_no_shows(t.reservations, t.users, t.violations, as_of, minutes)
    return notices


def run_expire_no_shows(spark: SparkSession, root: str, target: str,
                        as_of: datetime = SNAPSHOT_AT, minutes: int = 15) -> None:
    """Write next ``reservations`` and ``violations`` snapshots and the ``notices``."""
    t = Tables(spark, root)
    notices, res, vio = booking.expire_no_shows(t.reservations, t.users, t.violations, as_of,
                                                minutes)
    write_table(res.table, f"{target}/reservations")
    write_table(vio.table, f"{target}/violations")
    write_table(notices, f"{target}/notices")


BOOKING_DEADLINES_SQL = """
SELECT r.id AS reservation_id, k.kind, r.user_id, u.email,
       r.start_time + k.minutes * INTERVAL 1 MINUTE AS due_at
FROM reservations r JOIN users u ON u.id = r.user_id
CROSS JOIN (VALUES ('start_reminder', -15), ('late_reminder', 10), ('no_show', 15)) k(kind, minutes)
"""


def booking_deadlines(spark: SparkSession, root: str) -> DataFrame:
    """The three timed deadlines of every stored booking, with the email to notify."""
    t = Tables(spark, root)
    return deadlines.booking_deadlines(t.reservations, t.users).select(
        "reservation_id", "kind", "user_id", "email", "due_at")


def start_reminders(spark: SparkSession, root: str, since: datetime = WINDOW_SINCE,
                    as_of: datetime = SNAPSHOT_AT) -> DataFrame:
    """Reminders due shortly before each booking starts, in a run window."""
    t = Tables(spark, root)
    return deadlines.start_reminders(t.reservations, t.users, since, as_of)


def late_reminders(spark: SparkSession, root: str, since: datetime = WINDOW_SINCE,
                   as_of: datetime = SNAPSHOT_AT) -> DataFrame:
    """Reminders shortly after start to bookings not yet checked in."""
    t = Tables(spark, root)
    return deadlines.late_reminders(t.reservations, t.users, since, as_of)


MARK_NO_SHOWS_SQL = """
SELECT r.id AS reservation_id, r.user_id, u.email, r.start_time + INTERVAL 15 MINUTE AS due_at,
       (SELECT coalesce(max(id), 0) FROM violations)
         + row_number() OVER (ORDER BY r.start_time + INTERVAL 15 MINUTE, r.id) AS violation_id
FROM reservations r JOIN users u ON u.id = r.user_id
WHERE r.status = 'reserved'
  AND r.start_time + INTERVAL 15 MINUTE > TIMESTAMP '2024-12-08 00:00:00'
  AND r.start_time + INTERVAL 15 MINUTE <= TIMESTAMP '2024-12-09 00:00:00'
"""


def mark_no_shows(spark: SparkSession, root: str, since: datetime = WINDOW_SINCE,
                  as_of: datetime = SNAPSHOT_AT) -> DataFrame:
    """No-show notices for still-reserved bookings whose deadline falls in the window."""
    t = Tables(spark, root)
    notices, _, _ = deadlines.mark_no_shows(t.reservations, t.users, t.violations, since, as_of)
    return notices.select("reservation_id", "user_id", "email", "due_at", "violation_id")


def run_notifications(spark: SparkSession, root: str, target: str,
                      since: datetime = WINDOW_SINCE, as_of: datetime = SNAPSHOT_AT) -> None:
    """One run window of the deadline jobs, in the order the service needs.

    Late reminders are derived before no-shows are marked. Writes the three
    notification sets and the next reservations and violations snapshots.
    """
    t = Tables(spark, root)
    write_table(deadlines.start_reminders(t.reservations, t.users, since, as_of),
                f"{target}/start_reminders")
    write_table(deadlines.late_reminders(t.reservations, t.users, since, as_of),
                f"{target}/late_reminders")
    notices, res, vio = deadlines.mark_no_shows(t.reservations, t.users, t.violations, since, as_of)
    write_table(notices, f"{target}/no_show_notices")
    write_table(res.table, f"{target}/reservations")
    write_table(vio.table, f"{target}/violations")


def _code_secret(spark: SparkSession) -> str:
    return secret(spark, "spark.carrel.codeSecret")


# Holds where spark.carrel.codeSecret is "trial-runs-only".
ROTATE_ROOM_CODES_SQL = """
SELECT id, is_active AS changed,
  CASE WHEN is_active THEN lpad(CAST(CAST(('0x' || substr(sha256('trial-runs-only:' || CAST(id AS VARCHAR)
       || ':2024-12-09'), 1, 12)) AS BIGINT) % 1000000 AS VARCHAR), 6, '0') ELSE code END AS code
FROM rooms
"""


def rotate_room_codes(spark: SparkSession, root: str, day: date = date(2024, 12, 9)) -> DataFrame:
    """A fresh six-digit check-in code for every active room for ``day``.

    The code is a keyed hash of the room and the day: the same on every run,
    and not derivable from the room id without the key, which is read from
    the session setting ``spark.carrel.codeSecret``.
    """
    rooms = Tables(spark, root).rooms
    fresh = six_digit_code(_code_secret(spark), F.col("id"), F.lit(day.isoformat()))
    return rooms.select("id", F.col("is_active").alias("changed"),
                        F.when(F.col("is_active"), fresh).otherwise(F.col("code")).alias("code"))


def run_rotate_room_codes(spark: SparkSession, root: str, target: str,
                          day: date = date(2024, 12, 9)) -> None:
    """Write the next rooms snapshot with today's codes, other columns unchanged."""
    rooms = Tables(spark, root).rooms
    codes = rotate_room_codes(spark, root, day).select("id", F.col("code").alias("_new"))
    table = rooms.join(codes, "id").withColumn("code", F.col("_new")).drop("_new")
    write_table(table.select(*rooms.columns), f"{target}/rooms")


def _json_time_sql(c: str) -> str:
    return (f"strftime({c}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN microsecond({c}) % 1000000 = 0 THEN '' "
            f"ELSE '.' || rtrim(lpad(CAST(microsecond({c}) % 1000000 AS VARCHAR), 6, '0'), '0') END || 'Z'")


EXPORT_RESERVATIONS_JSON_SQL = f"""
SELECT id, '{{"id":' || to_json(id) || ',"user_id":' || CAST(user_id AS VARCHAR)
  || ',"seat_id":' || CAST(seat_id AS VARCHAR)
  || ',"start_time":"' || {_json_time_sql('start_time')} || '","end_time":"' || {_json_time_sql('end_time')}
  || '","status":' || to_json(status)
  || ',"checkin_time":"' || {_json_time_sql('checkin_time')} || '","created_at":"'
  || {_json_time_sql('created_at')} || '"}}' AS line
FROM reservations
"""


def export_reservations_json(spark: SparkSession, root: str) -> DataFrame:
    """Each reservation as one JSON line in the service's response format."""
    r = Tables(spark, root).reservations
    line = F.to_json(F.struct(
        "id", "user_id", "seat_id", tf.json_time(F.col("start_time")).alias("start_time"),
        tf.json_time(F.col("end_time")).alias("end_time"), "status",
        tf.json_time(F.col("checkin_time")).alias("checkin_time"),
        tf.json_time(F.col("created_at")).alias("created_at")))
    return r.select("id", line.alias("line"))


def run_export_reservations_json(spark: SparkSession, root: str, target: str) -> None:
    """Write the reservations as a folder of JSON-lines files."""
    write_json_lines(export_reservations_json(spark, root), "line", target)


PARTITION_RESERVATIONS_SQL = """
SELECT CAST(start_time AS DATE) AS start_date, count(*) AS reservations,
       min(start_time) AS first_start, max(end_time) AS last_end
FROM reservations GROUP BY 1
"""


def partition_reservations(spark: SparkSession, root: str) -> DataFrame:
    """What each start date's partition of the reservations holds."""
    return reservation_days(Tables(spark, root).reservations)


def run_partition_reservations(spark: SparkSession, root: str, target: str) -> None:
    """Write the reservations partitioned by start date; a repeated run replaces the earlier one."""
    write_by_date(Tables(spark, root).reservations, target)


# ------------------------------------------------------------------ stored for lookups

RESERVATION_PAGE_INDEX_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY created_at DESC, id) AS position FROM reservations),
q AS (SELECT *, (position - 1) // 20 + 1 AS page FROM p)
SELECT page, count(*) AS reservations, arg_min(created_at, position) AS first_created_at, arg_min(id, position) AS first_id,
       arg_max(created_at, position) AS last_created_at, arg_max(id, position) AS last_id
FROM q GROUP BY page
"""


def reservation_page_index(spark: SparkSession, root: str) -> DataFrame:
    """Where each page of the reservation list, newest first, begins and ends."""
    return clustered.page_index(clustered.with_pages(Tables(spark, root).reservations))


def run_reservation_page_index(spark: SparkSession, root: str, target: str) -> None:
    """Write the reservations so that any page can be read alone, and the index of pages."""
    paged = clustered.with_pages(Tables(spark, root).reservations)
    clustered.write_pages(paged, f"{target}/pages")
    write_table(clustered.page_index(paged), f"{target}/index")


def cluster_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Store the reservations by user, seat and time at once, and list what each file can hold."""
    path = scratch_path(spark, "clustered")
    run_cluster_reservations(spark, root, path)
    return clustered.zones(spark, path)


def run_cluster_reservations(spark: SparkSession, root: str, target: str, rows_per_part: int = 100_000) -> None:
    """Write the reservations so that lookups by user, seat, time or several of them skip most files."""
    clustered.write_clustered(Tables(spark, root).reservations, target, rows_per_part)
