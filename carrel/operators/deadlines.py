"""Timed deadlines of bookings and the notifications and changes they cause.

Every booking has three deadlines relative to its start: a reminder before
it, a late reminder after it, and the no-show deadline. A run covers the
window ``since < due_at <= as_of``, so consecutive runs neither miss nor
repeat a deadline. Notification texts are arguments with English defaults;
start times are shown in campus local time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions.ids import number_rows, with_new_ids
from carrel.functions.timefmt import interval, local_clock, ntz
from carrel.operators.change import Change
from carrel.policy import DEFAULT_POLICY, Policy

KINDS = ("start_reminder", "late_reminder", "no_show")

START_SUBJECT = "Your study seat booking starts soon"
START_BODY = "Your seat booking starts at %s (campus time). Please check in on time."
LATE_SUBJECT = "You have not checked in yet"
LATE_BODY = ("Your seat booking started at %s (campus time) and you have not checked in. "
             "It has been %d minutes since the start.")
NO_SHOW_SUBJECT = "Booking marked as a no-show"
NO_SHOW_BODY = ("You did not check in for your seat booking starting at %s (campus time). "
                "It has been recorded as a violation.")


def _ts(value: datetime):
    return ntz(value)


def booking_deadlines(reservations: DataFrame, users: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Three rows per booking whose user exists: ``(reservation_id, kind, user_id, email, due_at)``.

    The three deadlines are generated in one projection (``inline`` of an
    array of structs), so the bookings are scanned and joined once.
    """
    start = F.col("start_time")
    deadlines = F.array(
        F.struct(F.lit("start_reminder").alias("kind"),
                 (start - interval(policy.remind_before)).alias("due_at")),
        F.struct(F.lit("late_reminder").alias("kind"),
                 (start + interval(policy.remind_after)).alias("due_at")),
        F.struct(F.lit("no_show").alias("kind"),
                 (start + interval(policy.violation_after)).alias("due_at")))
    return (reservations.join(users.select(F.col("id").alias("user_id"), "email"), "user_id")
            .select(F.col("id").alias("reservation_id"), "user_id", "email", "status",
                    "start_time", "checkin_time", F.inline(deadlines))
            .select("reservation_id", "kind", "user_id", "email", "due_at", "status",
                    "start_time", "checkin_time"))


def _due_in_window(reservations: DataFrame, users: DataFrame, offset, since: datetime,
                   as_of: datetime) -> DataFrame:
    due = F.col("start_time") + offset
    # The window on due_at is a window on start_time, which reaches the scan as a range filter.
    lo, hi = _ts(since) - offset, _ts(as_of) - offset
    return (reservations.filter((F.col("start_time") > lo) & (F.col("start_time") <= hi))
            .join(users.select(F.col("id").alias("user_id"), "email"), "user_id")
            .withColumn("due_at", due))


def start_reminders(reservations: DataFrame, users: DataFrame, since: datetime, as_of: datetime,
                    policy: Policy = DEFAULT_POLICY, subject: str = START_SUBJECT,
                    body: str = START_BODY) -> DataFrame:
    """Reminders before the start, whatever the booking's status."""
    due = _due_in_window(reservations, users, -interval(policy.remind_before), since, as_of)
    start_local = local_clock(F.col("start_time"))
    return due.select(F.col("id").alias("reservation_id"), "user_id", "email", "due_at",
                      start_local.alias("start_local"), F.lit(subject).alias("subject"),
                      F.format_string(body, start_local).alias("body"))


def late_reminders(reservations: DataFrame, users: DataFrame, since: datetime, as_of: datetime,
                   policy: Policy = DEFAULT_POLICY, subject: str = LATE_SUBJECT,
                   body: str = LATE_BODY) -> DataFrame:
    """Reminders after the start for bookings not checked in by the deadline.

    A booking was still not checked in at ``due_at`` if it is reserved, was
    later marked a no-show, or was checked in after ``due_at``. Run before
    the no-show sweep, which leaves no record of when a status changed.
    """
    due = _due_in_window(reservations, users, interval(policy.remind_after), since, as_of)
    waiting = ((F.col("status") == "reserved") | (F.col("status") == "violated")
               | ((F.col("status") == "completed") & (F.col("checkin_time") > F.col("due_at"))))
    grace = int(round(policy.remind_after.total_seconds() / 60))
    return due.filter(waiting).select(
        F.col("id").alias("reservation_id"), "user_id", "email", "due_at",
        F.lit(grace).cast("int").alias("grace_minutes"), F.lit(subject).alias("subject"),
        F.format_string(body, local_clock(F.col("start_time")), F.lit(grace)).alias("body"))


def no_show_notices(no_shows: DataFrame, subject: str = NO_SHOW_SUBJECT, body: str = NO_SHOW_BODY) -> DataFrame:
    """Notices for ``no_shows (reservation_id, user_id, email, due_at, violation_id, start_time)``."""
    return no_shows.select("reservation_id", "user_id", "email", "due_at", "violation_id",
                           F.lit(subject).alias("subject"),
                           F.format_string(body, local_clock(F.col("start_time"))).alias("body"))


def lifecycle_notices(outcomes: DataFrame, users: DataFrame, since: datetime, as_of: datetime,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """All notices falling due while a replay ran from ``since`` to ``as_of``.

    ``outcomes`` (see :class:`carrel.operators.lifecycle.Replay`) tells each
    booking's status before and after. The start reminder goes out whatever
    the status; the others only to bookings still reserved when due. Returns
    ``(reservation_id, book_seq, kind, user_id, email, due_at, subject, body)``;
    the id is null for an accepted request that gave none.
    """
    start, status = F.col("start_time"), F.col("status")
    open_before = F.col("was").isNull() | (F.col("was") == "reserved")
    late_at = start + interval(policy.remind_after)
    waited = open_before & (status.isin("reserved", "violated")
                            | ((status == "completed") & (F.col("checkin_time") > late_at)))
    clock, grace = local_clock(start), int(round(policy.remind_after.total_seconds() / 60))

    def notice(kind, due_at, sent, subject, body):
        return F.struct(F.lit(kind).alias("kind"), due_at.alias("due_at"), sent.alias("sent"),
                        F.lit(subject).alias("subject"), body.alias("body"))

    notices = F.array(
        notice("start_reminder", start - interval(policy.remind_before), F.lit(True), START_SUBJECT,
               F.format_string(START_BODY, clock)),
        notice("late_reminder", late_at, waited, LATE_SUBJECT, F.format_string(LATE_BODY, clock, F.lit(grace))),
        notice("no_show", start + interval(policy.violation_after), open_before & (status == "violated"),
               NO_SHOW_SUBJECT, F.format_string(NO_SHOW_BODY, clock)))
    named = F.when(F.col("book_seq").isNull(), F.col("id")).otherwise(F.col("match_id"))
    return (outcomes.join(users.select(F.col("id").alias("user_id"), "email"), "user_id")
            .select(named.alias("reservation_id"), "book_seq", "user_id", "email", F.inline(notices))
            .filter(F.col("sent") & (F.col("due_at") > ntz(since)) & (F.col("due_at") <= ntz(as_of)))
            .select("reservation_id", "book_seq", "kind", "user_id", "email", "due_at", "subject", "body"))


def lifecycle_violations(outcomes: DataFrame, last_id: Column) -> DataFrame:
    """One violation per no-show that a replay found, with ids that follow ``last_id``."""
    no_shows = outcomes.filter((F.col("status") == "violated") & ~F.col("was").eqNullSafe("violated"))
    return number_rows(no_shows, ["checkin_time", "id"], "_n").select(
        (last_id + F.col("_n")).cast("bigint").alias("id"), "user_id", F.col("id").alias("reservation_id"),
        F.lit(S.REASON_DEFAULT).alias("reason"), F.lit("unresolved").alias("status"),
        F.col("checkin_time").alias("created_at"))


def mark_no_shows(reservations: DataFrame, users: DataFrame, violations: DataFrame,
                  since: datetime, as_of: datetime, policy: Policy = DEFAULT_POLICY,
                  subject: str = NO_SHOW_SUBJECT,
                  body: str = NO_SHOW_BODY) -> tuple[DataFrame, Change, Change]:
    """At each no-show deadline in the window, mark still-reserved bookings violated.

    Returns notices ``(reservation_id, user_id, email, due_at, violation_id,
    subject, body)``, the reservations change (violated, ``checkin_time =
    due_at``) and the violations change (default reason, ``created_at =
    due_at``, new ids above every stored id). Both changes derive from one
    deterministic set of rows.
    """
    due = (_due_in_window(reservations, users, interval(policy.violation_after), since, as_of)
           .filter(F.col("status") == "reserved"))
    numbered = with_new_ids(due.select(F.col("id").alias("reservation_id"), "user_id", "email",
                                       "due_at", "start_time"),
                            violations, ["due_at", "reservation_id"], "violation_id")
    notices = no_show_notices(numbered, subject, body)
    hit = numbered.select(F.col("reservation_id").alias("id"), F.col("due_at").alias("_due"))
    table = (reservations.join(hit, "id", "left")
             .withColumn("status", F.when(F.col("_due").isNotNull(), F.lit("violated"))
                         .otherwise(F.col("status")))
             .withColumn("checkin_time", F.coalesce(F.col("_due"), F.col("checkin_time")))
             .select(*S.RESERVATIONS.fieldNames()))
    new = numbered.select(F.col("violation_id").alias("id"), "user_id", "reservation_id",
                          F.lit(S.REASON_DEFAULT).alias("reason"),
                          F.lit("unresolved").alias("status"), F.col("due_at").alias("created_at"))
    return (notices,
            Change(table, hit.select("id"), hit.select("id").limit(0)),
            Change(violations.unionByName(new), new, new.limit(0)))
