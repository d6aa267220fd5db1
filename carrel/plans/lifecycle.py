"""Named jobs replaying the booking lifecycle over the booking log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions.ids import max_id
from carrel.operators import deadlines
from carrel.operators.lifecycle import Replay, as_state, replay
from carrel.sources.booking_log import decode_booking_log
from carrel.sources.tables import Tables, write_table

REPLAY_START = datetime(2024, 12, 9)
REPLAY_END = datetime(2024, 12, 23)


def _replay(spark: SparkSession, root: str) -> tuple[Tables, Replay]:
    t = Tables(spark, root)
    return t, replay(decode_booking_log(t.booking_log), as_state(t.reservations), t.seats, t.rooms,
                     t.users, REPLAY_START, REPLAY_END)


def booking_outcomes(state: DataFrame) -> DataFrame:
    """``(reservation_id, book_seq, status, checkin_time)`` of every booking in a replay state.

    Stored bookings keep their id; accepted ones show the id their request
    gave (lower-cased), or null when it gave none.
    """
    return state.select(
        F.when(F.col("book_seq").isNull(), F.col("id")).otherwise(F.col("match_id"))
        .alias("reservation_id"), "book_seq", "status", "checkin_time")


def replay_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Final status and check-in time of every stored or accepted booking after the replay."""
    return booking_outcomes(_replay(spark, root)[1].bookings)


def replay_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict each request of the booking log gets in the replay: ``(seq, kind, verdict)``."""
    return _replay(spark, root)[1].verdicts


def run_replay_lifecycle(spark: SparkSession, root: str, target: str) -> None:
    """Write request verdicts, next reservations and violations snapshots, and all notices.

    No-shows found by the replay get one violation each (default reason,
    created at the deadline, new ids above the stored ones).
    """
    t, result = _replay(spark, root)
    write_table(result.verdicts, f"{target}/verdicts")
    write_table(result.bookings.select(*S.RESERVATIONS.fieldNames()), f"{target}/reservations")
    new_violations = deadlines.lifecycle_violations(result.outcomes, max_id(t.violations))
    write_table(t.violations.unionByName(new_violations), f"{target}/violations")
    write_table(deadlines.lifecycle_notices(result.outcomes, t.users, REPLAY_START, REPLAY_END),
                f"{target}/notices")
