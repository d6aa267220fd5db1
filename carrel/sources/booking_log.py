"""Decode the raw booking log into typed booking, cancel and check-in commands.

The log holds one row per request as received. A request may be delivered
more than once; copies share ``seq`` and are collapsed to one command. Booking
times arrive as RFC 3339 text with an offset and are converted to UTC wall
time. Requests missing a field their kind needs, or with an unparsable time,
get the verdict ``malformed`` and go to quarantine with their raw row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions import rules as R
from carrel.functions.timefmt import rfc3339_to_utc

KINDS = ("book", "cancel", "check_in")

COMMAND_COLUMNS = ["seq", "ts", "kind", "user_id", "reservation_id", "seat_id",
                   "start_time", "end_time", "code", "verdict"]


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request: copies sharing ``seq`` collapse to one.

    Copies of a request are equal in every field but the arrival time, so
    which copy survives does not matter; the aggregation is partial per
    partition before the shuffle on ``seq``.
    """
    return log.drop("ingested_at").dropDuplicates(["seq"])


def decode_columns(requests: DataFrame) -> DataFrame:
    """Typed command columns and verdict for de-duplicated requests."""
    # Parsed in a step of their own: parsing costs most here, and the verdict needs the times too.
    requests = requests.withColumns({"_start": rfc3339_to_utc(F.col("start_time")), "_end": rfc3339_to_utc(F.col("end_time"))})
    start, end = F.col("_start"), F.col("_end")
    kind = F.col("kind")
    book_bad = (R.missing_id(F.col("seat_id")) | R.missing_text(F.col("start_time"))
                | R.missing_text(F.col("end_time")) | start.isNull() | end.isNull())
    malformed = (F.when(kind == "book", book_bad)
                 .when(kind == "cancel", R.missing_text(F.col("reservation_id")))
                 .when(kind == "check_in", R.missing_text(F.col("reservation_id"))
                       | R.missing_text(F.col("code")))
                 .otherwise(F.lit(True)))
    return requests.select(
        "seq", "ts", "kind", "user_id", "reservation_id", "seat_id",
        start.alias("start_time"), end.alias("end_time"), "code",
        F.when(malformed, F.lit("malformed")).otherwise(F.lit("ok")).alias("verdict"),
    )


def decode_booking_log(log: DataFrame) -> DataFrame:
    """One typed command per distinct ``seq`` with verdict ``ok`` or ``malformed``."""
    return decode_columns(distinct_requests(log))


def quarantine(log: DataFrame) -> DataFrame:
    """Raw rows (one per request) of the requests decoded as malformed."""
    raw = distinct_requests(log)
    bad = decode_columns(raw).filter(F.col("verdict") == "malformed").select("seq")
    return raw.join(bad, "seq", "left_semi")


def book_requests(commands: DataFrame) -> DataFrame:
    """Well-formed booking commands."""
    return commands.filter((F.col("kind") == "book") & (F.col("verdict") == "ok"))
