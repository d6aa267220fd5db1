"""Named streaming jobs: each runs its stream over the booking log to the end of the
available input, then returns the table the stream wrote.

The stream's checkpoint and output live in a fresh folder under the shared
checkpoint folder (``spark.checkpoint.dir``). ``*_SQL`` constants state the
final results in plain SQL for the tests' DuckDB oracle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from carrel.operators.lifecycle import as_state
from carrel.plans.booking import DECODE_BOOKING_LOG_SQL
from carrel.plans.lifecycle import REPLAY_END, REPLAY_START
from carrel.session import scratch_path
from carrel.sources.tables import Tables
from carrel.streaming import jobs
from carrel.streaming.lifecycle import LifecycleSink, start_lifecycle
from carrel.streaming.sources import BATCH_COLUMN, latest_per_key, read_batches, read_stream

STREAM_INGEST_BOOKING_LOG_SQL = DECODE_BOOKING_LOG_SQL


def stream_ingest_booking_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed commands written by the streaming decoder, one per request."""
    base = scratch_path(spark, "ingest")
    jobs.start_ingest(read_stream(spark, root, "booking_log"), f"{base}/out",
                      f"{base}/checkpoint").awaitTermination()
    return read_batches(spark, f"{base}/out/commands").drop(BATCH_COLUMN)


STREAM_COMMAND_COUNTS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, kind, count(DISTINCT seq) AS requests
FROM booking_log GROUP BY 1, 2
"""


def stream_command_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per UTC hour and kind, counted by a stream tolerating late arrivals."""
    base = scratch_path(spark, "command-counts")
    jobs.start_command_counts(read_stream(spark, root, "booking_log"), f"{base}/out",
                              f"{base}/checkpoint").awaitTermination()
    return latest_per_key(spark, f"{base}/out", ["window_start", "kind"])


STREAM_ROOM_BOOKINGS_SQL = """
SELECT s.room_id, date_trunc('hour', b.ts) AS window_start, count(DISTINCT b.seq) AS book_requests
FROM booking_log b JOIN seats s ON s.id = b.seat_id
WHERE b.kind = 'book' GROUP BY 1, 2
"""


def stream_room_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Book requests per room and UTC hour, counted by a stream joined to the seats table."""
    base = scratch_path(spark, "room-bookings")
    jobs.start_room_bookings(read_stream(spark, root, "booking_log"), Tables(spark, root).seats,
                             f"{base}/out", f"{base}/checkpoint").awaitTermination()
    return latest_per_key(spark, f"{base}/out", ["room_id", "window_start"])


def lifecycle_sink(spark: SparkSession, root: str, target: str,
                   compact_every: int = 20) -> LifecycleSink:
    """The lifecycle sink over the stored tables of ``root``, writing under ``target``."""
    t = Tables(spark, root)
    return LifecycleSink(spark, target, as_state(t.reservations), t.seats, t.rooms, t.users,
                         t.violations, REPLAY_START, REPLAY_END, lateness=timedelta(hours=7),
                         compact_every=compact_every)


def _run_lifecycle(spark: SparkSession, root: str) -> LifecycleSink:
    base = scratch_path(spark, "lifecycle")
    sink = lifecycle_sink(spark, root, f"{base}/out")
    start_lifecycle(read_stream(spark, root, "booking_log"), sink,
                    f"{base}/checkpoint").awaitTermination()
    sink.flush()
    return sink


def stream_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of every request when the lifecycle runs as a stream over the log."""
    return _run_lifecycle(spark, root).verdicts()


def stream_notifications(spark: SparkSession, root: str) -> DataFrame:
    """The reminders and no-show notices that the lifecycle stream sends, each once, as they fall due."""
    return _run_lifecycle(spark, root).notices().drop("subject", "body")
