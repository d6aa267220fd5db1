"""Structured Streaming jobs over the booking log.

- :func:`start_ingest` decodes the log as it arrives into a typed command
  table and a quarantine table.
- :func:`start_command_counts` counts requests per hour and kind.
- :func:`start_room_bookings` counts book requests per room and hour, joining
  each request's seat to its room (a stream-static join).

All three deduplicate copies of a request within the allowed lateness,
checkpoint their progress and state, and write through idempotent per-batch
sinks, so stopping and restarting from the checkpoint neither loses nor
repeats rows. The counting jobs emit updated windows every micro-batch
(update mode) into an upsert log whose latest row per window is the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrel.sources.booking_log import decode_columns
from carrel.streaming.sources import deduplicated, wall_time, write_batch

DEFAULT_LATENESS = "7 hours"


def _start(df: DataFrame, sink, checkpoint: str, trigger: dict | None,
           output_mode: str = "append") -> StreamingQuery:
    writer = (df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def start_ingest(log_stream: DataFrame, target: str, checkpoint: str,
                 lateness: str = DEFAULT_LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Append typed commands to ``target/commands`` and malformed raw rows to ``target/quarantine``."""
    requests = deduplicated(log_stream, lateness).drop("_event")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        typed = decode_columns(batch.drop("ingested_at"))
        write_batch(typed, f"{target}/commands", batch_id)
        bad = typed.filter(F.col("verdict") == "malformed").select("seq")
        write_batch(batch.join(bad, "seq", "left_semi"), f"{target}/quarantine", batch_id)
        batch.unpersist()

    return _start(requests, sink, checkpoint, trigger)


def _upsert_sink(target: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, target, batch_id)
    return sink


def start_command_counts(log_stream: DataFrame, target: str, checkpoint: str,
                         lateness: str = DEFAULT_LATENESS,
                         trigger: dict | None = None) -> StreamingQuery:
    """Requests per hour window (UTC) and kind, as an upsert log under ``target``."""
    counts = (deduplicated(log_stream, lateness)
              .groupBy(F.window("_event", "1 hour").alias("_w"), "kind")
              .agg(F.count(F.lit(1)).alias("requests"))
              .select(wall_time(F.col("_w.start")).alias("window_start"), "kind", "requests"))
    return _start(counts, _upsert_sink(target), checkpoint, trigger, output_mode="update")


def start_room_bookings(log_stream: DataFrame, seats: DataFrame, target: str, checkpoint: str,
                        lateness: str = DEFAULT_LATENESS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Book requests per room and hour window (UTC), as an upsert log under ``target``.

    Requests whose seat is null or unknown drop out in the stream-static
    join with the seats table; validity of the booking times is not checked.
    """
    rooms_of = seats.select(F.col("id").alias("seat_id"), "room_id")
    counts = (deduplicated(log_stream, lateness)
              .filter(F.col("kind") == "book")
              .join(rooms_of, "seat_id")
              .groupBy("room_id", F.window("_event", "1 hour").alias("_w"))
              .agg(F.count(F.lit(1)).alias("book_requests"))
              .select("room_id", wall_time(F.col("_w.start")).alias("window_start"), "book_requests"))
    return _start(counts, _upsert_sink(target), checkpoint, trigger, output_mode="update")
