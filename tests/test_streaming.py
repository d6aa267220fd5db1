"""Streaming jobs over a log split into arrival-ordered files, with a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from carrel import schema as S
from carrel.operators.lifecycle import as_state
from carrel.plans import lifecycle, streams
from carrel.sources.booking_log import decode_booking_log
from carrel.sources.tables import Tables
from carrel.streaming import jobs
from carrel.streaming.lifecycle import LifecycleSink, start_lifecycle
from carrel.streaming.sources import BATCH_COLUMN, latest_per_key, read_batches
from helpers import counted_bookings, data_dir, normalise, small_library

PARTS = 4


def _split_log(root: str, into: str, parts: int = PARTS) -> list[str]:
    """Write the booking log as ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(os.path.join(root, "booking_log.parquet"))
    table = table.take(pc.sort_indices(table, [("ingested_at", "ascending")]))
    os.makedirs(into, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        # Hidden until released: the file source skips names starting with a dot.
        name = f"part-{i:03d}.parquet"
        paths.append((os.path.join(into, "." + name), os.path.join(into, name)))
        pq.write_table(table.slice(i * step, step), paths[-1][0])
    return paths


def _release(paths) -> None:
    for hidden, visible in paths:
        os.rename(hidden, visible)


def _staged(tmp: str, root: str):
    """A table folder whose booking log arrives in parts; other tables read from ``root``."""
    log_dir = os.path.join(tmp, "booking_log")
    paths = _split_log(root, log_dir)
    return log_dir, paths


def _stream(spark, log_dir):
    return spark.readStream.schema(S.BOOKING_LOG).option("maxFilesPerTrigger", 1).parquet(log_dir)


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_ingest_survives_restart(spark, scratch_dir, scale):
    root = data_dir(scale)
    log_dir, paths = _staged(scratch_dir, root)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    _release(paths[:2])
    jobs.start_ingest(_stream(spark, log_dir), out, cp).awaitTermination()
    _release(paths[2:])
    jobs.start_ingest(_stream(spark, log_dir), out, cp).awaitTermination()
    got = read_batches(spark, os.path.join(out, "commands")).drop(BATCH_COLUMN)
    want = decode_booking_log(Tables(spark, root).booking_log)
    assert got.count() == want.count()
    cols = want.columns
    assert normalise(got.select(*cols).collect()) == normalise(want.collect())
    quarantined = read_batches(spark, os.path.join(out, "quarantine")).select("seq")
    assert quarantined.count() == want.filter("verdict = 'malformed'").count()


def test_command_counts_survive_restart(spark, scratch_dir):
    root = data_dir("sf0.001")
    log_dir, paths = _staged(scratch_dir, root)
    out, cp = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "cp")
    _release(paths[:1])
    jobs.start_command_counts(_stream(spark, log_dir), out, cp).awaitTermination()
    _release(paths[1:])
    jobs.start_command_counts(_stream(spark, log_dir), out, cp).awaitTermination()
    got = latest_per_key(spark, out, ["window_start", "kind"])
    want = streams.stream_command_counts(spark, root)
    assert normalise(got.select(*want.columns).collect()) == normalise(want.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stream_lifecycle_equals_replay_across_restart(spark, scratch_dir, scale):
    root = data_dir(scale)
    log_dir, paths = _staged(scratch_dir, root)
    # Compact after every second batch, so reads cross a compacted state.
    sink = streams.lifecycle_sink(spark, root, os.path.join(scratch_dir, "out"), compact_every=2)
    cp = os.path.join(scratch_dir, "cp")
    _release(paths[:2])
    start_lifecycle(_stream(spark, log_dir), sink, cp).awaitTermination()
    _release(paths[2:])
    start_lifecycle(_stream(spark, log_dir), sink, cp).awaitTermination()
    sink.flush()
    got = {r.seq: r.verdict for r in sink.verdicts().collect()}
    want = {r.seq: r.verdict for r in lifecycle.replay_verdicts(spark, root).collect()}
    assert got == want
    assert sink.late().count() == 0
    final = {(r.reservation_id, r.book_seq): (r.status, r.checkin_time)
             for r in lifecycle.booking_outcomes(sink.state()).collect()}
    batch = {(r.reservation_id, r.book_seq): (r.status, r.checkin_time)
             for r in lifecycle.replay_lifecycle(spark, root).collect()}
    assert final == batch
    # Notices and violations come once each, whatever the restarts.
    replayed = os.path.join(scratch_dir, "replayed")
    lifecycle.run_replay_lifecycle(spark, root, replayed)
    assert normalise(sink.notices().collect()) == normalise(spark.read.parquet(f"{replayed}/notices").collect())
    stored = Tables(spark, root).violations
    new = spark.read.parquet(f"{replayed}/violations").join(stored, "id", "left_anti")
    columns = ["user_id", "reservation_id", "reason", "status", "created_at"]
    assert normalise(sink.violations().select(columns).collect()) == normalise(new.select(columns).collect())
    ids = stored.select("id").unionByName(sink.violations().select("id"))
    assert ids.distinct().count() == stored.select("id").distinct().count() + sink.violations().count()


def test_request_behind_the_watermark_is_kept_as_late(spark, scratch_dir):
    root = data_dir("sf0.001")
    log_dir, paths = _staged(scratch_dir, root)
    sink = streams.lifecycle_sink(spark, root, os.path.join(scratch_dir, "out"))
    cp = os.path.join(scratch_dir, "cp")
    _release(paths)
    start_lifecycle(_stream(spark, log_dir), sink, cp).awaitTermination()
    # A made-up cancel request stamped at the start of the log but arriving after all of it.
    late = spark.createDataFrame(
        [(10**9, dt.datetime(2024, 12, 9, 0, 0, 1), dt.datetime(2024, 12, 23), "cancel", 1,
          "00000000-0000-4000-8000-000000000000", None, None, None, None)], S.BOOKING_LOG)
    late.coalesce(1).write.parquet(os.path.join(scratch_dir, "late-part"))
    part = [f for f in os.listdir(os.path.join(scratch_dir, "late-part")) if f.endswith(".parquet")][0]
    os.rename(os.path.join(scratch_dir, "late-part", part), os.path.join(log_dir, "part-late.parquet"))
    start_lifecycle(_stream(spark, log_dir), sink, cp).awaitTermination()
    assert [r.seq for r in sink.late().collect()] == [10**9]


def test_lifecycle_step_looks_through_stored_bookings_for_open_and_for_named_ones_only(spark, scratch_dir):
    tables = small_library(spark)
    reservations, seen = counted_bookings(spark, tables["reservations"])
    sink = LifecycleSink(spark, scratch_dir, as_state(reservations), *[tables[t] for t in ("seats", "rooms", "users", "violations")],
                         lifecycle.REPLAY_START, lifecycle.REPLAY_END)
    sink(tables["booking_log"], 0)
    assert seen.value <= 2 * tables["reservations"].count()
    sink.flush()
    assert {r["seq"]: r["verdict"] for r in sink.verdicts().collect()} == {1: "conflict", 2: "canceled", 3: "accepted"}


def test_lifecycle_step_reads_each_stored_booking_once(spark, scratch_dir):
    tables = small_library(spark)
    day = lambda d, h=0: dt.datetime(2024, 12, d, h)
    booking = lambda id, start, end: (id, 1, 1, start, end, "reserved", S.NEVER, day(1))
    # Made-up bookings: some are over, one comes twice, some have no times; requests name two of them.
    rows = [booking("over", day(2, 8), day(2, 9)), booking("Over-named", day(2, 8), day(2, 9)), booking("open", day(10, 8), day(10, 9)),
            booking("open", day(10, 8), day(10, 9)), booking("timeless", None, None), booking("timeless-named", None, None)]
    reservations, seen = counted_bookings(spark, spark.createDataFrame(rows, S.RESERVATIONS))
    sink = LifecycleSink(spark, scratch_dir, as_state(reservations), *[tables[t] for t in ("seats", "rooms", "users", "violations")],
                         lifecycle.REPLAY_START, lifecycle.REPLAY_END)
    asked = spark.createDataFrame([("OVER-NAMED",), ("timeless-named",), ("timeless-named",), (None,)], "reservation_id string")
    found = sink._open_state(None, None, lifecycle.REPLAY_START, asked)
    assert sorted(r.id for r in found.collect()) == ["Over-named", "open", "timeless-named"]
    assert seen.value == len(rows)


def test_lifecycle_watermark_follows_the_latest_request(spark, scratch_dir):
    tables = small_library(spark)
    sink = LifecycleSink(spark, scratch_dir, as_state(tables["reservations"]), *[tables[t] for t in ("seats", "rooms", "users", "violations")],
                         lifecycle.REPLAY_START, lifecycle.REPLAY_END, lateness=dt.timedelta(hours=1))
    sink(tables["booking_log"].limit(0), 0)
    assert sink._committed(0).latest_ts is None
    sink(tables["booking_log"], 1)
    assert (sink._committed(1).latest_ts, sink._committed(1).watermark) == ("2024-12-09T03:00:00", "2024-12-09T02:00:00")
