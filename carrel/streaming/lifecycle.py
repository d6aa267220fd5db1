"""The booking lifecycle as a stream: requests and deadlines applied as the watermark moves.

Requests are applied only once the watermark (the latest event time seen minus
the allowed lateness) has passed them, so the result does not depend on how
the log was split into micro-batches: every request and every deadline in
``(previous watermark, new watermark]`` is applied in time order by the
batch replay (:func:`carrel.operators.lifecycle.replay`), starting from the
booking state the previous batch committed.

Each micro-batch writes, to folders named after its id:

- ``state``: the bookings it accepted or whose status it changed
- ``verdicts``, ``notices`` and ``violations``: what it decided and sent
- ``pending``: the requests that are still ahead of the watermark
- ``late``: requests that arrived behind it
- ``commits``: one small record, written last

A step reads the commit and the pending requests of the batch before it, and
the state: the newest compacted one (folded every ``compact_every`` batches)
and the changes since, keeping just the bookings not yet over and those its
requests name. A batch run again after a failure rewrites its own folders, so
a restart from the streaming checkpoint neither loses nor repeats a result.
When the source is exhausted, :meth:`LifecycleSink.flush` advances the
watermark to the end of the period so the last requests and deadlines are
applied; a live deployment gets the same effect from later data.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carrel import schema as S
from carrel.functions.ids import max_id
from carrel.functions.timefmt import interval, ntz
from carrel.operators.deadlines import lifecycle_notices, lifecycle_violations
from carrel.operators.lifecycle import STATE_COLUMNS, Replay, replay
from carrel.policy import DEFAULT_POLICY
from carrel.session import cut_lineage
from carrel.sources.booking_log import decode_columns
from carrel.streaming.sources import BATCH_COLUMN, read_batches, read_some_batches, write_batch

STATE_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.RESERVATIONS.fields) \
    + ", book_seq bigint, match_id string"
LOG_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.BOOKING_LOG.fields)


@dataclass(frozen=True)
class Commit:
    """Where the stream stood after a batch; times are ISO texts."""

    watermark: str
    latest_ts: str | None
    compacted: int | None
    last_violation: int


class LifecycleSink:
    """``foreachBatch`` function applying the lifecycle to each micro-batch."""

    def __init__(self, spark: SparkSession, target: str, initial_state: DataFrame,
                 seats: DataFrame, rooms: DataFrame, users: DataFrame, violations: DataFrame, start: datetime,
                 end: datetime, lateness: timedelta = timedelta(hours=7), compact_every: int = 20):
        self.spark = spark
        self.compact_every = compact_every
        self.target = target
        self.initial_state = initial_state
        self.seats, self.rooms, self.users, self.violations_before = seats, rooms, users, violations
        self.start, self.end = start, end
        self.lateness = lateness

    # -- commit records ----------------------------------------------------

    def _last_version(self) -> int | None:
        """The id of the last committed batch, if any. A failed read stops the stream."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.target}/commits")
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return None
        return self.spark.read.text(f"{self.target}/commits").agg(F.max(BATCH_COLUMN)).first()[0]

    def _committed(self, version: int | None) -> Commit:
        if version is None:
            return Commit(self.start.isoformat(), None, None,
                          self.violations_before.select(max_id(self.violations_before)).first()[0])
        return Commit(**json.loads(self.spark.read.text(f"{self.target}/commits/{BATCH_COLUMN}={version}").first()[0]))

    def _commit(self, batch_id: int, commit: Commit) -> None:
        self.spark.createDataFrame([(json.dumps(asdict(commit)),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(f"{self.target}/commits/{BATCH_COLUMN}={batch_id}")

    # -- one step ----------------------------------------------------------

    def _versions(self, version: int | None, compacted: int | None) -> DataFrame:
        """The newest compacted state (or the initial one) and the changes after it, up to ``version``.

        Rows carry ``batch_id``; the compacted or initial rows sort before every change.
        """
        if compacted is None:
            base, first = self.initial_state.select(*STATE_COLUMNS), 0
        else:
            base = read_some_batches(self.spark, f"{self.target}/compacted", STATE_SCHEMA, [compacted])
            first = compacted + 1
        base = base.withColumn(BATCH_COLUMN, F.lit(-1).cast("long"))
        if version is None or first > version:
            return base
        return base.unionByName(read_some_batches(
            self.spark, f"{self.target}/state", STATE_SCHEMA, range(first, version + 1)))

    @staticmethod
    def _latest(versions: DataFrame) -> DataFrame:
        latest = versions.groupBy("id").agg(
            F.max_by(F.struct(*[c for c in STATE_COLUMNS if c != "id"]), F.col(BATCH_COLUMN)).alias("_v"))
        return latest.select("id", *[F.col(f"_v.{c}").alias(c) for c in STATE_COLUMNS if c != "id"])

    def _open_state(self, version: int | None, compacted: int | None, horizon: datetime, ready: DataFrame) -> DataFrame:
        """The bookings after ``version`` that a step from ``horizon`` on can need.

        A booking whose end and no-show deadline lie before ``horizon`` can
        neither block a later request nor reach a deadline, so only others, and
        those that the ``ready`` requests name, are read. Start and end never
        change between versions, so the filter is applied before picking the
        latest version of each booking.
        """
        versions = self._versions(version, compacted)
        named = (ready.filter(F.col("reservation_id").isNotNull())
                 .select(F.lower(F.col("reservation_id")).alias("match_id")).distinct()
                 .withColumn("_named", F.lit(True)))
        deadline = F.col("start_time") + interval(DEFAULT_POLICY.violation_after)
        is_open = F.coalesce(F.greatest("end_time", deadline) > ntz(horizon), F.lit(False))
        # One pass over the versions finds both kinds: they hold every booking ever stored.
        return self._latest(versions.filter(is_open | F.col("match_id").isNotNull()).join(named, "match_id", "left")
                            .filter(is_open | F.col("_named").isNotNull()))

    def _step(self, batch_id: int, arrived: DataFrame, newest: datetime | None,
              at_least: datetime | None = None) -> None:
        """Apply what the ``arrived`` requests, the latest of them sent at ``newest``, let the watermark pass."""
        version = batch_id - 1 if batch_id else None
        last = self._committed(version)
        previous = datetime.fromisoformat(last.watermark)
        seen = [t for t in (newest, last.latest_ts and datetime.fromisoformat(last.latest_ts)) if t]
        latest = max(seen) if seen else None
        watermark = max([previous, *([latest - self.lateness] if latest else []), *([at_least] if at_least else [])])
        if version is None:
            # The first batch also takes any request stamped before the period.
            undecided = arrived
        else:
            self._record_late(batch_id, arrived.filter(F.col("ts") <= ntz(previous)))
            undecided = arrived.filter(F.col("ts") > ntz(previous)).unionByName(
                read_some_batches(self.spark, f"{self.target}/pending", LOG_SCHEMA, [version]).drop(BATCH_COLUMN))
        write_batch(undecided.filter(F.col("ts") > ntz(watermark)), f"{self.target}/pending", batch_id)
        ready = cut_lineage(undecided.filter(F.col("ts") <= ntz(watermark)).drop("ingested_at")
                            .dropDuplicates(["seq"]))
        # The first batch may hold requests from before the period; none books a time before its own.
        earliest = previous if version is not None else min(previous, ready.agg(F.min("ts")).first()[0] or previous)
        # The replay reads its state several times; looking through all versions once is enough.
        state = cut_lineage(self._open_state(version, last.compacted, earliest, ready))
        until = min(watermark, self.end)
        result = replay(decode_columns(ready), state, self.seats, self.rooms, self.users, previous, until)
        result = Replay(result.verdicts, cut_lineage(result.outcomes))
        write_batch(result.changed, f"{self.target}/state", batch_id)
        write_batch(result.verdicts, f"{self.target}/verdicts", batch_id)
        write_batch(lifecycle_notices(result.outcomes, self.users, previous, until), f"{self.target}/notices", batch_id)
        violations = cut_lineage(lifecycle_violations(result.outcomes, F.lit(last.last_violation)))
        write_batch(violations, f"{self.target}/violations", batch_id)
        compacted = last.compacted
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            write_batch(self._latest(self._versions(batch_id, compacted)), f"{self.target}/compacted", batch_id)
            compacted = batch_id
        self._commit(batch_id, Commit(watermark.isoformat(), latest.isoformat() if latest else None, compacted,
                                      last.last_violation + violations.count()))

    def _record_late(self, batch_id: int, behind: DataFrame) -> None:
        """Keep requests that arrived behind the applied watermark.

        They can no longer be applied in order; unless an earlier copy was
        applied, they go to ``late/`` instead of being lost silently.
        """
        if not behind.isEmpty():
            applied = read_batches(self.spark, f"{self.target}/verdicts").select("seq")
            behind = behind.join(applied, "seq", "left_anti")
        write_batch(behind, f"{self.target}/late", batch_id)

    def late(self) -> DataFrame:
        """Requests that arrived too late to be applied in order (none within the lateness)."""
        return read_batches(self.spark, f"{self.target}/late", LOG_SCHEMA).drop(BATCH_COLUMN)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The latest request time is noted while the rows are written, not read from them again.
        noted = Observation()
        write_batch(batch.select(*S.BOOKING_LOG.fieldNames()).observe(noted, F.max("ts").alias("newest")),
                    f"{self.target}/arrived", batch_id)
        self._step(batch_id, read_some_batches(
            self.spark, f"{self.target}/arrived", LOG_SCHEMA, [batch_id]).drop(BATCH_COLUMN), noted.get.get("newest"))

    def flush(self) -> None:
        """Apply everything up to the end of the period once the source is exhausted."""
        version = self._last_version()
        self._step(0 if version is None else version + 1, self.spark.createDataFrame([], LOG_SCHEMA), None, self.end)

    # -- results -----------------------------------------------------------

    def verdicts(self) -> DataFrame:
        """``(seq, kind, verdict)`` of every applied request."""
        return (read_batches(self.spark, f"{self.target}/verdicts")
                .select("seq", "kind", "verdict").dropDuplicates(["seq"]))

    def notices(self) -> DataFrame:
        """Every reminder and no-show notice sent so far."""
        return read_batches(self.spark, f"{self.target}/notices").drop(BATCH_COLUMN)

    def violations(self) -> DataFrame:
        """The violations recorded for no-shows so far."""
        return read_batches(self.spark, f"{self.target}/violations").drop(BATCH_COLUMN)

    def state(self) -> DataFrame:
        """The whole booking state after the last committed batch."""
        version = self._last_version()
        return self._latest(self._versions(version, self._committed(version).compacted))


def start_lifecycle(log_stream: DataFrame, sink: LifecycleSink, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Start the stream: de-duplicated within a batch, applied by ``sink`` as the watermark moves."""
    writer = (log_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()
