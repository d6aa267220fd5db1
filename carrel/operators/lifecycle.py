"""Replay of the booking lifecycle: requests and timed deadlines in time order.

Unlike the one-shot writers (admission, cancellation, check-in), a replay
lets each request see the effect of everything before it: a cancellation or
a no-show frees a slot for later booking requests, a check-in closes a
booking before its no-show deadline, and cancels and check-ins can reach
bookings accepted earlier in the same log.

Work split, per seat:

1. Order-free checks run as column expressions (malformed, lead time,
   duration, seat, invalid ids); a cancel or check-in naming no known
   booking at all is ``not_found`` without further work.
2. Stored bookings that can matter (not yet over at the start of the
   replay, or named by a request) and the remaining book requests are cut
   into chains of overlapping intervals per seat. Cancels and check-ins are
   routed to the chain of the booking they name. Chains never interact.
3. Each chain is walked in time order by a streaming pandas function:
   hash-partitioned on ``(seat, chain)`` and sorted within partitions, so a
   task holds one chain's bookings at a time. Commands at an instant run
   before deadlines due at that instant.

A book request naming a reservation id that another accepted request (on
any seat) already took is a ``duplicate``; the walk is repeated with the set
of such requests until it stops changing, as in admission.
"""

from __future__ import annotations

import bisect
import heapq
from dataclasses import dataclass
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions.timefmt import interval, ntz
from carrel.functions import rules as R
from carrel.functions.ids import uuid_from
from carrel.operators.booking import screen_requests
from carrel.operators.joins import number_chains, seat_rooms
from carrel.policy import DEFAULT_POLICY, Policy
from carrel.session import cut_lineage

EPOCH = datetime(1970, 1, 1)
NEVER_US = 0

WALK_SCHEMA = ("row_type string, seq long, verdict string, bkey string, book_seq long, "
               "status string, checkin_us long, kind string, t_us long, claimed string")
OUT_COLUMNS = ["row_type", "seq", "verdict", "bkey", "book_seq", "status", "checkin_us", "kind", "t_us", "claimed"]
# State of a booking between runs: the stored columns, the request that
# accepted it (null for stored bookings), and the id requests may name it by
# (null for a booking accepted without a client-chosen id).
STATE_COLUMNS = S.RESERVATIONS.fieldNames() + ["book_seq", "match_id"]


def _us(col):
    return F.timestamp_diff("MICROSECOND", ntz(EPOCH), col)


def _from_us(col):
    return F.timestamp_add("MICROSECOND", col, ntz(EPOCH))


@dataclass
class Replay:
    """Verdict per request (``seq, kind, verdict``) and what became of every booking.

    ``outcomes`` has ``STATE_COLUMNS`` and ``was``, the status before the
    replay. Accepted requests become rows whose ``id`` is the given id
    lower-cased, or an id derived from the request; their ``was`` is null.
    """

    verdicts: DataFrame
    outcomes: DataFrame

    @property
    def bookings(self) -> DataFrame:
        """The final state of every booking."""
        return self.outcomes.select(*STATE_COLUMNS)

    @property
    def changed(self) -> DataFrame:
        """Accepted bookings and those whose status changed: the delta to the input state."""
        return self.outcomes.filter(~F.col("was").eqNullSafe(F.col("status"))).select(*STATE_COLUMNS)


def as_state(reservations: DataFrame) -> DataFrame:
    """Stored reservations as replay state: no accepting request, named by their own id."""
    return reservations.select(*S.RESERVATIONS.fieldNames(),
                               F.lit(None).cast("long").alias("book_seq"),
                               F.lower(F.col("id")).alias("match_id"))


class _Chain:
    """Bookings of one chain and the blocking intervals among them."""

    def __init__(self):
        self.bookings: dict[str, dict] = {}
        self.by_rid: dict[str, str] = {}
        self.starts: list[int] = []
        self.items: list[tuple[int, int, str]] = []
        self.longest = 0
        self.deadlines: list[tuple[int, str]] = []

    def block(self, key: str) -> None:
        b = self.bookings[key]
        i = bisect.bisect_left(self.starts, b["start"])
        self.starts.insert(i, b["start"])
        self.items.insert(i, (b["start"], b["end"], key))
        self.longest = max(self.longest, b["end"] - b["start"])

    def unblock(self, key: str) -> None:
        b = self.bookings[key]
        i = bisect.bisect_left(self.starts, b["start"])
        while self.items[i][2] != key:
            i += 1
        del self.starts[i]
        del self.items[i]

    def clashes(self, start: int, end: int) -> bool:
        lo = bisect.bisect_right(self.starts, start - self.longest)
        hi = bisect.bisect_left(self.starts, end)
        return any(self.items[i][1] > start for i in range(lo, hi))


def _make_walk(policy: Policy, replay_start_us: int, replay_end_us: int):
    grace = int(policy.violation_after.total_seconds() * 1_000_000)
    notice = int(policy.cancel_notice.total_seconds() * 1_000_000)

    def fire(chain: _Chain, until: int, inclusive: bool) -> None:
        while chain.deadlines and (chain.deadlines[0][0] < until
                                   or (inclusive and chain.deadlines[0][0] == until)):
            due, key = heapq.heappop(chain.deadlines)
            b = chain.bookings[key]
            if b["status"] == "reserved":
                b["status"] = "violated"
                b["checkin"] = due
                chain.unblock(key)

    def add_booking(chain: _Chain, key: str, b: dict) -> None:
        chain.bookings[key] = b
        if b["rid"] is not None:
            chain.by_rid.setdefault(b["rid"], key)
        if b["status"] in S.BLOCKING_STATUSES:
            chain.block(key)
        due = b["start"] + grace
        if b["status"] == "reserved" and replay_start_us < due <= replay_end_us:
            heapq.heappush(chain.deadlines, (due, key))

    def finish(chain: _Chain, out: list) -> None:
        fire(chain, replay_end_us, inclusive=True)
        for key, b in chain.bookings.items():
            out.append(("booking", None, None, key, b["book_seq"], b["status"], b["checkin"], None, None, None))

    def walk(batches):
        current = None
        chain = _Chain()
        for pdf in batches:
            out: list[tuple] = []
            cols = [pdf[c].to_numpy() for c in (
                "seat_id", "_chain", "etype", "t_us", "seq", "kind", "rid", "start_us", "end_us",
                "status", "checkin_us", "user_id", "user_ok", "dup", "code", "room_code", "bkey",
                "book_seq", "_stored_id")]
            for (seat, ch, etype, t, seq, kind, rid, start, end, status, checkin, user, user_ok, dup,
                 code, room_code, bkey, book_seq, stored_id) in zip(*cols):
                if (seat, ch) != current:
                    if current is not None:
                        finish(chain, out)
                    current, chain = (seat, ch), _Chain()
                if etype == 0:
                    add_booking(chain, bkey, {
                        "rid": rid, "book_seq": None if pd.isna(book_seq) else int(book_seq),
                        "start": int(start), "end": int(end),
                        "status": status, "checkin": int(checkin), "user": user,
                        "room_code": room_code})
                    continue
                fire(chain, int(t), inclusive=False)
                if kind == "book":
                    if chain.clashes(int(start), int(end)):
                        verdict = "conflict"
                    elif not user_ok:
                        verdict = "user_not_found"
                    elif dup:
                        verdict = "duplicate"
                    else:
                        verdict = "accepted"
                        add_booking(chain, f"r:{seq}", {
                            "rid": rid, "book_seq": int(seq), "start": int(start), "end": int(end),
                            "status": "reserved", "checkin": NEVER_US, "user": user,
                            "room_code": room_code})
                    # The new reservation id that a request has a right to, if no earlier one took it.
                    claimed = rid if verdict in ("accepted", "duplicate") and not stored_id else None
                    out.append(("verdict", int(seq), verdict, None, None, None, None, kind, int(t), claimed))
                    continue
                target = chain.by_rid.get(rid)
                b = chain.bookings[target] if target is not None else None
                if kind == "cancel":
                    if b is None:
                        verdict = "not_found"
                    elif t + notice > b["start"]:
                        verdict = "too_late"
                    elif not (b["start"] > t and b["status"] == "reserved"):
                        verdict = "not_cancellable"
                    else:
                        verdict = "canceled"
                        b["status"] = "canceled"
                        chain.unblock(target)
                else:
                    if b is None or b["room_code"] is None:
                        verdict = "not_found"
                    elif code != b["room_code"]:
                        verdict = "wrong_code"
                    elif user != b["user"]:
                        verdict = "not_owner"
                    elif b["start"] > t:
                        verdict = "not_started"
                    elif b["status"] != "reserved":
                        verdict = "not_reserved"
                    else:
                        verdict = "checked_in"
                        b["status"] = "completed"
                        b["checkin"] = int(t)
                out.append(("verdict", int(seq), verdict, None, None, None, None, kind, int(t), None))
            yield pd.DataFrame(out, columns=OUT_COLUMNS)
        if current is not None:
            out = []
            finish(chain, out)
            yield pd.DataFrame(out, columns=OUT_COLUMNS)

    return walk


def replay(commands: DataFrame, state: DataFrame, seats: DataFrame, rooms: DataFrame,
           users: DataFrame, start: datetime, end: datetime,
           policy: Policy = DEFAULT_POLICY) -> Replay:
    """Replay decoded commands over a booking state from ``start`` to ``end``.

    ``state`` has ``STATE_COLUMNS`` (see :func:`as_state` for stored
    reservations). Deadlines due in ``(start, end]`` fire; commands should
    have ``ts`` in the same window.
    """
    start_lit = ntz(start)
    codes = seat_rooms(seats, rooms).select("seat_id", "room_code")
    # Decoded commands feed every branch below; parse the log once.
    commands = cut_lineage(commands)

    # 1. Order-free checks of book requests.
    screened = screen_requests(commands, policy)
    flags = seats.select(F.col("id").alias("seat_id"), F.col("is_available").alias("_open"))
    books = screened.join(flags, "seat_id", "left").withColumn(
        "verdict", F.when(F.col("verdict") != "ok", F.col("verdict"))
        .when(F.col("_open").isNull(), "seat_not_found")
        .when(~F.col("_open"), "seat_unavailable").otherwise("ok"))
    wanted = books.filter(F.col("verdict") == "ok").withColumn("rid", F.lower(F.col("reservation_id")))

    # Order-free checks of cancels and check-ins.
    others = commands.filter(F.col("kind").isin("cancel", "check_in")).withColumn(
        "verdict", R.first_failure([("malformed", F.col("verdict") == "malformed"),
                                    ("invalid_id", ~R.is_uuid(F.col("reservation_id")))], "ok"))
    pending = others.filter(F.col("verdict") == "ok").withColumn("rid", F.lower("reservation_id"))

    # 2. Stored bookings that can matter, and the chains.
    # A stored booking can neither block a request nor reach a deadline if it is over before
    # the replay starts and before the earliest requested start, and its deadline has passed.
    horizon = F.least(start_lit, wanted.select(F.min("start_time")).scalar())
    named = (pending.select("rid", F.lit(True).alias("_named"))
             .unionByName(wanted.filter("rid IS NOT NULL").select("rid", F.lit(False).alias("_named")))
             .groupBy("rid").agg(F.max("_named").alias("_named")))
    matters = ((F.col("end_time") > horizon) | F.coalesce("_named", F.lit(False))
               | (F.col("start_time") + interval(policy.violation_after) > start_lit))
    # One look through the state finds these bookings and the ids that requests may not take again.
    known = cut_lineage(state.select(F.col("match_id").alias("rid"), F.concat(F.lit("s:"), F.lower(F.col("id"))).alias("_skey"),
                                     "user_id", "seat_id", "start_time", "end_time", "status", "checkin_time", "book_seq")
                        .join(named, "rid", "left").withColumn("_matters", F.coalesce(matters, F.lit(False)))
                        .filter(F.col("_matters") | F.col("_named").isNotNull()).drop("_named"))
    stored = known.filter("_matters")
    stored_ids = known.filter("rid IS NOT NULL").select("rid").distinct().withColumn("_stored_id", F.lit(True))
    known_users = users.select(F.col("id").alias("user_id"), F.lit(True).alias("user_ok"))
    candidates = cut_lineage(wanted.join(known_users, "user_id", "left").join(stored_ids, "rid", "left")
                             .withColumn("user_ok", F.coalesce(F.col("user_ok"), F.lit(False)))
                             .withColumn("_stored_id", F.coalesce(F.col("_stored_id"), F.lit(False)))
                             .select("seq", "ts", "seat_id", "start_time", "end_time", "user_id", "user_ok",
                                     "rid", "_stored_id"))
    shared = ("seat_id", "start_time", "end_time", "rid", "user_id")
    stored_rows = (stored.filter("seat_id IS NOT NULL AND _skey IS NOT NULL")
                   .select(*shared, F.lit(0).alias("etype"), F.lit(0).cast("long").alias("t_us"),
                           F.lit(None).cast("long").alias("seq"), F.lit("stored").alias("kind"), "status",
                           _us(F.col("checkin_time")).alias("checkin_us"), F.lit(True).alias("user_ok"),
                           F.lit(False).alias("_stored_id"), F.col("_skey").alias("bkey"), "book_seq"))
    book_rows = candidates.select(
        *shared, F.lit(1).alias("etype"), _us(F.col("ts")).alias("t_us"), "seq", F.lit("book").alias("kind"),
        F.lit(None).cast("string").alias("status"), F.lit(None).cast("long").alias("checkin_us"), "user_ok",
        "_stored_id", F.concat(F.lit("r:"), F.col("seq")).alias("bkey"), F.col("seq").alias("book_seq"))
    bookings = stored_rows.unionByName(book_rows)
    # Whole rows are numbered, so that none has to be looked up again by its key.
    chained = number_chains(bookings.filter(F.col("end_time") > F.col("start_time")), "seat_id", "bkey")
    # Bookings without a positive length never overlap anything: a chain of their own.
    lone = (bookings.filter(~(F.col("end_time") > F.col("start_time")))
            .withColumn("_chain", -F.pmod(F.xxhash64("bkey"), F.lit(10**15)) - 1))
    booking_rows = cut_lineage(
        chained.unionByName(lone).join(codes, "seat_id", "left").withColumn("start_us", _us(F.col("start_time")))
        .withColumn("end_us", _us(F.col("end_time"))).drop("start_time", "end_time"))

    # Route cancels and check-ins to the chain of every booking they may name.
    targets = booking_rows.filter(F.col("rid").isNotNull()).select("rid", "seat_id", "_chain").distinct()
    command_rows = cut_lineage(pending.drop("seat_id").join(targets, "rid").select(
        "seat_id", "_chain", F.lit(1).alias("etype"), _us(F.col("ts")).alias("t_us"), "seq", "kind",
        "rid", "user_id", F.lit(True).alias("user_ok"), F.lit(False).alias("_stored_id"), "code"))

    walk = _make_walk(policy, _micros_of(start), _micros_of(end))
    events = booking_rows.unionByName(command_rows, allowMissingColumns=True)
    forced = None
    while True:
        if forced is None:
            marked = events.withColumn("dup", F.col("_stored_id"))
        else:
            marked = (events.join(forced.withColumn("_forced", F.lit(True)), "seq", "left")
                      .withColumn("dup", F.col("_stored_id") | F.coalesce(F.col("_forced"), F.lit(False)))
                      .drop("_forced"))
        walked = cut_lineage(marked.repartition("seat_id", "_chain")
                             .sortWithinPartitions("seat_id", "_chain", "etype", "t_us", "seq")
                             .mapInPandas(walk, WALK_SCHEMA))
        passed = walked.filter(F.col("claimed").isNotNull()).select("claimed", "t_us", "seq")
        first = passed.groupBy("claimed").agg(F.min(F.struct("t_us", "seq")).alias("_first"))
        again = (passed.join(first, "claimed").filter(F.struct("t_us", "seq") != F.col("_first"))
                 .select("seq"))
        changed = again if forced is None else (
            again.join(forced, "seq", "left_anti").unionByName(forced.join(again, "seq", "left_anti")))
        if changed.isEmpty():
            break
        forced = cut_lineage(again)

    # A command routed to several chains: the chain that knew the booking decides. Without any, none is found.
    decided = (walked.filter(F.col("row_type") == "verdict").select("seq", "kind", "verdict")
               .unionByName(pending.select("seq", "kind", F.lit("not_found").alias("verdict")))
               .groupBy("seq", "kind").agg(F.max_by("verdict", F.col("verdict") != "not_found")
                                           .alias("verdict")))
    refused_static = (books.filter(F.col("verdict") != "ok").select("seq", "kind", "verdict")
                      .unionByName(others.filter(F.col("verdict") != "ok").select("seq", "kind", "verdict")))
    verdicts = decided.unionByName(refused_static)
    finals = walked.filter(F.col("row_type") == "booking").select(
        "bkey", "book_seq", F.col("status").alias("_status"),
        _from_us(F.col("checkin_us")).alias("_checkin"))
    keyed = state.withColumn("bkey", F.concat(F.lit("s:"), F.lower(F.col("id"))))
    carried = (keyed.join(finals.drop("book_seq"), "bkey", "left").withColumn("was", F.col("status"))
               .withColumn("status", F.coalesce(F.col("_status"), F.col("status")))
               .withColumn("checkin_time", F.coalesce(F.col("_checkin"), F.col("checkin_time")))
               .select(*STATE_COLUMNS, "was"))
    new = (finals.filter(F.col("bkey").startswith("r:"))
           .join(candidates.select(F.col("seq").alias("book_seq"), "ts", "seat_id", "start_time",
                                   "end_time", "user_id", "rid"), "book_seq")
           .select(F.coalesce(F.col("rid"), uuid_from(F.lit("booking"), F.col("book_seq"))).alias("id"),
                   "user_id", "seat_id", "start_time", "end_time", F.col("_status").alias("status"),
                   F.col("_checkin").alias("checkin_time"), F.col("ts").alias("created_at"),
                   "book_seq", F.col("rid").alias("match_id"), F.lit(None).cast("string").alias("was")))
    return Replay(verdicts.select("seq", "kind", "verdict"), carried.unionByName(new))


def _micros_of(value: datetime) -> int:
    delta = value - EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds
