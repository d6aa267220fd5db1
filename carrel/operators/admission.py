"""Sequential seat admission: book requests decided one at a time per seat.

A request is accepted when it overlaps no stored blocking booking and no
request accepted before it on the same seat. Refused requests never block.
Because acceptance depends on earlier acceptances, a self anti-join on "any
earlier overlapping request" is wrong (with A-B-C overlapping in a row and
arriving in that order, A and C are accepted). The work is split instead:

1. Checks that need no order (lead time, duration, seat, stored conflicts)
   run as joins and filters.
2. The remaining requests of a seat are cut into chains of overlapping
   intervals. Chains never interact, so each is an independent unit.
3. A chain of one is decided in Spark expressions. Longer chains are
   hash-partitioned on ``(seat, chain)``, sorted within partitions, and
   walked in arrival order by a streaming pandas function that keeps only
   the current chain's accepted intervals; only the few columns the walk
   needs cross to Python, in Arrow batches.

4. Where a seat is booked without a break, one chain can hold very many
   requests. Those are thinned out in parallel rounds first: a request that is
   the earliest in every time slot it touches has no rival left and is accepted, and
   whatever it overlaps is refused. Chains are then cut anew. Rounds stop when
   chains are short or little is decided, and the walk does the rest.

Requests that give a reservation id already accepted earlier are refused as
``duplicate`` and do not block. As ids may repeat across seats, the per-seat
pass is repeated with the set of such requests until it no longer changes;
with no repeated ids this is a single pass plus one check.
"""

from __future__ import annotations

import bisect

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.timefmt import ntz
from carrel.operators.joins import chain_ids
from carrel.session import cut_lineage

VERDICT_SCHEMA = "seq long, verdict string"
#: Longer chains are thinned out in parallel before they are walked.
LONGEST_CHAIN = 20_000
SLOT_MICROS = 30 * 60 * 1_000_000
#: A round that decides a smaller share of its requests is the last.
LEAST_SHARE = 0.05


def walk_sorted(batches):
    """Decide requests streamed in ``(seat_id, _chain, ts, seq)`` order.

    Rows of one chain arrive contiguously and in arrival order. Only the
    accepted intervals of the current chain are kept, sorted and disjoint, so
    each overlap test is a binary search and memory is bounded by the time
    span of a chain (accepted bookings never overlap and last at least the
    minimum duration), not by how many requests it holds.
    """
    key = None
    starts: list[int] = []
    ends: list[int] = []
    for pdf in batches:
        verdicts = []
        columns = (pdf["seat_id"].to_numpy(), pdf["_chain"].to_numpy(), pdf["start_us"].to_numpy(),
                   pdf["end_us"].to_numpy(), pdf["user_ok"].to_numpy(), pdf["dup"].to_numpy())
        for seat, chain, start, end, user_ok, dup in zip(*columns):
            if (seat, chain) != key:
                key = (seat, chain)
                starts, ends = [], []
            i = bisect.bisect_left(starts, end)  # accepted intervals starting before our end
            if i > 0 and ends[i - 1] > start:
                verdicts.append("conflict")
            elif not user_ok:
                verdicts.append("user_not_found")
            elif dup:
                verdicts.append("duplicate")
            else:
                verdicts.append("accepted")
                starts.insert(i, int(start))
                ends.insert(i, int(end))
        yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "verdict": verdicts})


def _micros(col: str):
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"),
                            F.col(col))


def _own_verdict():
    return (F.when(~F.col("user_ok"), "user_not_found").when(F.col("dup"), "duplicate").otherwise("accepted"))


def parallel_round(requests: DataFrame) -> DataFrame:
    """Decide what can be decided at once; ``verdict`` stays null for the rest.

    Two requests that overlap share a slot. So one that comes before all others
    in its slots is accepted whatever happens to them. Requests with an unknown user or a
    taken id block nobody; they can only turn out to conflict.
    """
    slot = lambda micros: F.floor(micros / SLOT_MICROS)
    order = F.struct("ts", "seq")
    slots = requests.withColumn("slot", F.explode(F.sequence(slot(_micros("start_time")), slot(_micros("end_time") - 1)))).withColumn("at", order)
    able = _own_verdict() == "accepted"
    first = slots.filter(able).groupBy("seat_id", "slot").agg(F.min("at").alias("first"))
    ahead = (slots.filter(able).join(first, ["seat_id", "slot"]).groupBy("seq")
             .agg(F.bool_and(F.col("at") == F.col("first")).alias("ahead")).filter("ahead"))
    # Accepted bookings do not overlap, so a slot holds few of them.
    accepted = cut_lineage(slots.join(ahead, "seq").select(
        "seat_id", "slot", F.col("at").alias("won_at"), F.col("start_time").alias("won_start"), F.col("end_time").alias("won_end")))
    beaten = (slots.join(accepted, ["seat_id", "slot"])
              .filter("won_at < at AND won_start < end_time AND won_end > start_time").select("seq").distinct())
    won = accepted.select(F.col("won_at.seq").alias("seq")).distinct()
    decided = won.withColumn("verdict", F.lit("accepted")).unionByName(beaten.withColumn("verdict", F.lit("conflict")))
    return requests.join(decided, "seq", "left")


def thin_out(chained: DataFrame, longest: int) -> tuple[DataFrame | None, DataFrame]:
    """Verdicts decided in parallel for chains above ``longest``, and the requests that are left, in chains."""
    decided, size = None, chained.agg(F.max("_chain_size")).first()[0] or 0
    while size > longest:
        long = F.col("_chain_size") > longest
        columns = [c for c in chained.columns if not c.startswith("_chain")]
        judged = cut_lineage(parallel_round(chained.filter(long).select(*columns)))
        settled = judged.filter("verdict IS NOT NULL").select("seq", "verdict")
        decided = settled if decided is None else decided.unionByName(settled)
        rest = judged.filter("verdict IS NULL").drop("verdict")
        chained = cut_lineage(chained.filter(~long).unionByName(
            chain_ids(rest, "seat_id", "seq").select(*chained.columns)))
        before, after = judged.count(), rest.count()
        if before - after < before * LEAST_SHARE:
            break
        size = chained.agg(F.max("_chain_size")).first()[0] or 0
    return decided, chained


def sequential_pass(chained: DataFrame, longest: int = LONGEST_CHAIN) -> DataFrame:
    """``(seq, verdict)`` for chained candidates.

    Columns in: ``seq, ts, seat_id, start_time, end_time, user_ok, dup`` and
    the chain columns of :func:`carrel.operators.joins.chain_ids`.
    """
    decided, chained = thin_out(chained, longest)
    single = chained.filter(F.col("_chain_size") == 1).select("seq", _own_verdict().alias("verdict"))
    if decided is not None:
        single = single.unionByName(decided)
    # Chains of one seat hash to different partitions, so a busy seat is
    # spread over tasks; each task streams its rows through the walk.
    multi = (chained.filter(F.col("_chain_size") > 1)
             .select("seat_id", "_chain", "seq", "ts", _micros("start_time").alias("start_us"),
                     _micros("end_time").alias("end_us"), "user_ok", "dup")
             .repartition("seat_id", "_chain")
             .sortWithinPartitions("seat_id", "_chain", "ts", "seq")
             .mapInPandas(walk_sorted, VERDICT_SCHEMA))
    return single.unionByName(multi)


def admit(candidates: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Sequential admission with the reservation-id duplicate rule.

    ``candidates``: requests that passed every order-free check, with
    ``seq, ts, seat_id, start_time, end_time, user_ok, rid`` (``rid`` is the
    given id lower-cased, or null). ``stored_ids``: ``(rid)`` of stored
    reservations. Returns ``(seq, verdict)``.
    """
    stored = stored_ids.select("rid").withColumn("_stored", F.lit(True))
    # Only requests that give an id are looked up by it.
    given = cut_lineage(candidates.filter("rid IS NOT NULL").join(stored, "rid", "left")
                        .withColumn("_stored", F.coalesce(F.col("_stored"), F.lit(False))))
    base = given.drop("rid").unionByName(
        candidates.filter("rid IS NULL").drop("rid").withColumn("_stored", F.lit(False)))
    # Chains do not depend on which requests are duplicates: cut them once.
    chained = cut_lineage(chain_ids(base, "seat_id", "seq").drop("_chain_start", "_chain_end"))
    forced = None
    while True:
        if forced is None:
            marked = chained.withColumn("dup", F.col("_stored"))
        else:
            marked = (chained.join(forced.withColumn("_forced", F.lit(True)), "seq", "left")
                      .withColumn("dup", F.col("_stored") | F.coalesce(F.col("_forced"), F.lit(False))))
        verdicts = cut_lineage(sequential_pass(marked))
        # Requests that passed every check before the duplicate rule, per given id:
        # all but the earliest are duplicates of an earlier accepted booking.
        passed = (verdicts.filter(F.col("verdict").isin("accepted", "duplicate"))
                  .join(given.filter(~F.col("_stored")).select("seq", "ts", "rid"), "seq"))
        first = passed.groupBy("rid").agg(F.min(F.struct("ts", "seq")).alias("_first"))
        again = (passed.join(first, "rid")
                 .filter(F.struct("ts", "seq") != F.col("_first")).select("seq"))
        changed = again if forced is None else (
            again.join(forced, "seq", "left_anti").unionByName(forced.join(again, "seq", "left_anti")))
        if changed.isEmpty():
            return verdicts
        forced = cut_lineage(again)
