"""Who may have which username, when accounts come, go and are renamed in one order.

Only requests that share a user or a name, directly or through others, can
influence each other. They form groups, found as connected components, and
each group is walked in order by one task that remembers its current names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.operators.components import connected_components

#: What happens to a name: an account has it from the start, asks for it when created, asks for it
#: instead of its old one, or is deleted.
HOLD, CREATE, MOVE, DELETE = range(4)


def decide(users: DataFrame, events: DataFrame) -> DataFrame:
    """Grant or refuse each request for a username, in ``(ts, seq)`` order.

    ``events (ts, seq, kind, holder, username)`` holds requests of the kinds
    CREATE and MOVE, and deletions, whose username is ignored. ``holder``
    is an id of ``users`` or any other number for an account yet to be
    created. A name is granted unless another account has it then. An account
    that does not exist then is granted none. Returns (seq, granted) for the requests.
    """
    requests = events.filter("username IS NOT NULL")
    named = users.select("id", "username").join(requests.select("username").distinct(), "username", "left_semi")
    moving = users.select("id", "username").join(requests.select(F.col("holder").alias("id")).distinct(), "id", "left_semi")
    stored = named.unionByName(moving).distinct().select(
        F.lit(None).cast("timestamp_ntz").alias("ts"), F.lit(None).cast("bigint").alias("seq"), F.lit(HOLD).alias("kind"),
        F.col("id").alias("holder"), "username")
    holder, name = F.concat(F.lit("user "), F.col("holder")), F.concat(F.lit("name "), F.col("username"))
    groups = connected_components(stored.unionByName(requests).select(holder.alias("a"), name.alias("b")))
    # Deletions of accounts that have or want no name in question join no group.
    walk = (stored.unionByName(events).withColumn("node", holder).join(groups, "node")
            .select("component", "ts", "seq", "kind", "holder", "username")
            .repartition("component").sortWithinPartitions("component", "ts", "seq"))
    return walk.mapInArrow(_grant, "seq bigint, granted boolean")


def _grant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group, names, owners = None, {}, defaultdict(set)
    for batch in batches:
        decided = []
        for row in batch.to_pylist():
            if row["component"] != group:
                group, names, owners = row["component"], {}, defaultdict(set)
            kind, holder, username = row["kind"], row["holder"], row["username"]
            if kind == DELETE:
                owners[names.pop(holder, None)].discard(holder)
                continue
            granted = kind == HOLD or (not owners[username] - {holder} and (kind == CREATE or holder in names))
            if granted:
                owners[names.get(holder)].discard(holder)
                names[holder] = username
                owners[username].add(holder)
            if kind != HOLD:
                decided.append((row["seq"], granted))
        yield pa.RecordBatch.from_arrays([pa.array([seq for seq, _ in decided], pa.int64()),
                                          pa.array([granted for _, granted in decided], pa.bool_())], ["seq", "granted"])
