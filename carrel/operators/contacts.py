"""Who met whom in the study rooms, and whom something passed on there can have reached."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrel.functions.timefmt import ntz
from carrel.operators.joins import chain_ids
from carrel.session import cut_lineage


def presence(reservations: DataFrame, seats: DataFrame, since: datetime, shared_users: tuple[int, ...] = ()) -> DataFrame:
    """When each user was in a room from ``since`` on, by their attended bookings.

    ``shared_users`` are accounts that book for others. Each row also names its
    gathering (``room_id, _chain``): a time without a break in which somebody was in the room.
    """
    stays = (reservations.where((F.col("status") == "completed") & F.col("user_id").isNotNull()
                                & ~F.col("user_id").isin(*shared_users))
             .join(seats.select(F.col("id").alias("seat_id"), "room_id").distinct(), "seat_id")
             .select("room_id", "user_id", F.greatest("start_time", ntz(since)).alias("start_time"), "end_time")
             .where("end_time > start_time").distinct())
    return chain_ids(stays, "room_id", "user_id").select("room_id", "_chain", "user_id", "start_time", "end_time")


def trace_contacts(stays: DataFrame) -> DataFrame:
    """Everyone whom the user with the smallest id can have reached, directly or through others.

    ``stays`` come from :func:`presence`. Once a reached user is at a
    gathering, it reaches everyone who is there then or comes later, because
    it never breaks off. So nobody is compared with anybody: each round takes the users
    whose earliest moment improved, finds from when on their gatherings pass it
    on, and from those the users they reach. The number of rounds is that of
    gatherings in a row, not of users.

    Returns user_id, reached_at and direct (whether both were ever in a room
    together; false for the first user).
    """
    stays = cut_lineage(stays)
    gathering = ["room_id", "_chain"]
    first = (stays.groupBy("user_id").agg(F.min("start_time").alias("at")).orderBy("user_id").limit(1))
    reached = news = cut_lineage(first)
    first = reached.select("user_id")
    spreading = cut_lineage(stays.select(*gathering, F.col("start_time").alias("since")).limit(0))
    while not news.isEmpty():
        joined = (news.join(stays, "user_id").where(F.col("end_time") > F.col("at"))
                  .groupBy(*gathering).agg(F.min(F.greatest("start_time", "at")).alias("since")))
        earlier = cut_lineage(joined.join(spreading.withColumnRenamed("since", "_known"), gathering, "left")
                              .where("_known IS NULL OR since < _known").drop("_known"))
        spreading = cut_lineage(spreading.unionByName(earlier).groupBy(*gathering).agg(F.min("since").alias("since")))
        met = (earlier.join(stays, gathering).where(F.col("end_time") > F.col("since"))
               .groupBy("user_id").agg(F.min(F.greatest("start_time", "since")).alias("at")))
        news = cut_lineage(met.join(reached.withColumnRenamed("at", "_known"), "user_id", "left")
                           .where("_known IS NULL OR at < _known").drop("_known"))
        reached = cut_lineage(reached.unionByName(news).groupBy("user_id").agg(F.min("at").alias("at")))

    own = stays.join(first, "user_id").select(*gathering, F.col("start_time").alias("_start"), F.col("end_time").alias("_end"))
    direct = (stays.join(first, "user_id", "left_anti").join(own, gathering)
              .where((F.col("start_time") < F.col("_end")) & (F.col("end_time") > F.col("_start")))
              .select("user_id", F.lit(True).alias("direct")).distinct())
    return reached.join(direct, "user_id", "left").select(
        "user_id", F.col("at").alias("reached_at"), F.coalesce("direct", F.lit(False)).alias("direct"))
