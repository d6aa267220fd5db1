"""Contact tracing against a walk through all moments at which somebody enters a room."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from carrel.operators.contacts import presence, trace_contacts
from carrel.plans import insights
from helpers import data_dir, duckdb_rows

SINCE = datetime(2024, 11, 25)


def _walk(stays):
    """``stays`` are (room, user, start, end); returns user -> (moment, direct)."""
    stays = {(room, user, max(start, SINCE), end) for room, user, start, end in stays if end > max(start, SINCE)}
    if not stays:
        return {}
    first = min(s[1] for s in stays)
    reached = {first: min(s[2] for s in stays if s[1] == first)}
    for moment in sorted({s[2] for s in stays}):
        rooms = {}
        for room, user, start, end in stays:
            if start <= moment < end:
                rooms.setdefault(room, set()).add(user)
        before = -1
        while before != len(reached):
            before = len(reached)
            for users in rooms.values():
                if any(reached.get(u, datetime.max) <= moment for u in users):
                    for user in users:
                        reached.setdefault(user, moment)
    own = [s for s in stays if s[1] == first]
    direct = {user for room, user, start, end in stays for o in own if room == o[0] and start < o[3] and end > o[2]} - {first}
    return {user: (at, user in direct) for user, at in reached.items()}


def _found(df):
    rows = df.collect()
    assert len({r.user_id for r in rows}) == len(rows)
    return {r.user_id: (r.reached_at, r.direct) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_small_rooms(spark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(90):
        start = SINCE + timedelta(minutes=10 * rng.randrange(-10, 70))
        rows.append((rng.choice([1, 1, 2, 3, 4, 9]), rng.randrange(3, 40), start,
                     start + timedelta(minutes=10 * rng.randrange(-1, 12)), rng.choice(["completed"] * 4 + ["reserved"])))
    rows += [rows[0], (1, None, SINCE, SINCE + timedelta(hours=1), "completed"), (1, 2, SINCE, SINCE + timedelta(days=3), "completed")]
    reservations = spark.createDataFrame(
        rows, "seat_id bigint, user_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, status string")
    seats = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3)], "id bigint, room_id bigint")
    rooms = {1: 1, 2: 1, 3: 2, 4: 3}
    expected = _walk([(rooms[seat], user, start, end) for seat, user, start, end, status in rows
                      if status == "completed" and seat in rooms and user not in (None, 2)])
    assert len(expected) > 3
    assert _found(trace_contacts(presence(reservations, seats, SINCE, (2,)))) == expected
    assert _found(trace_contacts(presence(reservations.limit(0), seats, SINCE))) == {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stored_bookings(spark, scale):
    root = data_dir(scale)
    _, stays = duckdb_rows(root, """
        SELECT DISTINCT s.room_id, r.user_id, r.start_time, r.end_time FROM reservations r JOIN seats s ON s.id = r.seat_id
        WHERE r.status = 'completed' AND r.user_id <> 2 AND r.end_time > TIMESTAMP '2024-11-25'""")
    assert _found(insights.trace_contacts(spark, root)) == _walk(stays)
