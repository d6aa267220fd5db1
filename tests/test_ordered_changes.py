"""Administrative requests in one order, against a plain model that applies them one at a time."""

import datetime as dt
import glob
import json
import random
import re

import pyarrow.parquet as pq
import pytest
from helpers import data_dir

from carrel import schema as S
from carrel.operators import ordered_changes
from carrel.operators.changes import patch_users
from carrel.operators.ordered_changes import TABLES, OrderedChanges
from carrel.plans import admin
from carrel.sources.admin_requests import commands_for, decode_admin_requests
from carrel.sources.buckets import read_buckets, update_buckets, write_buckets

EPOCH = dt.datetime(1970, 1, 1)
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
TIME = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)")


def _refusal(c):
    """The first check that a request fails by itself."""
    text = lambda v, most: v is not None and 1 <= len(v) <= most
    user = {
        "username": lambda v: text(v, 50), "password": lambda v: v is not None and 6 <= len(v.encode()) <= 50,
        "role": lambda v: v in ("student", "admin"), "department": lambda v: text(v, 50),
        "email": lambda v: v is not None and re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s]+", v)}
    room = {"name": lambda v: text(v, 50), "department": lambda v: text(v, 50),
            "open_time": lambda v: v is not None and TIME.fullmatch(v), "close_time": lambda v: v is not None and TIME.fullmatch(v)}
    route, path = c["route"], c["path_id"]
    if c["verdict"] == "malformed":
        return "malformed"
    if route in ("patch_user", "patch_room", "patch_seat", "delete_user", "delete_room", "delete_seat",
                 "set_violation_reason") and path < 1:
        return "invalid_id"
    rules = {"create_user": user, "patch_user": user, "create_room": room, "patch_room": room,
             "patch_profile": {f: user[f] for f in ("password", "email")}}.get(route, {})
    for field, ok in rules.items():
        if not ok(c[field]) and (c[field] is not None or route.startswith("create")):
            return f"invalid_{field}"
    if route in ("create_seat", "seat_layout") and (c["room_id"] or 0) < 1:
        return "invalid_room_id"
    if route == "seat_layout" and not c["seats"]:
        return "invalid_seats"
    numbers = {"create_seat": [c["seat_num"]], "seat_layout": [s["seat_num"] for s in c["seats"] or []],
               "patch_seat": [c["seat_num"]] if c["seat_num"] is not None else []}.get(route, [])
    if not all(text(n, 10) for n in numbers):
        return "invalid_number"
    if route == "overwrite_seats" and any(len(s["seat_num"] or "") > 10 for s in c["seats"] or []):
        return "invalid_number"
    if route == "create_violation" and (c["user_id"] or 0) < 1:
        return "invalid_user_id"
    if route == "create_violation" and not (c["reservation_id"] and UUID.fullmatch(c["reservation_id"])):
        return "invalid_reservation_id"
    if route == "set_violation_reason" and not text(c["reason"], 100):
        return "invalid_reason"
    if route == "set_reservation_status" and c["status"] not in S.RESERVATION_STATUSES:
        return "invalid_status"
    return None


def replay(tables, commands):
    """Verdicts {seq: (verdict, rows_changed)} and the tables afterwards, one request after another.

    Ids that are left open are tuples here, which no request can name.
    """
    users, rooms, seats, reservations, violations = ({r["id"]: dict(r) for r in tables[t]} for t in TABLES)
    by_lower = {i.lower(): r for i, r in reservations.items()}
    verdicts = {}
    for c in sorted(commands, key=lambda c: (c["ts"], c["seq"])):
        route, path = c["route"], c["path_id"]
        new = lambda place=0: c["seq"] + place if c["numbered"] else ("open", c["seq"], place)
        refused, changed = _refusal(c), 1
        patch = lambda row, fields, c=c: row.update({k: c[f] for k, f in fields.items() if c[f] is not None})
        held = lambda name, by=None: any(u["username"] == name and i != by for i, u in users.items())
        if refused:
            pass
        elif route == "create_user":
            if held(c["username"]):
                refused = "duplicate"
            else:
                users[new()] = {k: c[k] for k in ("username", "role", "department", "email")} | {"password": None}
        elif route == "patch_user":
            refused = "not_found" if path not in users else "duplicate" if held(c["username"], path) else None
            if not refused:
                patch(users[path], {k: k for k in ("username", "password", "role", "department", "email")})
        elif route == "patch_profile":
            refused = None if c["actor_id"] in users else "not_found"
            if not refused:
                patch(users[c["actor_id"]], {"email": "email", "password": "password"})
        elif route == "delete_user":
            refused = "absent" if path not in users else "referenced" if any(
                r["user_id"] == path for t in (reservations, violations) for r in t.values()) else None
            if not refused:
                del users[path]
        elif route == "create_room":
            rooms[new()] = {"name": c["name"], "department": c["department"], "is_active": False}
        elif route == "patch_room":
            refused = None if path in rooms else "not_found"
            if not refused:
                patch(rooms[path], {k: k for k in ("name", "department", "is_active")})
        elif route == "delete_room":
            refused = "absent" if path not in rooms else "referenced" if any(s["room_id"] == path for s in seats.values()) else None
            if not refused:
                del rooms[path]
        elif route in ("create_seat", "seat_layout"):
            refused = None if c["room_id"] in rooms else "room_not_found"
            asked = c["seats"] if route == "seat_layout" else [c]
            if not refused:
                changed = len(asked)
                for place, s in enumerate(asked):
                    seats[new(place)] = {"room_id": c["room_id"], "number": s["seat_num"], "has_socket": bool(s["has_socket"]),
                                         "is_available": bool(s["is_available"])}
        elif route == "patch_seat":
            refused = None if path in seats else "not_found"
            if not refused:
                patch(seats[path], {"number": "seat_num", "has_socket": "has_socket", "is_available": "is_available"})
        elif route == "overwrite_seats":
            named = {s["id"]: s for s in c["seats"] or [] if s["id"] in seats}
            changed = len(named)
            for i, s in named.items():
                seats[i].update(number=s["seat_num"] or "", has_socket=bool(s["has_socket"]), is_available=bool(s["is_available"]))
        elif route == "delete_seat":
            refused = "absent" if path not in seats else "referenced" if any(r["seat_id"] == path for r in reservations.values()) else None
            if not refused:
                del seats[path]
        elif route == "create_violation":
            refused = ("user_not_found" if c["user_id"] not in users else
                       "reservation_not_found" if c["reservation_id"].lower() not in by_lower else None)
            if not refused:
                violations[new()] = {"user_id": c["user_id"], "reservation_id": c["reservation_id"].lower(), "reason": "未填写"}
        elif route == "set_violation_reason":
            refused = None if path in violations else "not_found"
            if not refused:
                violations[path]["reason"] = c["reason"]
        elif route == "set_reservation_status":
            row = by_lower.get(c["target_id"].lower())
            refused = None if row else "not_found"
            if row:
                row.update(status=c["status"], checkin_time=c["ts"])
        verdicts[c["seq"]] = (refused or "applied", 0 if refused else changed)
    return verdicts, dict(zip(TABLES, (users, rooms, seats, reservations, violations)))


#: Columns that a model row has in common with the table's; others are digests, codes and times.
COMPARED = {"users": ("username", "role", "department", "email"), "rooms": ("name", "department", "is_active"),
            "seats": ("room_id", "number", "has_socket", "is_available"), "reservations": ("user_id", "status", "checkin_time"),
            "violations": ("user_id", "reservation_id", "reason")}


def _assert_equal(changes, tables):
    commands = [r.asDict(recursive=True) for r in changes.commands.collect()]
    verdicts, after = replay(tables, commands)
    got = {r.seq: (r.verdict, r.rows_changed) for r in changes.verdicts.collect()}
    assert got == verdicts
    for name, table in changes.next_tables.items():
        rows = table.collect()
        known = {r.id: tuple(r[c] for c in COMPARED[name]) for r in rows if r.id in after[name]}
        left_open = sorted(tuple(r[c] for c in COMPARED[name]) for r in rows if r.id not in after[name])
        assert known == {i: tuple(r[c] for c in COMPARED[name]) for i, r in after[name].items() if not isinstance(i, tuple)}
        assert left_open == sorted(tuple(r[c] for c in COMPARED[name]) for i, r in after[name].items() if isinstance(i, tuple))
        assert len({r.id for r in rows}) == len(rows)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_both_logs_equal_the_model(spark, scale):
    root = data_dir(scale)
    _assert_equal(admin.ordered_changes(spark, root), {t: pq.read_table(f"{root}/{t}.parquet").to_pylist() for t in TABLES})


def _made_up_requests(rng, n):
    """Requests over a handful of rows, so that nearly every one meets an earlier one."""
    ids = [1, 2, 3, 4] + [1000 * i for i in range(1, n)]
    reservation = "00000000-0000-4000-8000-00000000000%d"
    for i in range(1, n):
        near = rng.choice(ids[:4] + ids[max(4, i - 12):i + 4])
        user = {"username": rng.choice("abcdef"), "password": "secret!", "role": "student", "department": "d", "email": "a@b.c"}
        seat = {"seat_num": rng.choice(["A", "B"]), "has_socket": rng.choice([True, None])}
        route, body = rng.choice([
            ("create_user", user), ("patch_user", {"username": rng.choice("abcdef")}), ("patch_user", {"email": "n@b.c"}),
            ("delete_user", None), ("patch_profile", {"email": "p@b.c"}), ("delete_user", None),
            ("create_room", {"name": "r", "department": "d", "open_time": "2024-01-01T08:00:00Z", "close_time": "2024-01-01T18:00:00Z"}),
            ("patch_room", {"is_active": True}), ("delete_room", None), ("delete_room", None), ("create_seat", {"room_id": near, **seat}),
            ("seat_layout", {"room_id": near, "seats": [seat, seat]}), ("patch_seat", {"is_available": True}), ("delete_seat", None),
            ("delete_seat", None), ("overwrite_seats", {"seats": [{"id": near, **seat}, {"id": near + 1}, {"id": near, "seat_num": "C"}]}),
            ("create_violation", {"user_id": near, "reservation_id": reservation % rng.randint(1, 3)}),
            ("set_violation_reason", {"reason": "late"})])
        yield (i * 1000, EPOCH + dt.timedelta(seconds=i // 3), near, route, str(near), body and json.dumps(body))


@pytest.mark.parametrize("seed", range(3))
def test_interleaved_requests_equal_the_model(spark, seed):
    rng = random.Random(seed)
    stored = {
        "users": [(i, name, "x", "student", "d", "e@f.g", EPOCH) for i, name in ((1, "a"), (2, "b"), (3, "c"), (4, "z"))],
        "rooms": [(i, "room", "d", 0, 1, "", "", True) for i in (1, 2, 3)],
        "seats": [(1, 1, "S", True, True), (2, 1, "S", True, True), (3, 2, "S", False, True)],
        "reservations": [("00000000-0000-4000-8000-000000000001", 1, 1, EPOCH, EPOCH, "reserved", EPOCH, EPOCH),
                         ("00000000-0000-4000-8000-000000000002", 1, 1, EPOCH, EPOCH, "reserved", EPOCH, EPOCH)],
        "violations": [(1, 2, "00000000-0000-4000-8000-000000000001", "r", "unresolved", EPOCH)]}
    tables = {t: spark.createDataFrame(stored[t], S.TABLES[t]) for t in TABLES}
    log = spark.createDataFrame(list(_made_up_requests(rng, 400)), S.TABLES["admin_sessions"])
    commands = decode_admin_requests(log).selectExpr("*", "seq % 5000 <> 0 AS numbered")
    _assert_equal(OrderedChanges(tables, commands, "pepper", "secret"),
                  {t: [r.asDict() for r in tables[t].collect()] for t in TABLES})


def test_a_name_given_up_can_be_taken(spark):
    users = spark.createDataFrame([(i, name, "x", "student", "d", "e@f.g", EPOCH) for i, name in ((1, "a"), (2, "b"))], S.TABLES["users"])
    moves = [(1, "b"), (1, "c"), (2, "a"), (1, "a"), (1, "b"), (2, "a"), (3, "x")]
    log = spark.createDataFrame([(i, EPOCH, 1, "patch_user", str(who), json.dumps({"username": name}))
                                 for i, (who, name) in enumerate(moves)], S.TABLES["admin_requests"])
    outcome = patch_users(users, commands_for(decode_admin_requests(log), "patch_user"))
    assert [v.verdict for v in outcome.verdicts.orderBy("seq").collect()] == [
        "duplicate", "updated", "updated", "duplicate", "updated", "updated", "not_found"]
    assert sorted((u.id, u.username) for u in outcome.change.table.collect()) == [(1, "b"), (2, "a")]


def test_renames_alone_equal_the_model(spark):
    for scale in ("sf0.001", "odd"):
        root = data_dir(scale)
        tables = {t: pq.read_table(f"{root}/{t}.parquet").to_pylist() for t in TABLES}
        log = decode_admin_requests(spark.read.parquet(f"{root}/admin_requests.parquet"))
        commands = [r.asDict(recursive=True) | {"numbered": False} for r in commands_for(log, "patch_user").collect()]
        verdicts, after = replay(tables, commands)
        changed = {c["path_id"] for c in commands if verdicts[c["seq"]][0] == "applied"}
        assert {r.id: r[1:] for r in admin.patch_users(spark, root).collect()} == {
            i: tuple(after["users"][i][c] for c in COMPARED["users"]) for i in changed}


def _usage(tables):
    rows = {i: [0, 0, 0] for i in tables["rooms"]}
    for seat in tables["seats"].values():
        if seat["room_id"] in rows:
            for k, held in enumerate((seat["is_available"], not seat["is_available"], seat["has_socket"])):
                rows[seat["room_id"]][k] += held
    return rows


def test_room_figures_by_day_equal_recounts(spark, scratch_dir):
    root = data_dir("sf0.001")
    tables = {t: pq.read_table(f"{root}/{t}.parquet").to_pylist() for t in TABLES}
    commands = [r.asDict(recursive=True) for r in admin.ordered_changes(spark, root).commands.collect()]
    day = lambda c: (c["ts"] + dt.timedelta(hours=8)).date()
    before, expected = _usage(replay(tables, [])[1]), set()
    for d in sorted(set(map(day, commands))):
        now = _usage(replay(tables, [c for c in commands if day(c) <= d])[1])
        expected |= {(room, d, *now.get(room, [0, 0, 0])) for room in before.keys() | now.keys()
                     if now.get(room, [0, 0, 0]) != before.get(room, [0, 0, 0])}
        before = now
    admin.run_room_usage_history(spark, root, scratch_dir + "/usage")
    assert {tuple(r) for r in spark.read.parquet(scratch_dir + "/usage/history").collect()} == expected
    report = {r.id: list(r[2:]) for r in spark.read.parquet(scratch_dir + "/usage/room_usage").collect()}
    assert {i: f for i, f in before.items() if not isinstance(i, tuple)}.items() <= report.items() and len(report) == len(before)


def test_a_copy_is_rewritten_only_where_rows_changed(spark, scratch_dir):
    path = scratch_dir + "/copy"
    table = spark.createDataFrame([(i, "a", i % 2) for i in range(200)], "id bigint, name string, part int")
    write_buckets(table, path, 16)
    files = lambda: {f for f in glob.glob(path + "/bucket=*/*.parquet")}
    first = files()
    after = table.filter("id <> 7").selectExpr("id", "IF(id = 9, 'b', name) AS name", "part").unionByName(
        spark.createDataFrame([(500, None, None)], table.schema))
    got = {tuple(r)[:2] + (tuple(r[2]),) for r in update_buckets(after, path, 16).collect()}
    assert got == {(7, "deleted", ()), (9, "updated", ("name",)), (500, "inserted", ())}
    assert len(first - files()) <= 3 and sorted(read_buckets(spark, path).collect()) == sorted(after.collect())
    second = files()
    assert update_buckets(after, path, 16).count() == 0 and files() == second
    # A bucket may lose all its rows.
    update_buckets(after.filter("id = 9"), path, 16)
    assert [r.id for r in read_buckets(spark, path).collect()] == [9]


def test_changes_lead_from_the_stored_to_the_next_tables(spark, scratch_dir):
    root = data_dir("sf0.001")
    tables = {t: pq.read_table(f"{root}/{t}.parquet").to_pylist() for t in TABLES}
    after = replay(tables, [r.asDict(recursive=True) for r in admin.ordered_changes(spark, root).commands.collect()])[1]
    rows = admin.sync_changed_rows(spark, root).collect()
    for name in TABLES:
        stored = {r["id"] for r in tables[name]}
        here = [r for r in rows if r.table_name == name]
        assert {r.row_id for r in here if r.change == "deleted"} == {str(i) for i in stored - after[name].keys()}
        assert sorted(r.row_id or "" for r in here if r.change == "inserted") == sorted(
            "" if isinstance(i, tuple) else str(i) for i in after[name].keys() - stored)
        known = {r.row_id: set(r.changed_columns) for r in here if r.change == "updated"}
        for old in tables[name]:
            new = after[name].get(old["id"])
            differs = {c for c in COMPARED[name] if new and old[c] != new[c]}
            assert known.get(str(old["id"]), set()) & set(COMPARED[name]) == differs
    admin.run_sync_changed_rows(spark, root, scratch_dir + "/copies")
    admin.run_sync_changed_rows(spark, root, scratch_dir + "/copies")
    runs = [spark.read.parquet(p).count() for p in sorted(glob.glob(scratch_dir + "/copies/changes/*"))]
    assert runs == [len(rows), 0]


def test_stored_rows_are_sought_by_hash_and_never_sorted(spark):
    tables = {t: spark.createDataFrame([], S.TABLES[t]) for t in TABLES} | {"reservations": spark.createDataFrame(
        [(f"00000000-0000-4000-8000-{i:012d}", i % 3, 7, EPOCH, EPOCH, "reserved", EPOCH, EPOCH) for i in range(300)],
        S.TABLES["reservations"]), "users": spark.createDataFrame(
        [(i, str(i), "x", "student", "d", "e@f.g", EPOCH) for i in range(1, 6)], S.TABLES["users"])}
    log = spark.createDataFrame([(i, EPOCH, 1, "delete_user", str(i), None) for i in range(1, 6)], S.TABLES["admin_requests"])
    changes = OrderedChanges(tables, decode_admin_requests(log).selectExpr("*", "true AS numbered"), "pepper", "secret")
    assert sorted(r.id for r in changes._user_ends.collect()) == [3, 4, 5]
    plan = changes._user_ends._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ShuffledHashJoin") >= 2 and "LeftSemi, BuildRight" in plan


def test_stored_rows_are_not_sorted_to_judge_requests(spark, monkeypatch):
    changes = admin.ordered_changes(spark, data_dir("sf0.001"))
    plans, cut = [], ordered_changes.cut_lineage
    monkeypatch.setattr(ordered_changes, "cut_lineage",
                        lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or cut(df))
    assert changes.judged.count() == changes.commands.count()
    assert re.search(r"ShuffledHashJoin \[table#\d+, id#", plans[-1])
    assert not re.search(r"SortMergeJoin \[table#\d+, id#", plans[-1])
