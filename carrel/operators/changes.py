"""Bulk changes from administrative requests: inserts, partial updates, deletes.

Commands are decoded administrative requests of one route (see
``carrel.sources.admin_requests``), decided in ``(ts, seq)`` order, each
"after all earlier ones". Field checks never depend on order, so each
operator first computes every order-free verdict with column expressions and
then resolves the order-dependent part with aggregations over the few keys
involved (the earliest accepted command per username or per id), never with
a row-at-a-time loop.

A patch only replaces the fields present in the body. Several accepted
patches of one row apply in order, so the last present value per field
wins: ``max_by(value, (ts, seq))`` over the rows where the value is present.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions import rules as R
from carrel.functions.ids import six_digit_code, with_new_ids
from carrel.functions.timefmt import rfc3339_to_utc, seconds_of_day, wall_time
from carrel.operators import usernames
from carrel.operators.change import Change


@dataclass
class Outcome:
    """Per-command verdicts of a change, and the change itself."""

    verdicts: DataFrame
    change: Change


def _order() -> Column:
    return F.struct("ts", "seq")


def _latest(value: str) -> Column:
    """The value of the latest command (by ts, seq) among those where it is present."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), _order()))


def _rfc3339_ok(c: Column) -> Column:
    return rfc3339_to_utc(c).isNotNull()


def _user_field_checks(present_only: bool) -> list[tuple[str, Column]]:
    """The account field rules; with ``present_only`` an absent field passes."""
    def rule(name: str, col: str, ok: Column) -> tuple[str, Column]:
        failed = ~ok
        if present_only:
            failed = F.col(col).isNotNull() & failed
        return name, failed
    return [
        rule("invalid_username", "username", R.non_empty_within(F.col("username"), R.MAX_USERNAME)),
        rule("invalid_password", "password", R.password_ok(F.col("password"))),
        rule("invalid_role", "role", R.role_ok(F.col("role"))),
        rule("invalid_department", "department",
             R.non_empty_within(F.col("department"), R.MAX_DEPARTMENT)),
        rule("invalid_email", "email", R.email_ok(F.col("email"))),
    ]


def field_checks(route: str) -> list[tuple[str, Column]]:
    """The checks of a route that need only the request itself, in order: verdict and failing condition."""
    def too_long(c: str, limit: int) -> Column:
        return F.col(c).isNotNull() & ~R.non_empty_within(F.col(c), limit)

    def no_time(c: str) -> Column:
        return ~F.coalesce(_rfc3339_ok(F.col(c)), F.lit(False))

    bad_path = ("invalid_id", F.col("path_id").isNull() | (F.col("path_id") < 1))
    bad_room = ("invalid_room_id", F.col("room_id").isNull() | (F.col("room_id") < 1))
    number = F.col("seat_num")
    return {
        "create_user": lambda: _user_field_checks(present_only=False),
        "patch_user": lambda: [bad_path, *_user_field_checks(present_only=True)],
        "patch_profile": lambda: [check for check in _user_field_checks(present_only=True)
                                  if check[0] in ("invalid_password", "invalid_email")],
        "create_room": lambda: [
            ("invalid_name", ~R.non_empty_within(F.col("name"), R.MAX_ROOM_NAME)),
            ("invalid_department", ~R.non_empty_within(F.col("department"), R.MAX_DEPARTMENT)),
            ("invalid_open_time", no_time("open_time")), ("invalid_close_time", no_time("close_time"))],
        "patch_room": lambda: [
            bad_path, ("invalid_name", too_long("name", R.MAX_ROOM_NAME)),
            ("invalid_department", too_long("department", R.MAX_DEPARTMENT)),
            ("invalid_open_time", F.col("open_time").isNotNull() & no_time("open_time")),
            ("invalid_close_time", F.col("close_time").isNotNull() & no_time("close_time"))],
        "create_seat": lambda: [bad_room, ("invalid_number", ~R.non_empty_within(number, R.MAX_SEAT_NUMBER))],
        "seat_layout": lambda: [
            bad_room, ("invalid_seats", F.col("seats").isNull() | (F.size("seats") < 1)),
            ("invalid_number", F.exists("seats", lambda e: ~R.non_empty_within(e["seat_num"], R.MAX_SEAT_NUMBER)))],
        "patch_seat": lambda: [bad_path, ("invalid_number", too_long("seat_num", R.MAX_SEAT_NUMBER))],
        "overwrite_seats": lambda: [("invalid_number", F.exists("seats", lambda e: F.coalesce(
            F.length(e["seat_num"]) > R.MAX_SEAT_NUMBER, F.lit(False))))],
        "create_violation": lambda: [
            ("invalid_user_id", F.col("user_id").isNull() | (F.col("user_id") < 1)),
            ("invalid_reservation_id", ~R.is_uuid(F.col("reservation_id")))],
        "set_violation_reason": lambda: [
            bad_path, ("invalid_reason", ~R.non_empty_within(F.col("reason"), R.MAX_SUBMITTED_REASON))],
        "set_reservation_status": lambda: [
            ("invalid_id", ~R.is_uuid(F.col("target_id"))), ("invalid_status", ~R.reservation_status_ok(F.col("status")))],
    }.get(route, lambda: [bad_path])()


def password_digest(password: Column, username: Column, pepper: str) -> Column:
    """One-way digest of a plain-text password, salted with the username and a secret."""
    return F.sha2(F.concat_ws("\u0000", F.lit(pepper), username, password), 256)


def _first_wins(df: DataFrame, key: str, passing: str, later: str) -> DataFrame:
    """Rows with verdict ``passing``: the earliest per ``key`` keeps it, later ones get ``later``."""
    first = (df.filter(F.col("verdict") == passing).groupBy(key)
             .agg(F.min(_order()).alias("_first")))
    return (df.join(first, key, "left")
            .withColumn("verdict", F.when((F.col("verdict") == passing)
                                          & (_order() != F.col("_first")), F.lit(later))
                        .otherwise(F.col("verdict")))
            .drop("_first"))


# ------------------------------------------------------------------ inserts


def _insert_users(users: DataFrame, cmds: DataFrame, taken: str, ok: str,
                  pepper: str) -> Outcome:
    checks = field_checks("create_user")
    stored = users.select("username").distinct().withColumn("_stored", F.lit(True))
    judged = (cmds.join(stored, "username", "left")
              .withColumn("verdict", R.first_failure(checks + [("_taken", F.col("_stored"))], ok))
              .withColumn("verdict", F.when(F.col("verdict") == "_taken", F.lit(taken))
                          .otherwise(F.col("verdict"))))
    judged = _first_wins(judged, "username", ok, taken)
    created = with_new_ids(judged.filter(F.col("verdict") == ok), users, ["ts", "seq"], "user_id")
    rows = created.select(
        F.col("user_id").alias("id"), "username",
        password_digest(F.col("password"), F.col("username"), pepper).alias("password"),
        "role", "department", "email", F.col("ts").alias("created_at"))
    verdicts = (judged.filter(F.col("verdict") != ok).withColumn("user_id", F.lit(None).cast("bigint"))
                .select("seq", "ts", "verdict", "user_id")
                .unionByName(created.select("seq", "ts", "verdict", "user_id")))
    return Outcome(verdicts, Change(users.unionByName(rows), rows.drop("password"),
                                    verdicts.filter(F.col("verdict") != ok)))


def create_users(users: DataFrame, cmds: DataFrame, pepper: str) -> Outcome:
    """Create accounts; refuse invalid fields and taken usernames (exact, case-sensitive).

    Passwords are stored only as salted one-way digests and never output.
    """
    return _insert_users(users, cmds, "duplicate", "created", pepper)


def ensure_users(users: DataFrame, cmds: DataFrame, pepper: str) -> Outcome:
    """Insert only accounts whose usernames are absent; a rerun inserts nothing."""
    return _insert_users(users, cmds, "exists", "inserted", pepper)


def create_rooms(rooms: DataFrame, cmds: DataFrame, code_secret: str) -> Outcome:
    """Create rooms, inactive, with a six-digit code and the QR placeholder.

    Opening hours are the wall-clock time of day of RFC 3339 texts, ignoring
    their offsets, as seconds after midnight.
    """
    verdict = R.first_failure(field_checks("create_room"), "created")
    judged = cmds.withColumn("verdict", verdict).withColumnsRenamed(
        {"open_time": "_open_text", "close_time": "_close_text"})
    created = with_new_ids(judged.filter(F.col("verdict") == "created"), rooms, ["ts", "seq"],
                           "room_id")
    created = (created.withColumn("open_time", seconds_of_day(wall_time(F.col("_open_text"))))
               .withColumn("close_time", seconds_of_day(wall_time(F.col("_close_text")))))
    rows = created.select(
        F.col("room_id").alias("id"), "name", "department", "open_time", "close_time",
        six_digit_code(code_secret, F.col("room_id"), F.col("seq")).alias("code"),
        F.lit(S.QR_PLACEHOLDER).alias("qr_code"), F.lit(False).alias("is_active"))
    refused = (judged.filter(F.col("verdict") != "created")
               .select("seq", "ts", "verdict", F.lit(None).cast("int").alias("open_time"),
                       F.lit(None).cast("int").alias("close_time"),
                       F.lit(None).cast("bigint").alias("room_id")))
    verdicts = refused.unionByName(created.select("seq", "ts", "verdict", "open_time", "close_time",
                                                  "room_id"))
    return Outcome(verdicts, Change(rooms.unionByName(rows), rows, refused))


def create_seats(seats: DataFrame, rooms: DataFrame, cmds: DataFrame) -> Outcome:
    """Create single seats in existing rooms; omitted flags are false."""
    known = rooms.select(F.col("id").alias("room_id"), F.lit(True).alias("_room"))
    verdict = R.first_failure(field_checks("create_seat") + [("room_not_found", F.col("_room").isNull())], "created")
    judged = cmds.join(known, "room_id", "left").withColumn("verdict", verdict)
    created = with_new_ids(judged.filter(F.col("verdict") == "created"), seats, ["ts", "seq"],
                           "seat_id")
    created = (created.withColumn("has_socket", F.coalesce(F.col("has_socket"), F.lit(False)))
               .withColumn("is_available", F.coalesce(F.col("is_available"), F.lit(False))))
    rows = created.select(F.col("seat_id").alias("id"), "room_id", F.col("seat_num").alias("number"),
                          "has_socket", "is_available")
    refused = judged.filter(F.col("verdict") != "created").select(
        "seq", "ts", "verdict", F.lit(None).cast("boolean").alias("has_socket"),
        F.lit(None).cast("boolean").alias("is_available"), F.lit(None).cast("bigint").alias("seat_id"))
    verdicts = refused.unionByName(created.select("seq", "ts", "verdict", "has_socket",
                                                  "is_available", "seat_id"))
    return Outcome(verdicts, Change(seats.unionByName(rows), rows, refused))


def create_seat_layouts(seats: DataFrame, rooms: DataFrame, cmds: DataFrame) -> Outcome:
    """Expand each room's seat list into seats; one bad element refuses the whole list."""
    known = rooms.select(F.col("id").alias("room_id"), F.lit(True).alias("_room"))
    verdict = R.first_failure(field_checks("seat_layout") + [("room_not_found", F.col("_room").isNull())], "created")
    judged = cmds.join(known, "room_id", "left").withColumn("verdict", verdict)
    verdicts = judged.select("seq", "ts", "verdict",
                             F.when(F.col("verdict") == "created", F.size("seats"))
                             .otherwise(F.lit(0)).cast("int").alias("seats_added"))
    elements = (judged.filter(F.col("verdict") == "created")
                .select("seq", "ts", "room_id", F.posexplode("seats").alias("_pos", "_e")))
    created = with_new_ids(elements, seats, ["ts", "seq", "_pos"], "seat_id")
    rows = created.select(F.col("seat_id").alias("id"), "room_id",
                          F.col("_e.seat_num").alias("number"),
                          F.coalesce(F.col("_e.has_socket"), F.lit(False)).alias("has_socket"),
                          F.coalesce(F.col("_e.is_available"), F.lit(False)).alias("is_available"))
    return Outcome(verdicts, Change(seats.unionByName(rows), rows,
                                    verdicts.filter(F.col("verdict") != "created")))


def create_violations(violations: DataFrame, users: DataFrame, reservations: DataFrame,
                      cmds: DataFrame) -> Outcome:
    """Record violations; both the user and the reservation must exist (not necessarily paired)."""
    known_users = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_user"))
    known_res = reservations.select(F.lower(F.col("id")).alias("_rid"), F.lit(True).alias("_res"))
    verdict = R.first_failure(field_checks("create_violation") + [
        ("user_not_found", F.col("_user").isNull()), ("reservation_not_found", F.col("_res").isNull())], "created")
    judged = (cmds.withColumn("_rid", F.lower(F.col("reservation_id")))
              .join(known_users, "user_id", "left").join(known_res, "_rid", "left")
              .withColumn("verdict", verdict))
    created = with_new_ids(judged.filter(F.col("verdict") == "created"), violations,
                           ["ts", "seq"], "violation_id")
    rows = created.select(F.col("violation_id").alias("id"), "user_id",
                          F.col("_rid").alias("reservation_id"),
                          F.lit(S.REASON_DEFAULT).alias("reason"),
                          F.lit("unresolved").alias("status"), F.col("ts").alias("created_at"))
    refused = judged.filter(F.col("verdict") != "created").select(
        "seq", "ts", "verdict", F.lit(None).cast("bigint").alias("violation_id"))
    verdicts = refused.unionByName(created.select("seq", "ts", "verdict", "violation_id"))
    return Outcome(verdicts, Change(violations.unionByName(rows), rows, refused))


# ------------------------------------------------------------------ patches


def apply_patches(table: DataFrame, accepted: DataFrame, fields: dict[str, str],
                   key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Fold accepted patches into ``table``: last present value per field wins.

    ``fields`` maps table columns to command columns. Returns the next
    snapshot and the changed rows (final values).
    """
    latest = accepted.groupBy(F.col("_target").alias(key)).agg(
        *[_latest(src).alias(f"_new_{col}") for col, src in fields.items()])
    merged = table.join(latest.withColumn("_changed", F.lit(True)), key, "left")
    for col in fields:
        merged = merged.withColumn(col, F.coalesce(F.col(f"_new_{col}"), F.col(col)))
    snapshot = merged.select(*table.columns)
    changed = merged.filter(F.col("_changed")).select(*table.columns)
    return snapshot, changed


def _patch(table: DataFrame, cmds: DataFrame, checks: list[tuple[str, Column]],
           fields: dict[str, str], ok: str = "updated") -> tuple[DataFrame, DataFrame, DataFrame]:
    known = table.select(F.col("id").alias("_target"), F.lit(True).alias("_found"))
    judged = (cmds.join(known, "_target", "left")
              .withColumn("verdict", R.first_failure(
                  checks + [("not_found", F.col("_found").isNull())], ok)))
    snapshot, changed = apply_patches(table, judged.filter(F.col("verdict") == ok), fields)
    return judged, snapshot, changed


def patch_users(users: DataFrame, cmds: DataFrame) -> Outcome:
    """Partial updates of accounts; a username must be free at that moment.

    Users may send their own username again, and one that was given up can be taken. Passwords are
    stored as given and never output.
    """
    cmds = cmds.withColumn("_target", F.col("path_id"))
    known = users.select(F.col("id").alias("_target"), F.lit(True).alias("_found"))
    judged = (cmds.join(known, "_target", "left")
              .withColumn("verdict", R.first_failure(
                  field_checks("patch_user") + [("not_found", F.col("_found").isNull())], "updated")))
    claims = judged.filter((F.col("verdict") == "updated") & F.col("username").isNotNull()).select(
        "ts", "seq", F.lit(usernames.MOVE).alias("kind"), F.col("_target").alias("holder"), "username")
    taken = usernames.decide(users, claims).filter("NOT granted").select("seq", F.lit("duplicate").alias("_taken"))
    judged = judged.join(taken, "seq", "left").withColumn("verdict", F.coalesce("_taken", "verdict"))
    fields = {c: c for c in ("username", "password", "role", "department", "email")}
    snapshot, changed = apply_patches(users, judged.filter(F.col("verdict") == "updated"), fields)
    verdicts = judged.select("seq", "ts", F.col("_target").alias("id"), "verdict")
    return Outcome(verdicts, Change(snapshot, changed.drop("password", "created_at"),
                                    verdicts.filter(F.col("verdict") != "updated")))


def patch_profiles(users: DataFrame, cmds: DataFrame) -> Outcome:
    """The actor's own password and email; other fields are ignored."""
    cmds = cmds.withColumn("_target", F.col("actor_id"))
    judged, snapshot, changed = _patch(users, cmds, field_checks("patch_profile"),
                                       {"password": "password", "email": "email"})
    verdicts = judged.select("seq", "ts", F.col("_target").alias("id"), "verdict")
    return Outcome(verdicts, Change(snapshot, changed.select("id", "email"),
                                    verdicts.filter(F.col("verdict") != "updated")))


def patch_rooms(rooms: DataFrame, cmds: DataFrame) -> Outcome:
    """Partial updates of all non-key room columns."""
    cmds = (cmds.withColumn("_target", F.col("path_id"))
            .withColumn("_open", seconds_of_day(wall_time(F.col("open_time"))))
            .withColumn("_close", seconds_of_day(wall_time(F.col("close_time")))))
    fields = {"name": "name", "department": "department", "open_time": "_open",
              "close_time": "_close", "code": "code", "qr_code": "qr_code", "is_active": "is_active"}
    judged, snapshot, changed = _patch(rooms, cmds, field_checks("patch_room"), fields)
    verdicts = judged.select("seq", "ts", F.col("_target").alias("id"), "verdict")
    return Outcome(verdicts, Change(snapshot, changed,
                                    verdicts.filter(F.col("verdict") != "updated")))


def patch_seats(seats: DataFrame, cmds: DataFrame) -> Outcome:
    """Partial updates of a seat's number and flags; its room never changes."""
    cmds = cmds.withColumn("_target", F.col("path_id"))
    fields = {"number": "seat_num", "has_socket": "has_socket", "is_available": "is_available"}
    judged, snapshot, changed = _patch(seats, cmds, field_checks("patch_seat"), fields)
    verdicts = judged.select("seq", "ts", F.col("_target").alias("id"), "verdict")
    return Outcome(verdicts, Change(snapshot, changed,
                                    verdicts.filter(F.col("verdict") != "updated")))


def overwrite_seats(seats: DataFrame, cmds: DataFrame) -> Outcome:
    """Overwrite number and both flags of many seats from submitted lists.

    A list is refused whole if any element's number is too long. Elements
    without an integer id, or naming an unknown seat, are skipped silently.
    Omitted values are '' and false. The last element by ``(ts, seq,
    position)`` wins for a seat named several times.
    """
    judged = cmds.withColumn("verdict", R.first_failure(field_checks("overwrite_seats"), "applied"))
    elements = (judged.filter(F.col("verdict") == "applied")
                .select("seq", "ts", F.posexplode("seats").alias("_pos", "_e"))
                .filter(F.col("_e._has_id")))
    last = (elements.groupBy(F.col("_e.id").alias("id"))
            .agg(F.max_by("_e", F.struct("ts", "seq", "_pos")).alias("_w")))
    merged = seats.join(last, "id", "left")
    hit = F.col("_w").isNotNull()
    snapshot = merged.select(
        "id", "room_id",
        F.when(hit, F.coalesce(F.col("_w.seat_num"), F.lit(""))).otherwise(F.col("number")).alias("number"),
        F.when(hit, F.coalesce(F.col("_w.has_socket"), F.lit(False))).otherwise(F.col("has_socket"))
        .alias("has_socket"),
        F.when(hit, F.coalesce(F.col("_w.is_available"), F.lit(False))).otherwise(F.col("is_available"))
        .alias("is_available"),
        hit.alias("_hit"))
    changed = snapshot.filter(F.col("_hit")).drop("_hit")
    verdicts = judged.select("seq", "ts", "verdict")
    return Outcome(verdicts, Change(snapshot.drop("_hit"), changed,
                                    verdicts.filter(F.col("verdict") != "applied")))


def set_violation_reasons(violations: DataFrame, cmds: DataFrame) -> Outcome:
    """Replace violation reasons (1 to 100 characters, kept as given); the last accepted wins."""
    cmds = cmds.withColumn("_target", F.col("path_id"))
    judged, snapshot, changed = _patch(violations, cmds, field_checks("set_violation_reason"), {"reason": "reason"})
    verdicts = judged.select("seq", "ts", F.col("_target").alias("id"), "verdict")
    return Outcome(verdicts, Change(snapshot, changed.select("id", "reason"),
                                    verdicts.filter(F.col("verdict") != "updated")))


def set_reservation_status(reservations: DataFrame, cmds: DataFrame) -> Outcome:
    """Set statuses with no state guard, stamping ``checkin_time = ts``; the last accepted wins."""
    cmds = cmds.withColumn("_target", F.lower(F.col("target_id"))).withColumn("_stamp", F.col("ts"))
    keyed = reservations.withColumn("_key", F.lower(F.col("id")))
    known = keyed.select(F.col("_key").alias("_target"), F.lit(True).alias("_found"))
    judged = (cmds.join(known, "_target", "left")
              .withColumn("verdict", R.first_failure(
                  field_checks("set_reservation_status") + [("not_found", F.col("_found").isNull())], "updated")))
    latest = (judged.filter(F.col("verdict") == "updated").groupBy(F.col("_target").alias("_key"))
              .agg(F.max_by(F.struct("status", "_stamp"), _order()).alias("_w")))
    merged = keyed.join(latest, "_key", "left")
    hit = F.col("_w").isNotNull()
    snapshot = merged.select(
        "id", "user_id", "seat_id", "start_time", "end_time",
        F.when(hit, F.col("_w.status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("_w._stamp")).otherwise(F.col("checkin_time")).alias("checkin_time"),
        "created_at", hit.alias("_hit"))
    changed = snapshot.filter(F.col("_hit")).select(F.lower(F.col("id")).alias("id"), "status",
                                                     "checkin_time")
    verdicts = judged.select("seq", "ts", F.col("_target").alias("id"), "verdict")
    return Outcome(verdicts, Change(snapshot.drop("_hit"), changed,
                                    verdicts.filter(F.col("verdict") != "updated")))


# ------------------------------------------------------------------ deletes


def _guarded_delete(table: DataFrame, cmds: DataFrame, references: DataFrame) -> Outcome:
    """Delete unless referenced; unknown or already deleted ids are ``absent`` no-ops.

    ``references`` holds one column ``_target`` of referenced ids. The
    earliest valid delete of an id deletes it; later ones find it absent.
    """
    cmds = cmds.withColumn("_target", F.col("path_id"))
    known = table.select(F.col("id").alias("_target"), F.lit(True).alias("_found"))
    used = references.distinct().withColumn("_used", F.lit(True))
    judged = (cmds.join(known, "_target", "left").join(used, "_target", "left")
              .withColumn("verdict", R.first_failure([
                  ("invalid_id", F.col("_target").isNull() | (F.col("_target") < 1)),
                  ("absent", F.col("_found").isNull()),
                  ("referenced", F.col("_used"))], "deleted")))
    judged = _first_wins(judged, "_target", "deleted", "absent")
    gone = judged.filter(F.col("verdict") == "deleted").select(F.col("_target").alias("id"))
    verdicts = judged.select("seq", "ts", F.col("_target").alias("id"), "verdict")
    return Outcome(verdicts, Change(table.join(gone, "id", "left_anti"), gone,
                                    verdicts.filter(F.col("verdict") != "deleted")))


def delete_users(users: DataFrame, reservations: DataFrame, violations: DataFrame,
                 cmds: DataFrame) -> Outcome:
    """Delete users no reservation or violation refers to."""
    refs = (reservations.select(F.col("user_id").alias("_target"))
            .unionByName(violations.select(F.col("user_id").alias("_target"))))
    return _guarded_delete(users, cmds, refs)


def delete_rooms(rooms: DataFrame, seats: DataFrame, cmds: DataFrame) -> Outcome:
    """Delete rooms no seat belongs to."""
    return _guarded_delete(rooms, cmds, seats.select(F.col("room_id").alias("_target")))


def delete_seats(seats: DataFrame, reservations: DataFrame, cmds: DataFrame) -> Outcome:
    """Delete seats no reservation refers to, whatever its status."""
    return _guarded_delete(seats, cmds, reservations.select(F.col("seat_id").alias("_target")))


__all__ = ["Outcome", "apply_patches", "field_checks", "create_users", "ensure_users", "create_rooms", "create_seats",
           "create_seat_layouts", "create_violations", "patch_users", "patch_profiles",
           "patch_rooms", "patch_seats", "overwrite_seats", "set_violation_reasons",
           "set_reservation_status", "delete_users", "delete_rooms", "delete_seats"]
