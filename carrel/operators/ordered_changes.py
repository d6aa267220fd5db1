"""Apply administrative requests of all kinds in one order, each to what all earlier ones left.

Replaying such a log one request at a time would need one task. But a request
depends on earlier ones only through a few facts: whether a row exists at that moment,
whether something refers to it, and whether a username is free. Ids are never used twice, so a row
exists from one request to another, its *life*, and lives follow from aggregates:

- a seat ends with the first deletion after its beginning, unless a reservation refers to it;
- a room ends with the first deletion that finds no seats in it, by a running count;
- a user ends with the first deletion that comes before any violation against them;
- usernames are decided in groups of linked requests (see ``usernames``).

Each of these may assume that the row began at all, so they do not wait for
each other. With all lives known, every request is judged by one join,
and a row's final values are the last accepted ones per field.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions import rules as R
from carrel.functions.ids import six_digit_code
from carrel.functions.timefmt import seconds_of_day, wall_time
from carrel.operators import usernames
from carrel.operators.changes import apply_patches, field_checks, password_digest
from carrel.operators.scan import Running, running
from carrel.session import cut_lineage
from carrel.sources.admin_requests import ROUTES

TABLES = S.STORED_TABLES
#: For each route, the table of the row it needs and the column that names it.
NEEDS = {
    "patch_user": ("users", "path_id"), "patch_profile": ("users", "actor_id"), "delete_user": ("users", "path_id"),
    "create_violation": ("users", "user_id"), "create_seat": ("rooms", "room_id"), "seat_layout": ("rooms", "room_id"),
    "patch_room": ("rooms", "path_id"), "delete_room": ("rooms", "path_id"), "patch_seat": ("seats", "path_id"),
    "delete_seat": ("seats", "path_id"), "set_violation_reason": ("violations", "path_id"),
}
MISSING = {"create_seat": "room_not_found", "seat_layout": "room_not_found", "create_violation": "user_not_found",
           "delete_user": "absent", "delete_room": "absent", "delete_seat": "absent"}
_ID_LIMIT = 1 << 61


def _at() -> Column:
    return F.struct("ts", "seq")


def _route(*names: str) -> Column:
    return F.col("route").isin(*names)


def _existing(at: str = "at") -> Column:
    """Whether a row lives when a request reaches it; the request that ends it still finds it."""
    return ((F.col("born").isNull() | (F.col("born") < F.col(at)))
            & (F.col("died").isNull() | (F.col("died") >= F.col(at))))


def _few(rows: DataFrame) -> DataFrame:
    """Rows that follow from requests: a join holds these by hash, while a stored table streams past them unsorted."""
    return rows.hint("shuffle_hash")


def _mentioned(rows: DataFrame, column: str, asked: DataFrame) -> DataFrame:
    """Those of the few ids ``asked (id)`` that ``rows`` have in ``column``.

    A large table streams past the ids asked for and is neither sorted nor held in memory.
    """
    return (rows.select(F.col(column).alias("id"))
            .join(_few(asked.select("id")), "id", "left_semi").distinct())


class OrderedChanges:
    """The outcome of all ``commands`` on five stored ``tables``.

    ``commands`` are decoded requests with distinct ``seq``. Where their column ``numbered`` is
    true, a row that the request creates has its seq as id, and the seats of a
    list have seq, seq + 1 and so on. Other created rows get ids that nothing else uses.
    """

    def __init__(self, tables: dict[str, DataFrame], commands: DataFrame, pepper: str, code_secret: str):
        self.tables, self._pepper, self._code_secret = tables, pepper, code_secret
        refusal = reduce(lambda c, route: c.when(_route(route), R.first_failure(field_checks(route), "")), ROUTES, F)
        self.commands = cut_lineage(commands.withColumn("at", _at()).withColumn(
            "refusal", F.when(F.col("verdict") == "malformed", "malformed").otherwise(refusal)))
        self._valid = self.commands.filter("refusal = ''")

    def _of(self, *routes: str) -> DataFrame:
        return self._valid.filter(_route(*routes))

    # -------------------------------------------------------------- lives

    @cached_property
    def _seats_asked(self) -> DataFrame:
        """One row per seat that a request would create."""
        single = F.array(F.struct(F.lit(None).cast("bigint").alias("id"), "seat_num", "has_socket", "is_available",
                                  F.lit(False).alias("_has_id")))
        return (self._of("create_seat", "seat_layout")
                .select("at", "ts", "seq", "numbered", "room_id", F.posexplode(
                    F.when(_route("seat_layout"), F.col("seats")).otherwise(single)).alias("place", "seat"))
                .withColumn("id", F.when(F.col("numbered"), F.col("seq") + F.col("place"))))

    def _begun(self, table: str, asked: DataFrame | None, *more: str) -> DataFrame:
        """The ids of stored rows, and of those that requests would create, with their beginning."""
        stored = self.tables[table].select("id", F.lit(None).cast(self.commands.schema["at"].dataType).alias("born"), *more)
        return stored if asked is None else stored.unionByName(
            asked.filter("id IS NOT NULL").select("id", F.col("at").alias("born"), *more))

    def _created(self, route: str) -> DataFrame:
        return self._of(route).withColumn("id", F.when(F.col("numbered"), F.col("seq")))

    def _deleted(self, route: str) -> DataFrame:
        return self._of(route).select(F.col("path_id").alias("id"), "at")

    @cached_property
    def _seat_ends(self) -> DataFrame:
        asks = self._deleted("delete_seat")
        return (_few(asks.join(_mentioned(self.tables["reservations"], "seat_id", asks), "id", "left_anti"))
                .join(self._begun("seats", self._seats_asked, "room_id"), "id").filter("born IS NULL OR born < at")
                .groupBy("id").agg(F.min("at").alias("died"), F.first("room_id").alias("room_id"), F.first("born").alias("born")))

    @cached_property
    def _room_ends(self) -> DataFrame:
        never = F.lit(None).cast(self.commands.schema["at"].dataType)
        changes = [
            self.tables["seats"].groupBy("room_id").agg(F.count("*").alias("change")).select(
                "room_id", never.alias("at"), never.alias("seat_born"), "change"),
            self._seats_asked.groupBy("room_id", "at").agg(F.count("*").alias("change")).select(
                "room_id", "at", F.col("at").alias("seat_born"), "change"),
            self._seat_ends.select("room_id", F.col("died").alias("at"), F.col("born").alias("seat_born"),
                                   F.lit(-1).cast("bigint").alias("change"))]
        asks = (_few(self._deleted("delete_room")).join(self._begun("rooms", self._created("create_room")), "id")
                .filter("born IS NULL OR born < at").withColumnRenamed("id", "room_id"))
        # Seats asked for before their room began were refused.
        events = (reduce(DataFrame.unionByName, changes).join(asks.select("room_id", "born").distinct(), "room_id")
                  .filter("born IS NULL OR seat_born IS NULL OR born < seat_born")
                  .select("room_id", "at", "change", F.lit(False).alias("asks"))
                  .unionByName(asks.select("room_id", "at", F.lit(0).cast("bigint").alias("change"), F.lit(True).alias("asks"))))
        counted = running(events, "room_id", ["at"], [Running("n_seats", "sum", F.col("change"))])
        return (counted.filter("asks AND n_seats = 0").groupBy(F.col("room_id").alias("id")).agg(F.min("at").alias("died")))

    @cached_property
    def _user_ends(self) -> DataFrame:
        asks = self._deleted("delete_user")
        for table in ("reservations", "violations"):
            asks = asks.join(_mentioned(self.tables[table], "user_id", asks), "id", "left_anti")
        accused = self._of("create_violation").join(self._with_reservation, "seq", "left_semi").select(
            F.col("user_id").alias("id"), "at", F.lit(True).alias("accuses"))
        first = lambda c: F.min(F.when(c, F.col("at")))
        return (_few(asks.withColumn("accuses", F.lit(False)).unionByName(accused))
                .join(self._begun("users", self._created("create_user")), "id").filter("born IS NULL OR born < at")
                .groupBy("id").agg(first(~F.col("accuses")).alias("died"), first(F.col("accuses")).alias("accused"))
                .filter("died IS NOT NULL AND (accused IS NULL OR died < accused)").select("id", "died"))

    @cached_property
    def _with_reservation(self) -> DataFrame:
        """The seq of each request that names a stored reservation. None are created or deleted here."""
        named = self._of("create_violation", "set_reservation_status").select("seq", F.lower(
            F.when(_route("create_violation"), F.col("reservation_id")).otherwise(F.col("target_id"))).alias("id"))
        stored = _mentioned(self.tables["reservations"].select(F.lower("id").alias("id")), "id", named)
        return cut_lineage(named.join(stored, "id", "left_semi").select("seq"))

    @cached_property
    def _names(self) -> DataFrame:
        """Which requests for a username are granted."""
        # An account whose id is left open counts as a negative number, which no request can name.
        asked = self._of("create_user", "patch_user").filter("username IS NOT NULL").select(
            "ts", "seq", F.when(_route("create_user"), usernames.CREATE).otherwise(usernames.MOVE).alias("kind"),
            F.when(_route("patch_user"), F.col("path_id")).when(F.col("numbered"), F.col("seq")).otherwise(-F.col("seq") - 1)
            .alias("holder"), "username")
        ended = self._user_ends.select("died.ts", "died.seq", F.lit(usernames.DELETE).alias("kind"), F.col("id").alias("holder"),
                                       F.lit(None).cast("string").alias("username"))
        return cut_lineage(usernames.decide(self.tables["users"], asked.unionByName(ended)))

    @cached_property
    def lives(self) -> DataFrame:
        """Every row's table and id, with the requests that began and ended it (null: none did)."""
        users = self._begun("users", self._created("create_user").join(self._names.filter("granted"), "seq", "left_semi"))
        users = users.join(_few(self._user_ends), "id", "left")
        rooms = self._begun("rooms", self._created("create_room")).join(_few(self._room_ends), "id", "left")
        host = lambda lives, key: lives.select(F.col("id").alias(key), "born", "died")
        seats_asked = _few(self._seats_asked).join(host(rooms, "room_id"), "room_id").filter(_existing()).drop("born", "died")
        seats = self._begun("seats", seats_asked).join(_few(self._seat_ends.select("id", "died")), "id", "left")
        accused = (_few(self._created("create_violation").join(self._with_reservation, "seq", "left_semi"))
                   .join(host(users, "user_id"), "user_id").filter(_existing()).drop("born", "died"))
        violations = self._begun("violations", accused).withColumn(
            "died", F.lit(None).cast(self.commands.schema["at"].dataType))
        return reduce(DataFrame.unionByName, [
            table.select(F.lit(name).alias("table"), "id", "born", "died")
            for name, table in (("users", users), ("rooms", rooms), ("seats", seats), ("violations", violations))])

    # ----------------------------------------------------------- verdicts

    @cached_property
    def overwritten(self) -> DataFrame:
        """The last element for each existing seat in each list of seats to overwrite."""
        elements = (self._of("overwrite_seats").select("at", "ts", "seq", F.posexplode("seats").alias("place", "seat"))
                    .filter("seat._has_id").groupBy("at", "ts", "seq", F.col("seat.id").alias("id"))
                    .agg(F.max_by("seat", "place").alias("seat")))
        return _few(elements).join(self.lives.filter(F.col("table") == "seats"), "id").filter(_existing()).drop("table", "born", "died")

    @cached_property
    def judged(self) -> DataFrame:
        """All requests with ``outcome`` (``applied``, or why not) and ``rows_changed``."""
        table = reduce(lambda c, item: c.when(_route(item[0]), F.lit(item[1][0])), NEEDS.items(), F)
        key = reduce(lambda c, item: c.when(_route(item[0]), F.col(item[1][1])), NEEDS.items(), F)
        asked = (self.commands.filter((F.col("refusal") == "") & table.isNotNull())
                 .select("seq", "at", table.alias("table"), key.alias("id")))
        found = (_few(asked).join(self.lives, ["table", "id"])
                 .select("seq", "died", _existing().alias("exists")))
        missing = reduce(lambda c, item: c.when(_route(item[0]), F.lit(item[1])), MISSING.items(), F).otherwise("not_found")
        deletes = _route("delete_user", "delete_room", "delete_seat")
        needs_reservation = _route("create_violation", "set_reservation_status")
        outcome = (F.when(F.col("refusal") != "", F.col("refusal"))
                   .when(table.isNotNull() & ~F.coalesce("exists", F.lit(False)), missing)
                   .when(deletes & ~F.col("died").eqNullSafe(F.col("at")), F.lit("referenced"))
                   .when(needs_reservation & F.col("has_reservation").isNull(), F.when(
                       _route("create_violation"), "reservation_not_found").otherwise("not_found"))
                   .when(~F.coalesce("granted", F.lit(True)), F.lit("duplicate")).otherwise("applied"))
        changed = (F.when(F.col("outcome") != "applied", 0).when(_route("seat_layout"), F.size("seats"))
                   .when(_route("overwrite_seats"), F.coalesce("n_overwritten", F.lit(0))).otherwise(1))
        n = self.overwritten.groupBy("seq").agg(F.count("*").alias("n_overwritten"))
        return cut_lineage(
            self.commands.join(found, "seq", "left")
            .join(self._with_reservation.withColumn("has_reservation", F.lit(True)), "seq", "left")
            .join(self._names, "seq", "left").join(n, "seq", "left")
            .withColumn("outcome", outcome).withColumn("rows_changed", changed.cast("bigint"))
            .drop("died", "exists", "granted", "has_reservation", "n_overwritten", "refusal"))

    @property
    def verdicts(self) -> DataFrame:
        """One row per request: seq, route, verdict and rows_changed."""
        return self.judged.select("seq", "route", F.col("outcome").alias("verdict"), "rows_changed")

    # ---------------------------------------------------------- snapshots

    @cached_property
    def last_known_id(self) -> int:
        """No table or request uses an id above this one, but for created rows whose ids are left open."""
        mentioned = self.commands.select(F.explode(F.concat(
            F.array("path_id", "actor_id", "user_id", "room_id", F.col("seq") + F.coalesce(F.size("seats"), F.lit(0))),
            F.coalesce("seats.id", F.array().cast("array<bigint>")))).alias("id"))
        ids = reduce(DataFrame.unionByName, [self.tables[t].select("id") for t in TABLES if t != "reservations"], mentioned)
        return ids.filter(F.col("id") < _ID_LIMIT).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]

    def _numbered(self, rows: DataFrame, place: Column) -> DataFrame:
        widest = self.commands.agg(F.coalesce(F.max(F.size("seats")), F.lit(1))).scalar()
        left_open = self.last_known_id + 1 + F.col("seq") * F.greatest(widest, F.lit(1)) + place
        return rows.withColumn("id", F.when(F.col("numbered"), F.col("seq") + place).otherwise(left_open))

    @cached_property
    def next_tables(self) -> dict[str, DataFrame]:
        """The five tables after the last request."""
        applied = self.judged.filter("outcome = 'applied'")
        of = lambda *routes: applied.filter(_route(*routes))
        patches = lambda *routes: of(*routes).withColumn("_target", F.col("path_id"))
        new = lambda route: self._numbered(of(route), F.lit(0))

        def after(name: str, created: DataFrame, accepted: DataFrame, fields: dict[str, str], deletes: str | None) -> DataFrame:
            rows = apply_patches(self.tables[name].unionByName(created), accepted, fields)[0]
            return rows if deletes is None else rows.join(of(deletes).select(F.col("path_id").alias("id")), "id", "left_anti")

        own = {c: F.when(_route("patch_user"), F.col(c)).alias(c) for c in ("username", "role", "department")}
        users = after(
            "users", new("create_user").select(
                "id", "username", password_digest(F.col("password"), F.col("username"), self._pepper).alias("password"),
                "role", "department", "email", F.col("ts").alias("created_at")),
            of("patch_user", "patch_profile").select(
                F.when(_route("patch_user"), F.col("path_id")).otherwise(F.col("actor_id")).alias("_target"), "ts", "seq",
                *own.values(), "password", "email"),
            {c: c for c in ("username", "password", "role", "department", "email")}, "delete_user")
        hours = {c: seconds_of_day(wall_time(F.col(c))) for c in ("open_time", "close_time")}
        rooms = after(
            "rooms", new("create_room").withColumns(hours).select(
                "id", "name", "department", "open_time", "close_time",
                six_digit_code(self._code_secret, F.col("id"), F.col("seq")).alias("code"),
                F.lit(S.QR_PLACEHOLDER).alias("qr_code"), F.lit(False).alias("is_active")),
            patches("patch_room").withColumns(hours),
            {c: c for c in ("name", "department", "open_time", "close_time", "code", "qr_code", "is_active")}, "delete_room")
        seats = after("seats", self.created_seats.drop("ts", "seq"), self.seat_patches,
                      {"number": "seat_num", "has_socket": "has_socket", "is_available": "is_available"}, "delete_seat")
        violations = after(
            "violations", new("create_violation").select(
                "id", "user_id", F.lower("reservation_id").alias("reservation_id"), F.lit(S.REASON_DEFAULT).alias("reason"),
                F.lit("unresolved").alias("status"), F.col("ts").alias("created_at")),
            patches("set_violation_reason"), {"reason": "reason"}, None)
        statuses = of("set_reservation_status").select(
            F.lower("target_id").alias("_target"), "ts", "seq", "status", F.col("ts").alias("stamp"))
        reservations = apply_patches(self.tables["reservations"].withColumn("_key", F.lower("id")), statuses,
                                     {"status": "status", "checkin_time": "stamp"}, "_key")[0].drop("_key")
        return dict(zip(TABLES, (users, rooms, seats, reservations, violations)))

    @cached_property
    def created_seats(self) -> DataFrame:
        """The rows of seats that requests created, also of those deleted later, with the request's ts and seq."""
        applied = self.judged.filter("outcome = 'applied'").select("seq")
        flag = lambda c: F.coalesce(f"seat.{c}", F.lit(False)).alias(c)
        return self._numbered(self._seats_asked.join(applied, "seq", "left_semi"), F.col("place")).select(
            "id", "room_id", F.col("seat.seat_num").alias("number"), flag("has_socket"), flag("is_available"), "ts", "seq")

    @cached_property
    def seat_patches(self) -> DataFrame:
        """New values of existing seats, from single patches and from lists; null where a patch leaves a value."""
        single = self.judged.filter(_route("patch_seat") & (F.col("outcome") == "applied")).select(
            F.col("path_id").alias("_target"), "ts", "seq", "seat_num", "has_socket", "is_available")
        value = lambda c, missing: F.coalesce(f"seat.{c}", F.lit(missing)).alias(c)
        return single.unionByName(self.overwritten.select(
            F.col("id").alias("_target"), "ts", "seq", value("seat_num", ""), value("has_socket", False), value("is_available", False)))
