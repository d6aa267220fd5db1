"""Constraint audits of the stored tables and request logs.

The service's database enforced keys, references and domains on write; these
operators find every stored value that breaks them, one scan (plus the joins
to parent keys) per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel import schema as S
from carrel.functions import rules as R


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _flag_missing(df: DataFrame, column: str, parent: DataFrame, parent_key: str,
                  flag: str, fold_case: bool = False) -> DataFrame:
    """Add ``flag``: the row's non-null ``column`` has no parent row."""
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    value = F.col(column)
    if fold_case:
        keys = keys.select(F.lower("_pk").alias("_pk")).distinct()
        value = F.lower(value)
    keys = keys.withColumn(f"_has_{flag}", F.lit(True))
    joined = df.join(keys, value == keys["_pk"], "left").drop("_pk")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col(f"_has_{flag}").isNull()) \
        .drop(f"_has_{flag}")


def breach_report(users: DataFrame, rooms: DataFrame, seats: DataFrame,
                  reservations: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per stored table: rows, null cells, duplicate keys, orphan references, bad domains."""

    def summary(name: str, df: DataFrame, orphan: Column, bad: Column,
                extra_unique: str | None = None) -> DataFrame:
        nulls = reduce(lambda a, b: a + b,
                       [F.sum(F.col(c).isNull().cast("long")) for c in S.TABLES[name].fieldNames()])
        key = S.TABLES[name].fieldNames()[0]
        dup = F.count(F.lit(1)) - F.countDistinct(key)
        if extra_unique:
            dup = dup + F.count(F.lit(1)) - F.countDistinct(extra_unique)
        return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                      F.coalesce(nulls, F.lit(0)).cast("bigint").alias("null_cells"),
                      dup.cast("bigint").alias("duplicate_keys"),
                      _count_if(orphan).cast("bigint").alias("orphan_refs"),
                      _count_if(bad).cast("bigint").alias("bad_domain"))

    s = _flag_missing(seats, "room_id", rooms, "id", "_no_room")
    r = _flag_missing(_flag_missing(reservations, "user_id", users, "id", "_no_user"),
                      "seat_id", seats, "id", "_no_seat")
    v = _flag_missing(_flag_missing(violations, "user_id", users, "id", "_no_user"),
                      "reservation_id", reservations, "id", "_no_res", fold_case=True)
    parts = [
        summary("users", users, F.lit(False), ~R.role_ok(F.col("role")), extra_unique="username"),
        summary("rooms", rooms, F.lit(False), F.lit(False)),
        summary("seats", s, F.col("_no_room"), F.lit(False)),
        summary("reservations", r, F.col("_no_user") | F.col("_no_seat"),
                ~R.reservation_status_ok(F.col("status"))),
        summary("violations", v, F.col("_no_user") | F.col("_no_res"),
                ~R.violation_status_ok(F.col("status"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def _breaches(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """``(table_name, id, rule)`` for each rule a row breaks (one scan of the table)."""
    broken = F.filter(F.array(*[F.when(failed, F.lit(name)) for name, failed in rules]),
                      lambda x: x.isNotNull())
    return (df.select(F.col("id").cast("string").alias("id"), F.explode(broken).alias("rule"))
            .select(F.lit(table).alias("table_name"), "id", "rule"))


def field_rule_breaches(users: DataFrame, rooms: DataFrame, seats: DataFrame,
                        violations: DataFrame) -> DataFrame:
    """Every stored value breaking the service's length, domain and email rules."""
    def bad_len(c: str, limit: int) -> Column:
        return ~R.non_empty_within(F.col(c), limit)
    parts = [
        _breaches(users, "users", [("invalid_username", bad_len("username", R.MAX_USERNAME)),
                                   ("invalid_department", bad_len("department", R.MAX_DEPARTMENT)),
                                   ("invalid_role", ~R.role_ok(F.col("role"))),
                                   ("invalid_email", ~R.email_ok(F.col("email")))]),
        _breaches(rooms, "rooms", [("invalid_name", bad_len("name", R.MAX_ROOM_NAME)),
                                   ("invalid_department", bad_len("department", R.MAX_DEPARTMENT))]),
        _breaches(seats, "seats", [("invalid_number", bad_len("number", R.MAX_SEAT_NUMBER))]),
        _breaches(violations, "violations",
                  [("invalid_reason", bad_len("reason", R.MAX_STORED_REASON))]),
    ]
    return reduce(DataFrame.unionByName, parts)


def repeated_values(df: DataFrame, table: str, column: str, value: Column | None = None) -> DataFrame:
    """Values of one key column occurring in more than one row, with their counts."""
    value = F.col(column) if value is None else value
    return (df.groupBy(value.cast("string").alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
                    "occurrences"))


def unique_key_breaches(users: DataFrame, rooms: DataFrame, seats: DataFrame,
                        reservations: DataFrame, violations: DataFrame, booking_log: DataFrame,
                        admin_requests: DataFrame) -> DataFrame:
    """Repeated primary keys, usernames, and request numbers of both logs."""
    parts = [
        repeated_values(users, "users", "id"),
        repeated_values(users, "users", "username"),
        repeated_values(rooms, "rooms", "id"),
        repeated_values(seats, "seats", "id"),
        repeated_values(reservations, "reservations", "id", F.lower(F.col("id"))),
        repeated_values(violations, "violations", "id"),
        repeated_values(booking_log, "booking_log", "seq"),
        repeated_values(admin_requests, "admin_requests", "seq"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _orphans(df: DataFrame, table: str, id_col: str, column: str, parent: DataFrame,
             parent_key: str = "id", fold_case: bool = False) -> DataFrame:
    flagged = _flag_missing(df.select(id_col, column), column, parent, parent_key, "_orphan",
                            fold_case)
    return (flagged.filter(F.col("_orphan"))
            .select(F.lit(table).alias("table_name"), F.col(id_col).cast("string").alias("id"),
                    F.lit(column).alias("column_name"), F.col(column).cast("string").alias("value")))


def foreign_key_breaches(users: DataFrame, rooms: DataFrame, seats: DataFrame,
                         reservations: DataFrame, violations: DataFrame,
                         booking_log: DataFrame) -> DataFrame:
    """References with no parent row, in the stored tables and the booking log."""
    log = booking_log.select("seq", "user_id", "seat_id").dropDuplicates(["seq"])
    parts = [
        _orphans(seats, "seats", "id", "room_id", rooms),
        _orphans(reservations, "reservations", "id", "user_id", users),
        _orphans(reservations, "reservations", "id", "seat_id", seats),
        _orphans(violations, "violations", "id", "user_id", users),
        _orphans(violations, "violations", "id", "reservation_id", reservations, fold_case=True),
        _orphans(log, "booking_log", "seq", "user_id", users),
        _orphans(log, "booking_log", "seq", "seat_id", seats),
    ]
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------------------ row checks

# Field rules per table, as (verdict, failed-condition) pairs in the order they apply.
def _field_rules(kind: str) -> list[tuple[str, Column]]:
    def bad_len(c: str, limit: int) -> Column:
        return ~R.non_empty_within(F.col(c), limit)
    rules = {
        "users": [("invalid_username", bad_len("username", R.MAX_USERNAME)),
                  ("invalid_role", ~R.role_ok(F.col("role"))),
                  ("invalid_department", bad_len("department", R.MAX_DEPARTMENT)),
                  ("invalid_email", ~R.email_ok(F.col("email")))],
        "rooms": [("invalid_name", bad_len("name", R.MAX_ROOM_NAME)),
                  ("invalid_department", bad_len("department", R.MAX_DEPARTMENT))],
        "seats": [("invalid_room_id", F.col("room_id").isNull() | (F.col("room_id") < 1)),
                  ("invalid_number", bad_len("number", R.MAX_SEAT_NUMBER))],
        "reservations": [("invalid_id", ~R.is_uuid(F.col("id"))),
                         ("invalid_status", ~R.reservation_status_ok(F.col("status")))],
        "violations": [("invalid_reason", bad_len("reason", R.MAX_STORED_REASON)),
                       ("invalid_status", ~R.violation_status_ok(F.col("status")))],
    }
    return rules[kind]


def validate_fields(df: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    """Split rows of one table's shape into ``(ok, rejected)``; rejected rows carry ``verdict``.

    The first failing rule names the verdict (``invalid_<column>``).
    """
    judged = df.withColumn("verdict", R.first_failure(_field_rules(kind), "ok"))
    return (judged.filter(F.col("verdict") == "ok").drop("verdict"),
            judged.filter(F.col("verdict") != "ok"))


def check_unique(df: DataFrame, cols: list[str], existing: DataFrame | None = None,
                 order: tuple[str, ...] = ("ts", "seq")) -> tuple[DataFrame, DataFrame]:
    """Split rows into ``(ok, rejected)`` so that ``cols`` stay unique.

    A row whose key already exists in ``existing`` is a ``duplicate``; among
    new rows sharing a key, the earliest by ``order`` wins. The earliest is
    found by an aggregation per key, not a window.
    """
    keyed = df
    if existing is not None:
        taken = existing.select(*cols).distinct().withColumn("_taken", F.lit(True))
        keyed = keyed.join(taken, cols, "left")
    else:
        keyed = keyed.withColumn("_taken", F.lit(None).cast("boolean"))
    first = keyed.filter(F.col("_taken").isNull()).groupBy(*cols).agg(
        F.min(F.struct(*order)).alias("_first"))
    judged = (keyed.join(first, cols, "left")
              .withColumn("verdict", F.when(F.col("_taken").isNotNull()
                                            | (F.struct(*order) != F.col("_first")),
                                            F.lit("duplicate")).otherwise(F.lit("ok")))
              .drop("_taken", "_first"))
    return (judged.filter(F.col("verdict") == "ok").drop("verdict"),
            judged.filter(F.col("verdict") == "duplicate"))


# The five references: (table, column, parent table, parent column, compare ignoring case).
REFERENCES = [
    ("seats", "room_id", "rooms", "id", False),
    ("reservations", "user_id", "users", "id", False),
    ("reservations", "seat_id", "seats", "id", False),
    ("violations", "user_id", "users", "id", False),
    ("violations", "reservation_id", "reservations", "id", True),
]


def check_foreign_keys(df: DataFrame, name: str, parents: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split rows of table ``name`` into ``(ok, rejected)`` by their references.

    The verdict names the first missing parent: ``<parent singular>_not_found``.
    """
    judged = df
    checks = []
    for table, column, parent, key, fold in REFERENCES:
        if table != name:
            continue
        flag = f"_no_{column}"
        judged = _flag_missing(judged, column, parents[parent], key, flag, fold_case=fold)
        checks.append((f"{parent[:-1]}_not_found", F.col(flag)))
    judged = judged.withColumn("verdict", R.first_failure(checks, "ok")).drop(
        *[f"_no_{c}" for t, c, *_ in REFERENCES if t == name])
    return (judged.filter(F.col("verdict") == "ok").drop("verdict"),
            judged.filter(F.col("verdict") != "ok"))


def violation_mismatches(reservations: DataFrame, violations: DataFrame) -> DataFrame:
    """Bookings whose violations disagree with their status or their user.

    A no-show has exactly one violation, any other booking none, and all name
    the booking's user. Violations are counted per booking and user before the
    join, so no booking's rows multiply. Ids are compared without regard to
    case; violations without a stored booking are left out.
    """
    per_user = violations.groupBy(F.lower("reservation_id").alias("_key"), F.col("user_id").alias("_user")).agg(
        F.count(F.lit(1)).alias("_n"))
    totals = per_user.groupBy("_key").agg(F.sum("_n").alias("_total"))
    own = per_user.withColumnRenamed("_key", "_own_key")
    joined = (reservations.select("id", "status", "user_id", F.lower("id").alias("_key"))
              .join(totals, "_key", "left")
              .join(own, (F.col("_key") == F.col("_own_key")) & F.col("user_id").eqNullSafe(F.col("_user")), "left"))
    counted = joined.select(F.col("id").alias("reservation_id"), "status",
                            F.coalesce("_total", F.lit(0)).alias("violations"),
                            (F.coalesce("_total", F.lit(0)) - F.coalesce("_n", F.lit(0))).alias("other_users"))
    due = F.when(F.col("status") == "violated", 1).otherwise(0)
    return counted.filter((F.col("violations") != due) | (F.col("other_users") > 0))
