"""Decode administrative request bodies into typed commands.

Each request carries a route, an optional path id (``target_id``) and a JSON
body. Bodies are parsed once into Spark's VARIANT type; the JSON type of each
known field is read with ``schema_of_variant`` so that a number sent for a
text field, a fraction sent for an integer, or a text sent for a flag is
recognised without any Python. Unknown fields are ignored; a JSON ``null``
counts as absent.

A request is ``malformed`` when a route that takes a body has none or one
that is not a JSON object, when a known field has the wrong JSON type
(elements of a ``seats`` list are checked one by one), or when a route with a
path id has a missing or non-integer id (a UUID for reservation statuses).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrel.functions import rules as R

ROUTES = ("create_user", "patch_user", "patch_profile", "create_room", "patch_room",
          "create_seat", "patch_seat", "seat_layout", "overwrite_seats", "delete_user",
          "delete_room", "delete_seat", "create_violation", "set_violation_reason",
          "set_reservation_status")
DELETE_ROUTES = ("delete_user", "delete_room", "delete_seat")
INTEGER_PATH_ROUTES = ("patch_user", "patch_room", "patch_seat", "delete_user", "delete_room",
                       "delete_seat", "set_violation_reason")
UUID_PATH_ROUTES = ("set_reservation_status",)

# Known body fields by JSON type.
TEXT_FIELDS = ("username", "password", "role", "department", "email", "name", "open_time",
               "close_time", "seat_num", "reservation_id", "reason", "status")
INTEGER_FIELDS = ("room_id", "user_id", "id")
BOOLEAN_FIELDS = ("has_socket", "is_available", "is_active")
LIST_FIELDS = ("seats",)
KNOWN_FIELDS = TEXT_FIELDS + INTEGER_FIELDS + BOOLEAN_FIELDS + LIST_FIELDS
# Fields of one element of a seats list.
ELEMENT_TEXT = ("seat_num",)
ELEMENT_INTEGER = ("id",)
ELEMENT_BOOLEAN = ("has_socket", "is_available")
# Text fields read by the room patch that carry no type rule of their own.
EXTRA_TEXT = ("code", "qr_code")

INTEGER_PATH_PATTERN = r"\A[+-]?[0-9]+\z"

SEAT_ELEMENT_TYPE = ("array<struct<id: bigint, seat_num: string, has_socket: boolean, "
                     "is_available: boolean>>")


def parse_object(body: Column) -> Column:
    """The body as a VARIANT if it is one JSON object and nothing else, otherwise null.

    The parser stops behind the first value. Inside a list with a closing
    mark, whatever follows the object is either an error or one more element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"#end"]')))
    first = F.try_variant_get(listed, "$[0]", "variant")
    alone = ((F.try_variant_get(listed, "$[1]", "string") == "#end")
             & F.try_variant_get(listed, "$[2]", "variant").isNull())
    return F.when(alone & F.schema_of_variant(first).like("OBJECT%"), first)


def _whole_numbers(body: str = "body") -> str:
    """SQL: no integer field is written with a fraction or an exponent."""
    paths = [f"$.{f}" for f in INTEGER_FIELDS] + [f"$.seats[*].{f}" for f in ELEMENT_INTEGER]
    return " AND ".join(f"NOT coalesce(get_json_object({body}, '{p}') RLIKE '[.eE]', false)" for p in paths)


def _sql_type_ok(x: str, kind: str) -> str:
    """SQL: the variant expression ``x`` is absent, JSON null, or of JSON type ``kind``."""
    t = f"schema_of_variant({x})"
    if kind == "text":
        good = f"{t} = 'STRING'"
    elif kind == "integer":
        good = f"({t} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') OR {t} RLIKE '^DECIMAL\\\\([0-9]+,0\\\\)$')"
    elif kind == "boolean":
        good = f"{t} = 'BOOLEAN'"
    else:
        raise ValueError(kind)
    return f"({x} IS NULL OR {t} = 'VOID' OR {good})"


def _fields_ok(obj: str, text, integer, boolean) -> str:
    checks = ([_sql_type_ok(f"variant_get({obj}, '$.{f}')", "text") for f in text]
              + [_sql_type_ok(f"variant_get({obj}, '$.{f}')", "integer") for f in integer]
              + [_sql_type_ok(f"variant_get({obj}, '$.{f}')", "boolean") for f in boolean])
    return " AND ".join(checks)


def _seats_ok(v: str) -> str:
    seats = f"variant_get({v}, '$.seats')"
    element = (f"(schema_of_variant(e) LIKE 'OBJECT%' AND "
               f"{_fields_ok('e', ELEMENT_TEXT, ELEMENT_INTEGER, ELEMENT_BOOLEAN)})")
    return (f"({seats} IS NULL OR schema_of_variant({seats}) = 'VOID' OR "
            f"(schema_of_variant({seats}) LIKE 'ARRAY%' AND "
            f"forall(cast({seats} AS array<variant>), e -> {element})))")


def body_ok(v: str = "_v") -> Column:
    """All known fields of the parsed body ``v`` have their JSON type."""
    return F.expr(f"{_fields_ok(v, TEXT_FIELDS, INTEGER_FIELDS, BOOLEAN_FIELDS)} AND {_seats_ok(v)} "
                  f"AND {_whole_numbers()}")


def field_count(v: str = "_v") -> Column:
    """Known fields present at the top level of the body."""
    present = [f"CASE WHEN variant_get({v}, '$.{f}') IS NULL THEN 0 ELSE 1 END" for f in KNOWN_FIELDS]
    return F.expr(" + ".join(present)).cast("int")


def _value(v: str, field: str, sql_type: str) -> Column:
    """Typed value of a field, null when absent, JSON null, or of another type."""
    return F.expr(f"try_variant_get({v}, '$.{field}', '{sql_type}')")


def decode_admin_requests(requests: DataFrame) -> DataFrame:
    """One typed command per distinct ``seq``, with ``verdict`` and ``field_count``.

    Typed columns: every known field (``seat_num`` kept under its own name),
    ``code``/``qr_code`` texts, the ``seats`` list as an array of structs
    (with ``_has_id`` per element), and ``path_id`` for integer path ids.
    """
    distinct = requests.dropDuplicates(["seq"])
    parsed = distinct.withColumn("_v", parse_object(F.col("body")))
    is_object = F.col("_v").isNotNull()
    route = F.col("route")
    needs_body = ~route.isin(*DELETE_ROUTES)
    int_path = F.col("target_id").rlike(INTEGER_PATH_PATTERN) & \
        F.col("target_id").try_cast("bigint").isNotNull()
    bad_path = (F.when(route.isin(*INTEGER_PATH_ROUTES), ~F.coalesce(int_path, F.lit(False)))
                .when(route.isin(*UUID_PATH_ROUTES), ~R.is_uuid(F.col("target_id")))
                .otherwise(F.lit(False)))
    bad_body = F.when(needs_body, ~F.coalesce(is_object & body_ok(), F.lit(False))) \
        .otherwise(F.lit(False))
    malformed = bad_body | bad_path | ~route.isin(*ROUTES)
    has_object = F.coalesce(is_object, F.lit(False))
    typed = [_value("_v", f, "string").alias(f) for f in TEXT_FIELDS + EXTRA_TEXT]
    typed += [_value("_v", f, "bigint").alias(f) for f in INTEGER_FIELDS]
    typed += [_value("_v", f, "boolean").alias(f) for f in BOOLEAN_FIELDS]
    seats = F.expr(
        "transform(try_variant_get(_v, '$.seats', 'array<variant>'), e -> named_struct("
        "'id', try_variant_get(e, '$.id', 'bigint'), "
        "'seat_num', try_variant_get(e, '$.seat_num', 'string'), "
        "'has_socket', try_variant_get(e, '$.has_socket', 'boolean'), "
        "'is_available', try_variant_get(e, '$.is_available', 'boolean'), "
        "'_has_id', try_variant_get(e, '$.id', 'bigint') IS NOT NULL))")
    return parsed.select(
        "seq", "ts", "actor_id", "route", "target_id", "body",
        F.when(malformed, "malformed").otherwise("ok").alias("verdict"),
        F.when(has_object, field_count()).otherwise(F.lit(0)).alias("field_count"),
        F.when(int_path, F.col("target_id").try_cast("bigint")).alias("path_id"),
        *typed, seats.alias("seats"),
    )


def commands_for(decoded: DataFrame, route: str) -> DataFrame:
    """Well-formed commands of one route."""
    return decoded.filter((F.col("route") == route) & (F.col("verdict") == "ok"))
