"""Key lookups re-aimed at DataFrames of keys.

A point lookup of the service becomes a semi-join: the table is filtered by a
DataFrame of requested keys. Repeated keys give one row; keys without a row
give none (``missing_keys`` lists them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PUBLIC_USER_COLUMNS = ["id", "username", "role", "department", "email", "created_at"]


def public_users(users: DataFrame) -> DataFrame:
    """Users without the password column."""
    return users.select(*PUBLIC_USER_COLUMNS)


def _by_key(table: DataFrame, keys: DataFrame, column: str, key: str) -> DataFrame:
    return table.join(keys.select(F.col(key).alias(column)).distinct(), column, "left_semi")


def get_users(users: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Users by id, public columns only."""
    return public_users(_by_key(users, keys, "id", key))


def get_users_by_name(users: DataFrame, keys: DataFrame, key: str = "username") -> DataFrame:
    """Users by exact, case-sensitive username, public columns only."""
    return public_users(_by_key(users, keys, "username", key))


def get_rooms(rooms: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    return _by_key(rooms, keys, "id", key)


def get_seats(seats: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    return _by_key(seats, keys, "id", key)


def get_violations(violations: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    return _by_key(violations, keys, "id", key)


def get_reservations(reservations: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Reservations whose id equals a key ignoring letter case."""
    wanted = keys.select(F.lower(F.col(key)).alias("_key")).distinct()
    return reservations.join(wanted, F.lower(reservations["id"]) == wanted["_key"], "left_semi")


def missing_keys(table: DataFrame, keys: DataFrame, column: str = "id",
                 key: str = "id") -> DataFrame:
    """Requested keys with no row in ``table`` (the service's "not found")."""
    return keys.select(F.col(key).alias(column)).join(table.select(column), column, "left_anti")
