"""Filtered listings, pages, and per-user histories.

Every filter argument is optional: ``None`` means "do not filter", while
``False`` and ``''`` are real values. Given filters are ANDed. Without a
``page`` the whole result is returned; with one, only that page, in the
service's order.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carrel.functions.timefmt import ntz
from carrel.operators.lookups import public_users

MIN_PAGE_SIZE = 5
MAX_PAGE_SIZE = 50


@dataclass(frozen=True)
class Page:
    """One page of a listing: ``number`` from 1, ``size`` from 5 to 50."""

    number: int
    size: int

    def __post_init__(self):
        if self.number < 1:
            raise ValueError("page number must be at least 1")
        if not MIN_PAGE_SIZE <= self.size <= MAX_PAGE_SIZE:
            raise ValueError(f"page size must be within {MIN_PAGE_SIZE} and {MAX_PAGE_SIZE}")

    @property
    def offset(self) -> int:
        return (self.number - 1) * self.size


# The service's orders. Ties on created_at are broken by ascending id.
def newest_first() -> list[Column]:
    return [F.col("created_at").desc(), F.col("id").asc()]


def user_order() -> list[Column]:
    return [F.col("id").asc()]


def room_order() -> list[Column]:
    return [F.col("id").desc()]


def seat_order() -> list[Column]:
    return [F.col("room_id").asc(), F.col("id").asc()]


def _equal_filters(df: DataFrame, **filters) -> DataFrame:
    for column, value in filters.items():
        if value is not None:
            df = df.filter(F.col(column) == F.lit(value))
    return df


def paginate(df: DataFrame, order: list[Column], page: Page | None,
             position: str | None = None) -> DataFrame:
    """Rows of one page in ``order``; the whole input when ``page`` is None.

    A page is a bounded top-k (``offset + size`` rows kept per partition),
    never a global sort of the table. ``position``, if named, adds the
    1-based place in the full order (only with a page).
    """
    if page is None:
        return df
    rows = df.orderBy(*order).offset(page.offset).limit(page.size)
    if position is None:
        return rows
    # At most page.size rows remain, so a single-partition window is cheap here.
    return rows.withColumn(position, (F.row_number().over(Window.orderBy(*order))
                                      + F.lit(page.offset)).cast("int"))


def list_users(users: DataFrame, role: str | None = None, department: str | None = None,
               page: Page | None = None) -> DataFrame:
    """Users by role and department, ascending id, without passwords."""
    return paginate(public_users(_equal_filters(users, role=role, department=department)),
                    user_order(), page)


def list_rooms(rooms: DataFrame, department: str | None = None, is_active: bool | None = None,
               page: Page | None = None) -> DataFrame:
    """Rooms by department and activity, descending id."""
    return paginate(_equal_filters(rooms, department=department, is_active=is_active),
                    room_order(), page)


def list_seats(seats: DataFrame, room_id: int | None = None, has_socket: bool | None = None,
               is_available: bool | None = None, page: Page | None = None) -> DataFrame:
    """Seats by room and flags, ordered by room then id."""
    return paginate(_equal_filters(seats, room_id=room_id, has_socket=has_socket,
                                   is_available=is_available), seat_order(), page)


def reservation_filter(reservations: DataFrame, start: datetime | None = None,
                       end: datetime | None = None, user_id: int | None = None,
                       seat_id: int | None = None, status: str | None = None) -> DataFrame:
    """Reservations lying wholly inside ``[start, end]`` (containment, not
    overlap; both bounds inclusive), with equality on the other filters."""
    df = reservations
    if start is not None:
        df = df.filter(F.col("start_time") >= ntz(start))
    if end is not None:
        df = df.filter(F.col("end_time") <= ntz(end))
    return _equal_filters(df, user_id=user_id, seat_id=seat_id, status=status)


def list_reservations(reservations: DataFrame, start: datetime | None = None,
                      end: datetime | None = None, user_id: int | None = None,
                      seat_id: int | None = None, status: str | None = None,
                      page: Page | None = None) -> DataFrame:
    """The administrators' reservation search, newest first."""
    return paginate(reservation_filter(reservations, start, end, user_id, seat_id, status),
                    newest_first(), page)


def list_violations(violations: DataFrame, reservation_id: str | None = None,
                    user_id: int | None = None, page: Page | None = None) -> DataFrame:
    """Violations by reservation and user, newest first."""
    return paginate(_equal_filters(violations, reservation_id=reservation_id, user_id=user_id),
                    newest_first(), page)


def page_per_key(df: DataFrame, key: str, order: list[Column], page: Page,
                 position: str = "position") -> DataFrame:
    """The same page for every value of ``key`` at once.

    A ranking window partitioned by ``key`` whose rank filter Spark turns into
    a per-partition group limit before the shuffle, so a key holding many
    rows sends at most ``offset + size`` of them per input partition.
    """
    ranked = df.withColumn(position, F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    low, high = page.offset + 1, page.offset + page.size
    return (ranked.filter((F.col(position) >= low) & (F.col(position) <= high))
            .withColumn(position, (F.col(position) - page.offset).cast("int")))


def _of_users(pages: DataFrame, user_keys: DataFrame, key: str) -> DataFrame:
    """The pages of the named users; joined last, so that the rank limit comes before any shuffle."""
    return pages.join(user_keys.select(F.col(key).alias("user_id")).distinct(), "user_id", "left_semi")


def reservation_history(reservations: DataFrame, user_keys: DataFrame, page: Page = Page(1, 10),
                        start: datetime | None = None, end: datetime | None = None,
                        seat_id: int | None = None, status: str | None = None,
                        key: str = "user_id") -> DataFrame:
    """Each requested user's own reservations, one page each, newest first."""
    mine = reservation_filter(reservations, start, end, None, seat_id, status)
    return _of_users(page_per_key(mine, "user_id", newest_first(), page), user_keys, key)


def violation_history(violations: DataFrame, user_keys: DataFrame, page: Page = Page(1, 5),
                      reservation_id: str | None = None, key: str = "id") -> DataFrame:
    """Each requested user's own violations, one page each, newest first."""
    mine = _equal_filters(violations, reservation_id=reservation_id)
    return _of_users(page_per_key(mine, "user_id", newest_first(), page), user_keys, key)
