"""Field rules of the service as column predicates.

Lengths count Unicode characters (``length``) unless stated as bytes
(``octet_length``). Every predicate is null-safe: a null input fails it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carrel import schema as S

UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
# One '@'; a non-empty local part and domain without white space; a '.'
# inside the domain that is neither its first nor its last character. (?U)
# makes white space mean all of Unicode's.
EMAIL_PATTERN = r"(?U)\A[^@\s]+@[^@\s]+\.[^@\s]+\z"

# Length limits of the text columns (characters), and of plain-text passwords (bytes).
MAX_USERNAME = 50
MAX_DEPARTMENT = 50
MAX_EMAIL = 100
MAX_ROOM_NAME = 50
MAX_SEAT_NUMBER = 10
MAX_STORED_REASON = 200
MAX_SUBMITTED_REASON = 100
PASSWORD_BYTES = (6, 50)


def _bool(expr: Column) -> Column:
    return F.coalesce(expr, F.lit(False))


def is_uuid(c: Column) -> Column:
    """8-4-4-4-12 hexadecimal digits, any case, nothing around them."""
    return _bool(c.rlike(UUID_PATTERN))


def is_digits(c: Column) -> Column:
    """Base-10 digits only: no sign, no spaces."""
    return _bool(c.rlike(DIGITS_PATTERN))


def length_between(c: Column, low: int, high: int) -> Column:
    """Character length within ``[low, high]``; spaces count and are not trimmed."""
    return _bool(F.length(c).between(low, high))


def non_empty_within(c: Column, high: int) -> Column:
    """Present, not empty, and at most ``high`` characters."""
    return length_between(c, 1, high)


def password_ok(c: Column) -> Column:
    """Plain-text password whose UTF-8 byte length is within the allowed range."""
    low, high = PASSWORD_BYTES
    return _bool(F.octet_length(c).between(low, high))


def email_ok(c: Column) -> Column:
    """Email syntax rule; non-ASCII letters are allowed and case does not matter."""
    return _bool(c.rlike(EMAIL_PATTERN))


def role_ok(c: Column) -> Column:
    return _bool(c.isin(*S.ROLES))


def reservation_status_ok(c: Column) -> Column:
    return _bool(c.isin(*S.RESERVATION_STATUSES))


def violation_status_ok(c: Column) -> Column:
    return _bool(c.isin(*S.VIOLATION_STATUSES))


def missing_text(c: Column) -> Column:
    """Null or empty text: what the service treats as a text field not given."""
    return c.isNull() | _bool(c == "")


def missing_id(c: Column) -> Column:
    """Null or zero: what the service treats as an integer field not given."""
    return c.isNull() | _bool(c == 0)


def first_failure(checks: list[tuple[str, Column]], success: str) -> Column:
    """Verdict of the first failing check, or ``success``.

    ``checks`` pairs each verdict with the condition under which the row
    *fails* that check; conditions are evaluated in order.
    """
    verdict = None
    for name, failed in checks:
        cond = _bool(failed)
        verdict = F.when(cond, F.lit(name)) if verdict is None else verdict.when(cond, F.lit(name))
    return F.lit(success) if verdict is None else verdict.otherwise(F.lit(success))
