"""Booking policy: the durations that drive booking, cancelling and deadlines."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta


@dataclass(frozen=True)
class Policy:
    """Frozen set of booking rules.

    ``min_advance``/``max_advance`` bound the lead time between a request and
    the booked start; ``min_duration``/``max_duration`` bound the booked length
    (all four bounds inclusive). ``cancel_notice`` is the least notice for a
    cancellation. The three deadline offsets are relative to a booking's start:
    a reminder before it, a late reminder after it, and the no-show deadline.
    """

    min_duration: timedelta = timedelta(minutes=30)
    max_duration: timedelta = timedelta(hours=4)
    min_advance: timedelta = timedelta(minutes=30)
    max_advance: timedelta = timedelta(days=7)
    cancel_notice: timedelta = timedelta(minutes=30)
    remind_before: timedelta = timedelta(minutes=15)
    remind_after: timedelta = timedelta(minutes=10)
    violation_after: timedelta = timedelta(minutes=15)


DEFAULT_POLICY = Policy()
