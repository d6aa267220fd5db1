"""The result of a writer: next snapshot, applied rows, refused commands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass
class Change:
    """What a bulk change produces.

    ``table`` is the next snapshot of the changed table, ``applied`` the rows
    the change wrote or returned, and ``rejected`` the refused commands with
    a ``verdict`` column naming the first check they failed. Writers never
    modify their inputs; the caller writes ``table`` to a new path.
    """

    table: DataFrame
    applied: DataFrame
    rejected: DataFrame
