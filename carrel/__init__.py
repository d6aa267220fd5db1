"""carrel: seat-reservation data work as Spark jobs.

The library holds the tables of a study-room booking service (users, rooms,
seats, reservations, violations) and its two request logs, and re-expresses
what the service does one request at a time as DataFrame operators over whole
tables: lookups and listings, reports, validation and audits, bulk changes,
sequential seat admission, cancellations, check-ins, deadlines and reminders,
and a stateful lifecycle in batch and in Structured Streaming.

Layout:

- ``carrel.sources``   typed reads and writes, request-log decoders
- ``carrel.functions`` column expressions shared by operators
- ``carrel.operators`` DataFrame-in, DataFrame-out operators
- ``carrel.plans``     named jobs ``(spark, root) -> DataFrame`` over a table folder
- ``carrel.streaming`` Structured Streaming jobs over the booking log
"""

from carrel.policy import Policy

__all__ = ["Policy"]
