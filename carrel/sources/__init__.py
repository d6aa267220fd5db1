"""Typed reads and writes of the tables, and decoders of the two request logs."""
