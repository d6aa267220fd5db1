"""Structured Streaming jobs over the booking log, with idempotent per-batch sinks."""
