"""Structured Streaming jobs.

Each ``start_...`` function takes a streaming DataFrame, the target tables and ``StreamOptions``, and
returns the running query. All queries resume from their checkpoint with exactly-once semantics.
"""
