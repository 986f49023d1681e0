"""Structured Streaming jobs that incrementally update warehouse tables.

The streams use no watermarks because late data must always be counted. State that would grow with
data volume is stored in partitioned tables rather than in Spark's state store.
"""
