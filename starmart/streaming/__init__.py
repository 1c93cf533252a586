"""Structured Streaming jobs on the edit feed.

Edits may be duplicated or arrive arbitrarily late, and must still be counted exactly once. A watermark
cannot guarantee that, and without one Spark's state store would grow without bound. These jobs keep
their state in persisted tables instead, and each micro-batch updates them idempotently.
"""
