"""Structured Streaming jobs that keep tables current as extract files arrive.

Each job reads an extract folder as a file stream, keeps its exact state in
Spark's state store (deduplication and aggregation keyed by the series), and
commits results per micro-batch id, so a restart from the checkpoint neither
loses nor repeats a batch. ``trigger(availableNow=True)`` drains what is
there and stops, which is also how a scheduled run uses them.
"""
