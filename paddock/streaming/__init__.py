"""Structured Streaming variants of the loads.

Each job reads a feed as a stream of files and lands every micro-batch in a
lakehouse table through ``foreachBatch``. Progress (file offsets, and the
state of streaming aggregations) is kept in a checkpoint folder, and every
landing step is an idempotent keyed merge, so a restart resumes where the
last committed micro-batch left off without losing or repeating rows.
"""
