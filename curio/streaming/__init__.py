"""Incremental jobs on Structured Streaming.

Each job reads new input as a stream, keeps its progress (and any
aggregation state) in a checkpoint folder, and merges every micro-batch
into a stored table with an idempotent write, so a stop, a restart or a
replayed batch leaves the same table.
"""
