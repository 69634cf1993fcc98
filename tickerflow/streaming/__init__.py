"""Structured Streaming versions of the jobs.

Each stream reads landed tables as they arrive (file sources; a broker
source has the same columns) and processes micro-batches with
``foreachBatch``. Every write replaces the partitions of its own micro-batch
or snapshot, so a replayed micro-batch after a failure rewrites the same
output, and all state (archived ids, alerts, open bars, the company
dimension) lives in tables next to the stream's checkpoint.
"""
