"""Structured Streaming jobs with checkpoints and idempotent sinks.

Every job reads a streaming DataFrame (a file folder, or a topic through the
broker connector), keeps its progress and state in a checkpoint folder, and
writes either through Spark's exactly-once file sink or through a
``foreachBatch`` writer that stores each micro-batch under its batch id, so a
retried batch overwrites its own output instead of adding to it.
"""
