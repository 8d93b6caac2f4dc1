"""Streaming jobs that update tables incrementally.

Ticks can arrive days late and must not be dropped, so watermarks cannot be used to close windows.
The jobs therefore keep no in-memory state. Each micro-batch is merged into Parquet tables, reading
only the affected partitions. The merge is idempotent, so batches are safe to replay.
"""
