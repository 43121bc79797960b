"""Structured Streaming jobs that incrementally update warehouse tables.

Rows must arrive in `row_no` order across micro-batches. Event times may be out of order:
no job uses a watermark, so late data is not dropped. Spark's state store holds only the ids
seen so far. All other state is stored in tables partitioned by day. A micro-batch rewrites only
the affected partitions, and writes are idempotent, so it is safe to replay after a restart.
"""
