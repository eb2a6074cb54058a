"""Structured Streaming versions of the incremental jobs.

Each stream uses a file source over landed Parquet, ``foreachBatch`` sinks that
write idempotently per micro-batch id, and a checkpoint folder for progress,
so a stopped stream restarts where it left off without writing anything
twice.
"""
