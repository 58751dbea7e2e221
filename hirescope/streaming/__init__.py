"""Structured Streaming forms of the jobs.

Sources are Parquet folders that jobs append to (landed pages, Bronze,
Silver). Sinks write each micro-batch into its own ``stream_batch`` partition
with dynamic overwrite, so a batch replayed after a failure replaces its own
earlier output instead of adding to it; checkpoints make restarts resume.
"""
