"""Structured Streaming jobs over the question export and the metric feed.

Every job reads a table as a stream of Parquet files with its declared schema, keeps
its progress in a checkpoint folder under the session's shared work folder, and writes
with an idempotent sink, so stopping and restarting at any point loses nothing and
writes nothing twice.  The ``run_*`` functions drain what is available (trigger
``availableNow``) and return the resulting table read back in batch.
"""
