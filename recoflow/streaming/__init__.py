"""Structured Streaming jobs that keep results current as table files arrive.

Each job reads a folder of Parquet files as a file stream, keeps its progress in a checkpoint
folder and writes either with Spark's exactly-once file sink or, for keyed results, with an
idempotent upsert per micro-batch; a restart from the checkpoint therefore never counts or
writes a row twice. By default a run processes the files present and stops
(``availableNow``), which suits scheduled runs; pass another trigger to keep it running.
"""
