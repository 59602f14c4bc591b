"""Structured Streaming jobs over fetched runs landing as files.

Each job reads a landing folder of fetched-run Parquet files as a stream and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off. Sinks are either Spark's exactly-once file sink or ``foreachBatch``
writers whose output for micro-batch *n* goes to a ``batch_id=n`` partition
that a replay of the same batch rewrites with the same rows.
"""
