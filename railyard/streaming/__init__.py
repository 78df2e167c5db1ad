"""Structured Streaming versions of the incremental jobs.

Each job reads a folder of Parquet files as a stream with a declared schema,
keeps its progress in a checkpoint under ``spark.checkpoint.dir`` and writes
its output so that a replayed micro-batch rewrites exactly the same files:
output lands in a ``batch_id=<n>`` partition that the batch overwrites
(dynamic partition overwrite), and readers take the newest version per key.
"""
