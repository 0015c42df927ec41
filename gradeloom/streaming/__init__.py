"""Structured Streaming jobs.

Each job processes the Parquet files added to its input table since the last run, in micro-batches
limited by size or by ``files_per_batch``. It updates and returns its output table, which is empty
until the first file arrives. Rerun with the same ``out_dir`` to resume without losing or
duplicating rows. Each micro-batch reads only the buckets of the stored tables that contain its
keys.

No job sets a watermark. Files can arrive weeks after their slot, and late rows must be audited
rather than dropped.
"""
