"""Batch jobs. Each takes ``(spark, data_dir, output_dir=None, **options)`` and returns a DataFrame.

``data_dir`` holds the input tables and is read-only. Jobs write their tables under ``output_dir``,
where downstream jobs read them. If it is omitted, the job uses a new scratch directory.
"""
