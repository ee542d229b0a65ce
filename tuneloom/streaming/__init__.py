"""Structured Streaming jobs that incrementally update tables from a landing folder.

Each job takes ``(spark, data_dir, output_dir, landing)``, processes new files and returns its output
table. Checkpoints are stored alongside the tables, so the next call resumes where the last one stopped.
"""
