"""Batch jobs. Each takes ``(spark, data_dir)`` plus its options and returns a DataFrame."""
