"""Batch jobs. Each exposes an entry point taking ``(spark, data_dir)`` that runs it on a directory of tables."""
