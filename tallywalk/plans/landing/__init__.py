"""The landing database: managed, partitioned and external tables for ingesting source data."""
