"""Readers for Parquet tables, incoming text files and a live catalog."""
