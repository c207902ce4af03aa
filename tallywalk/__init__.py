"""Trailing-window reports over keyed time series, and inventories of a Spark or Hive catalog."""

__version__ = "0.1.0"
