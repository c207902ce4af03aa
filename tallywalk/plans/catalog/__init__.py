"""Catalog inventory and metadata analysis jobs that process all tables at once."""
