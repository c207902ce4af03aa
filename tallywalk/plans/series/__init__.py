"""Reports on time series of amounts. Each series is keyed by function and country; null is a valid key value."""
