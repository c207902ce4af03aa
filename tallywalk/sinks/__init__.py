"""Writers for catalog tables, CSV exports and keyed tables that support upserts."""
