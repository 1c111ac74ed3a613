"""Jobs that plan a migration from data dictionaries and column mappings."""
