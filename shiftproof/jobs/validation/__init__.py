"""Jobs that validate target tables against their sources."""
