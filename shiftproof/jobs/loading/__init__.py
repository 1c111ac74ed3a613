"""Jobs that load data into target tables."""
