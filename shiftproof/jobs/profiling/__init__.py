"""Jobs that profile source data before migration."""
