"""Jobs that analyze reports from past runs."""
