"""Jobs that plan the migration of stored procedures and views."""
