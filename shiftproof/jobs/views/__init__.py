"""Source views and stored procedures reimplemented as Spark jobs."""
