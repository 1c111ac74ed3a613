"""Status values for table loads and runs."""

# Table status: all rows loaded, some rows rejected, or the copy failed.
SUCCESS = "SUCCESS"
PARTIAL = "PARTIAL"
FAILED = "FAILED"

# Run outcome.
SUCCEEDED = "Succeeded"
BROKE_OFF = "Failed"
SKIPPED_EMPTY_SOURCE = "Skipped_EmptySource"
SKIPPED_NO_DELTA = "Skipped_NoDeltaRows"
