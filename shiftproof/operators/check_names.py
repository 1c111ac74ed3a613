"""Report labels for checks, check categories and run-level results."""

ROW_COUNT = "Row Count Match"
CHECKSUM = "Checksum Match"
NULL_KEY = "Null PK"
DUPLICATE_KEY = "Duplicate PK"
NULL_COUNT = "NULL Count"
NON_NULL_COUNT = "Column Count"
DISTINCT_VALUES = "Distinct Values"
MIN = "MIN"
MAX = "MAX"
SUM = "SUM"
MAX_LENGTH = "Max String Length"
REJECTED_ROWS = "Rejected Rows"
CHANGED_ROWS = "Changed Rows"
ORPHAN_ROWS = "Orphan Rows"
TOTAL_ROW_COUNT = "Total Row Count Match"
MATCH_RATIO = "Table-Level Match Ratio"
WARNINGS = "Validation Warnings"

COMPLETENESS = "completeness"
INTEGRITY = "integrity"
ACCURACY = "accuracy"

# Placeholder column name for table-level checks, and placeholder table name for run-level checks.
TABLE_SCOPE = "*"
RUN_SCOPE = "_SUMMARY"
