"""Analyze and normalize the source code of stored procedures and views."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source dialect constructs (uppercase literals) mapped to migration guidance. High signals have no
# target equivalent and require a redesign; medium signals only require a syntax change.
HIGH_SIGNALS = {
    "SYS_REFCURSOR": "Drop the cursor variable and let the procedure end in the SELECT itself.",
    "%ROWTYPE": "Declare one variable for each column that is used, or a table variable.",
    "%TYPE": "Look up the column's target type and write it out in the DECLARE.",
    "DBMS_": "Replace each package call: PRINT for output, WAITFOR DELAY for sleeping.",
    "BULK COLLECT": "Fill a table variable or temporary table with INSERT ... SELECT.",
    "FORALL": "Write one INSERT, UPDATE or DELETE that joins the rows it loops over.",
    "PRAGMA": "Remove it. An autonomous transaction needs a connection of its own.",
    "UTL_": "Use CONVERT for raw data, and move file, mail and web access out of the database.",
    "EXECUTE IMMEDIATE": "Call sp_executesql with parameters, and translate its statement too.",
    "CURSOR ": "Prefer one set-based statement; else use a LOCAL cursor with @@FETCH_STATUS.",
    "EXCEPTION": "Use BEGIN TRY and BEGIN CATCH. A missing row raises nothing: test @@ROWCOUNT.",
}
MEDIUM_SIGNALS = {
    "NVL": "Use COALESCE, and IIF for NVL2. Empty text is not null in the target.",
    "SYSDATE": "Use GETDATE(), and DATEADD where days are added to it.",
    "DECODE": "Use CASE, with IS NULL wherever a null is meant to match.",
    "TO_DATE": "Use CONVERT to DATETIME2 with the style number of the format.",
    "TO_CHAR": "Use CAST to NVARCHAR, or FORMAT where a format is given.",
    "TO_NUMBER": "Use CAST to a DECIMAL that states its precision and scale.",
    "ROWNUM": "Use TOP for a limit and ROW_NUMBER() for numbering, each with an ORDER BY.",
    "DUAL": "Leave out the FROM clause; a SELECT needs none.",
    "||": "Use CONCAT, which skips nulls as the source does; + would not.",
    "MERGE": "End MERGE with a semicolon, and move each WHERE into its WHEN ... AND.",
    "SEQUENCE": "Create the sequence in the target, starting above its current value.",
    ".NEXTVAL": "Use NEXT VALUE FOR, which may not stand in a subquery or a view.",
}

_WORD_START = r"(?<![\p{L}\p{N}_])"
_WORD_END = r"(?![\p{L}\p{N}_])"
_DDL_VERB = r"(?:CREATE\s+OR\s+ALTER|ALTER|CREATE)"
_PROCEDURE_HEADER = rf"(?=[AC]){_WORD_START}{_DDL_VERB}\s+PROC(?:EDURE)?{_WORD_END}"
# Anchor each match to the end of the previous one, so the search stops at the first unclosed comment
# instead of rescanning the remaining text from every later one.
_UP_TO_BLOCK_COMMENT = r"(?s)\G((?:[^/]++|/(?!\*))*+)/\*.*?\*/"


def find_signals(upper_code: Column, signals: Iterable[str]) -> Column:
    """Return the names of the signals found anywhere in uppercase code, in the given order."""
    matches = [
        F.when(upper_code.contains(signal), signal.strip()) for signal in signals
    ]
    return F.array_compact(F.array(*matches))


def normalised_code(code: Column) -> Column:
    """Strip comments, quoting and the default schema from SQL, and normalize case and whitespace."""
    without_comments = _apply_rewrites(
        code, [(r"--[^\n]*", " "), (_UP_TO_BLOCK_COMMENT, "$1 ")]
    )
    with_standard_header = F.regexp_replace(
        F.upper(without_comments), _PROCEDURE_HEADER, "CREATE PROCEDURE"
    )
    unquoted = F.translate(with_standard_header, "[]", "")
    return F.trim(
        _apply_rewrites(unquoted, [(rf"(?=D){_WORD_START}DBO\.", ""), (r"\s+", " ")])
    )


def _apply_rewrites(text: Column, rules: list[tuple[str, str]]) -> Column:
    return reduce(lambda acc, rule: F.regexp_replace(acc, *rule), rules, text)
