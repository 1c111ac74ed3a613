"""Translate PL/SQL constructs that have a direct T-SQL equivalent.

This module applies regex rewrites; it is not a compiler. Constructs with no reliable equivalent are
left unchanged, and `open_constructs` reports them for manual conversion. All patterns expect code
masked by `mask_strings_and_comments`.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftproof.functions.naming import bracketed

_SEGMENT = r"(?s)'(?:[^']++|'')*+'|--[^\n]*+|/\*.*?(?:\*/|\z)|[^'/-]++|."
_STRING = r"'[0-9A-F]*+'"
_NAME = r"[\p{L}_][\p{L}0-9_$#]*+"
_PATH = rf"{_NAME}(?:\.{_NAME})*+"
_PARENTHESES = r"\((?:[^()]++|\((?:[^()]++|\([^()]*+\))*+\))*+\)"
_ARGUMENT = rf"\s*+((?:[^(),;]++|{_PARENTHESES})++)"
_OPERAND = rf"(?:{_STRING}|[0-9]++|{_PATH}(?:{_PARENTHESES})?+)"
_NAME_START = r"(?<![\p{L}0-9_$#@.'])"
_NAME_END = r"(?![\p{L}0-9_$#])"
_WHITESPACE_OR_COMMENTS = r"(?:\s++|/\*[0-9A-F]*+\*/)*+"
_CODE_START = rf"\A({_WHITESPACE_OR_COMMENTS})"
_OUT_CURSOR = r"\s++OUT\s++SYS_REFCURSOR"
_STATEMENT_START = r"((?:;|\*/|\b(?:BEGIN|THEN|ELSE|[IA]S))\s++)"

# PL/SQL date formats mapped to T-SQL CONVERT style codes.
_DATE_STYLES = {"YYYYMMDD": 112, "YYYY-MM-DD": 23, "YYYY-MM-DD HH24:MI:SS": 120}
# PL/SQL variable types mapped to T-SQL types.
_VARIABLE_TYPES = {
    "NUMBER": "DECIMAL(38,10)",
    "VARCHAR2": "NVARCHAR(MAX)",
    "DATE": "DATETIME2",
}
_TYPE = rf"({'|'.join(_VARIABLE_TYPES)})(?:{_PARENTHESES})?+"

# Names allowed before a parenthesis in T-SQL: keywords, then types, then functions that either
# behave the same in both dialects or exist only in T-SQL.
_KNOWN_CALLS = """
    ALL AND ANY AS BETWEEN BY CASE DISTINCT ELSE EXCEPT EXEC EXISTS FROM HAVING IF IN INSERT
    INTERSECT JOIN LIKE NOT ON OR OVER PRINT RETURN ROLLUP SELECT TABLE THEN TOP UNION USING VALUES
    WHEN WHERE WHILE
    CHAR DATETIME2 DECIMAL NCHAR NUMERIC NVARCHAR VARBINARY VARCHAR
    ABS AVG CAST CEILING CHARINDEX COALESCE CONCAT CONVERT COUNT DATEADD DATEDIFF DENSE_RANK
    ERROR_MESSAGE EXP FLOOR FORMAT GETDATE IIF ISNULL LAG LEAD LEN LOWER LTRIM MAX MIN NULLIF POWER
    RANK REPLACE ROW_NUMBER RTRIM SIGN SQRT SUBSTRING SUM TRIM UPPER
""".split()
# Matches constructs T-SQL cannot run: PL/SQL-only keywords and operators, and unrecognized calls.
_SOURCE_ONLY = (
    r"\b(?:(?:SYS_REF)?CURSOR|(?:DBMS|UTL)_\w++|BULK|FORALL|PRAGMA|IMMEDIATE|EXCEPTION|LOOP|ELSIF"
    r"|END\s++(?:IF|CASE)|NUMBER|N?VARCHAR2|PLS_INTEGER|BOOLEAN|N?CLOB|BLOB|ROWNUM|ROWID|CURRVAL"
    r"|CONNECT\s++BY|START\s++WITH|NULLS\s++(?:FIRST|LAST)|FETCH\s++FIRST|FOR\s++UPDATE|NATURAL"
    r"|RETURNING|RAISE|SQLCODE|INTERVAL|SYSTIMESTAMP|CURRENT_DATE|READ\s++ONLY"
    r"|(?:DATE|TIMESTAMP)(?=\s*+')|USING(?=\s*+\((?!\s*+SELECT))|(?<!INSERT\s|MERGE\s)INTO)\b"
    r"|%(?:ROWTYPE|TYPE|ROWCOUNT|(?:NOT)?FOUND)\b|:=|=>|\|\||\(\s*+\+\s*+\)"
    rf"|{_NAME_START}(?<!INTO\s|VIEW\s|PROCEDURE\s)(?!(?:{'|'.join(_KNOWN_CALLS)})\s*+\()"
    rf"{_PATH}(?=\s*+\((?!\s*+\+\s*+\)))"
)
# Keywords that can start a T-SQL statement, or that are reported separately as unsupported.
_KNOWN_STATEMENTS = """
    BEGIN CATCH DECLARE DELETE ELSE END EXEC IF INSERT MERGE PRINT RETURN SELECT SET THROW TRUNCATE
    TRY UPDATE WAITFOR WHEN WHILE WITH
""".split()
_UNKNOWN_STATEMENT = rf"(?:;|\bBEGIN\b|\bDECLARE\b){_WHITESPACE_OR_COMMENTS}(?!(?:{'|'.join(_KNOWN_STATEMENTS)})\b)({_NAME})"
# Conventional prefixes that distinguish variables from columns.
_VARIABLE_PREFIX = r"(?i)\A(?:[GILOPV]|IN|IO|OUT)_"


@dataclass(frozen=True)
class Rewrite:
    """A case-insensitive regex replacement, applied only to code that contains its `trigger`."""

    trigger: str
    pattern: str
    replacement: str

    def apply(self, code: Column, upper_original: Column) -> Column:
        """Apply this rewrite to `code` if `upper_original` contains the trigger."""
        replaced = F.regexp_replace(code, f"(?i){self.pattern}", self.replacement)
        return F.when(upper_original.contains(self.trigger), replaced).otherwise(code)


def _build_date_rewrite(date_format: str, style: int) -> Rewrite:
    masked_format = (
        f"(?:{date_format.encode().hex()}|{date_format.lower().encode().hex()})"
    )
    call_pattern = rf"\bTO_DATE\s*\({_ARGUMENT},\s*'{masked_format}'\s*\)"
    return Rewrite("TO_DATE", call_pattern, f"CONVERT(DATETIME2, $1, {style})")


REWRITES = (
    Rewrite("NVL", r"\bNVL(?=\s*\()", "COALESCE"),
    Rewrite(
        "SYSDATE",
        r"\bSYSDATE\s*([+-])\s*([0-9]++)(?![.\w]|\s*[*/])",
        "DATEADD(day, $1$2, GETDATE())",
    ),
    Rewrite("SYSDATE", r"\bSYSDATE\b", "GETDATE()"),
    Rewrite(".NEXTVAL", rf"\b((?:{_NAME}\.)?{_NAME})\.NEXTVAL\b", "NEXT VALUE FOR $1"),
    Rewrite(
        "TO_NUMBER", rf"\bTO_NUMBER\s*\({_ARGUMENT}\)", "CAST($1 AS DECIMAL(38,10))"
    ),
    Rewrite("TO_CHAR", rf"\bTO_CHAR\s*\({_ARGUMENT}\)", "CAST($1 AS NVARCHAR(MAX))"),
    *(
        _build_date_rewrite(date_format, style)
        for date_format, style in _DATE_STYLES.items()
    ),
    # Only rewrite comparisons with a literal: DECODE treats two nulls as equal, but CASE does not.
    Rewrite(
        "DECODE",
        rf"\bDECODE\s*\({_ARGUMENT},\s*(-?[0-9.]++|(?!''){_STRING})\s*,{_ARGUMENT},{_ARGUMENT}\)",
        "CASE $1 WHEN $2 THEN $3 ELSE $4 END",
    ),
    # Unlike +, CONCAT treats null as an empty string, matching PL/SQL. The first rewrite wraps the
    # whole operand chain in CONCAT, and the second replaces each || with a comma.
    Rewrite(
        "||",
        rf"([,(=]\s*+|\bSELECT\s++)({_OPERAND}(?:\s*+\|\|\s*+{_OPERAND})++)(?!\s*[-+*/|(])",
        "$1CONCAT($2)",
    ),
    Rewrite("||", rf"(\bCONCAT\(|\G(?!\A))({_OPERAND})\s*+\|\|\s*+", "$1$2, "),
    Rewrite("MINUS", r"\bMINUS(?=[\s(]++SELECT\b)", "EXCEPT"),
    Rewrite("CEIL", r"\bCEIL(?=\s*\()", "CEILING"),
    # Only rewrite positive literal positions: PL/SQL counts negative positions from the end.
    Rewrite(
        "SUBSTR",
        rf"\bSUBSTR\s*\({_ARGUMENT},\s*([1-9][0-9]*+)\s*,\s*([1-9][0-9]*+)\s*\)",
        "SUBSTRING($1, $2, $3)",
    ),
    Rewrite("SQLERRM", r"\bSQLERRM\b(?!\s*\()", "ERROR_MESSAGE()"),
    Rewrite("RAISE", r"\bRAISE\s*+;", "THROW;"),
    # T-SQL raises an error on COMMIT or ROLLBACK when no transaction is open.
    *(
        Rewrite(
            keyword, rf"\b{keyword}(?:\s++WORK)?\s*+;", f"IF @@TRANCOUNT > 0 {keyword};"
        )
        for keyword in ("COMMIT", "ROLLBACK")
    ),
    Rewrite(
        "PROCEDURE",
        rf"\bEND\s++(?!(?:IF|LOOP|CASE)\b){_NAME}\s*+;(?={_WHITESPACE_OR_COMMENTS}\z)",
        "END;",
    ),
    # An OUT cursor parameter that is opened once becomes the procedure's result set.
    Rewrite(
        "SYS_REFCURSOR",
        rf"(?s)\A([^;]*?)(?:,\s*+({_NAME}){_OUT_CURSOR}|\(\s*+({_NAME}){_OUT_CURSOR}\s*+\))"
        r"(?>(.*?)\bOPEN\s++(?:\2|\3)\s++FOR\s++)(?=SELECT\b)",
        "$1$4",
    ),
    Rewrite("DUAL", r"(?<!\s)\s++FROM\s+DUAL\b", ""),
    Rewrite(
        "ROWNUM",
        rf"\bDELETE\s+FROM\s+({_PATH})\s+WHERE\s+ROWNUM\s*<=\s*([0-9]++)\s*;",
        "DELETE TOP ($2) FROM $1;",
    ),
    Rewrite(
        "INTO",
        rf"SELECT\s++({_OPERAND})\s++INTO\s++({_NAME})(?!\s*,)",
        "SELECT @$2 = $1",
    ),
    Rewrite(":=", rf"{_STATEMENT_START}({_NAME})\s*:=", "$1SET @$2 ="),
    Rewrite(
        "IMMEDIATE", rf"\bEXECUTE\s+IMMEDIATE\s+({_STRING}|{_NAME})\s*;", "EXEC ($1);"
    ),
    Rewrite("DBMS_OUTPUT", r"\bDBMS_OUTPUT\.PUT_LINE\b", "PRINT "),
    Rewrite(
        "PROCEDURE",
        rf"{_STATEMENT_START}({_NAME})\s++{_TYPE}\s*+:?([;=])",
        "$1DECLARE @$2 $3$4",
    ),
    Rewrite(
        "OUT", rf"([,(]\s*+)({_NAME})\s++(?:IN\s++)?OUT\s++{_TYPE}", "$1@$2 $3 OUTPUT"
    ),
    Rewrite(
        "PROCEDURE",
        rf"([,(]\s*+)({_NAME})\s++(?:IN\s++)?{_TYPE}(?=\s*[,)])",
        "$1@$2 $3",
    ),
    *(
        Rewrite(old_type, rf"(@{_NAME}) {old_type}\b", f"$1 {new_type}")
        for old_type, new_type in _VARIABLE_TYPES.items()
    ),
    Rewrite(
        "PROCEDURE",
        rf"{_CODE_START}(?:CREATE\s+(?:OR\s+REPLACE\s+)?)?PROCEDURE\s+"
        rf"({_PATH}(?:\s*+{_PARENTHESES})?)\s*+[IA]S\b",
        "$1CREATE OR ALTER PROCEDURE $2 AS\nSET NOCOUNT ON;",
    ),
    Rewrite(
        "VIEW",
        rf"{_CODE_START}CREATE\s+(?:OR\s+REPLACE\s+)?VIEW\b",
        "$1CREATE OR ALTER VIEW",
    ),
)


def mask_strings_and_comments(code: Column) -> Column:
    """Hex-encode string literals and comments so that rewrites cannot modify them."""

    def mask(segment: Column) -> Column:
        content = F.substr(segment, F.lit(2), F.length(segment) - 2)
        is_comment = segment.startswith("--") | segment.startswith("/*")
        return (
            F.when(is_comment, _wrap_text("/*", F.hex(segment), "*/"))
            .when(segment.like("'%'"), _wrap_text("'", F.hex(content), "'"))
            .otherwise(segment)
        )

    return F.array_join(F.transform(_split_segments(code), mask), "")


def unmask_strings_and_comments(code: Column) -> Column:
    """Restore the string literals and comments encoded by `mask_strings_and_comments`."""

    def unmask(segment: Column) -> Column:
        content = F.unhex(F.btrim(segment, F.lit("'/*"))).cast("string")
        return (
            F.when(segment.startswith("/*"), content)
            .when(segment.like("'%'"), _wrap_text("'", content, "'"))
            .otherwise(segment)
        )

    return F.array_join(F.transform(_split_segments(code), unmask), "")


def with_view_header(name: Column, code: Column) -> Column:
    """Prepend a CREATE VIEW header if missing, since catalogs often store only the view's query."""
    view_ddl = F.concat(_wrap_text("CREATE VIEW ", bracketed(name), " AS\n"), code)
    return F.when(code.rlike(rf"(?i){_CODE_START}CREATE\b"), code).otherwise(view_ddl)


def find_ambiguous_variables(upper_code: Column) -> Column:
    """Return the names of @-variables that could also refer to a column in a DML statement.

    In PL/SQL the column takes precedence, but detecting that requires the table schema. A name is
    treated as a variable if it has a conventional variable prefix and never appears as a qualified
    name, a SET target or an INSERT column.
    """
    dml_keywords = r"\b(?:SELECT|INSERT|UPDATE|DELETE|MERGE)\b"
    statements = F.array_join(_found(upper_code, rf"({dml_keywords}[^;]*+)"), ";")
    column_lists = _found(
        upper_code, rf"\bINSERT(?:\s++INTO\s++{_PATH})?\s*+\(([^()]*+)\)"
    )
    assignments = _found(statements, r"\bSET\b((?:(?!\bWHERE\b)[^;])*+)")
    columns = F.concat(
        _found(statements, rf"\.({_NAME})"),
        _found(F.array_join(column_lists, ","), f"({_NAME})"),
        _found(F.array_join(assignments, ","), rf"(?:\A|,)\s*+({_NAME})\s*+="),
    )
    used_variables = F.array_intersect(
        _extract_variables(upper_code), _found(statements, f"{_NAME_START}({_NAME})")
    )
    unprefixed = F.filter(used_variables, lambda name: ~name.rlike(_VARIABLE_PREFIX))
    return F.array_union(unprefixed, F.array_intersect(used_variables, columns))


def prefix_variables(code: Column, ambiguous_names: Column) -> Column:
    """Add @ to the remaining references to known @-variables, except those in `ambiguous_names`."""
    names = F.array_except(_extract_variables(F.upper(code)), ambiguous_names)
    name_pattern = _wrap_text(r"(?:\Q", F.array_join(names, r"\E|\Q"), r"\E)")
    reference_pattern = _wrap_text(
        f"(?iu){_NAME_START}", name_pattern, rf"{_NAME_END}(?!\s*+\()"
    )
    prefixed_code = F.regexp_replace(code, reference_pattern, F.lit("@$0"))
    return F.when(
        code.contains("@") & (F.array_size(names) > 0), prefixed_code
    ).otherwise(code)


def open_constructs(upper_code: Column) -> Column:
    """Return a comma-separated list of issues that prevent uppercase code from running as T-SQL.

    Reports a missing header, PL/SQL-only keywords, unrecognized calls and statements, untranslated
    parameters, and undeclared variables.
    """
    declared = _found(
        upper_code, rf"(@{_NAME})\s++(?:DECIMAL|\w*CHAR|DATE\w*|\w*INT|BIT|TABLE)\b"
    )
    undeclared = F.array_except(_found(upper_code, f"(?<!@)(@{_NAME})"), declared)
    signature_pattern = rf"\bPROCEDURE\s++{_PATH}\s*+({_PARENTHESES})"
    parameters = _found(
        F.regexp_extract(upper_code, signature_pattern, 1),
        rf"(?:\A\(|,){_WHITESPACE_OR_COMMENTS}({_NAME})",
    )
    unsupported = [
        _found(upper_code, pattern)
        for pattern in (f"({_SOURCE_ONLY})", _UNKNOWN_STATEMENT)
    ]
    header_issue = F.when(
        ~upper_code.rlike(rf"{_CODE_START}CREATE OR ALTER "), "HEADER"
    )
    return F.concat_ws(
        ",",
        header_issue,
        F.array_distinct(F.concat(*unsupported, parameters, undeclared)),
    )


def _extract_variables(code: Column) -> Column:
    return _found(code, f"(?<!@)@({_NAME})")


def _split_segments(code: Column) -> Column:
    return F.regexp_extract_all(code, F.lit(_SEGMENT), 0)


def _found(code: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(code, F.lit(pattern), 1))


def _wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), text, F.lit(suffix))
