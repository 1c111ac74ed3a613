"""Parse and map column types as declared in database catalogs, such as 'VARCHAR2(30)'."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftproof.functions.logic import first_matching_label, null_to_zero
from shiftproof.functions.text import INTEGER_PATTERN, contains_any, is_full_match

UNLIMITED_LENGTH = -1

# Target type -> source types that map to it regardless of size.
_FIXED_TARGETS = {
    "DATETIME2": ["DATE", "DATETIME"],
    "DATETIME2(7)": ["TIMESTAMP"],
    "NVARCHAR(MAX)": [
        "CLOB",
        "NCLOB",
        "LONG",
        "TEXT",
        "NTEXT",
        "SQL_VARIANT",
        "GEOGRAPHY",
        "GEOMETRY",
        "HIERARCHYID",
    ],
    "VARBINARY(MAX)": ["BLOB", "LONG RAW", "IMAGE"],
    "XML": ["XMLTYPE"],
    "REAL": ["BINARY_FLOAT"],
    "FLOAT": ["BINARY_DOUBLE"],
    "INT": ["INTEGER"],
    "DECIMAL(19,4)": ["MONEY"],
    "DECIMAL(10,4)": ["SMALLMONEY"],
}
# Target type -> source types that map to it with their length preserved.
_SIZED_TARGETS = {
    "NVARCHAR": ["VARCHAR2", "NVARCHAR2", "NVARCHAR"],
    "VARCHAR": ["VARCHAR"],
    "NCHAR": ["CHAR", "NCHAR"],
    "VARBINARY": ["RAW", "VARBINARY"],
    "BINARY": ["BINARY"],
}
# Maximum number of digits guaranteed to fit in each integer type.
INTEGER_DIGITS = {"SMALLINT": 4, "INT": 9, "BIGINT": 18}
# Maximum string length the target supports without a MAX type.
MAX_SIZED_TEXT_LENGTH = 4000
# Source types with no target equivalent.
UNSUPPORTED_TYPES = ["BFILE", "ANYDATA"]
# Source types whose conversion is risky at any size.
_HIGH_RISK = [
    "LONG RAW",
    *"LONG IMAGE SQL_VARIANT GEOGRAPHY GEOMETRY".split(),
    *UNSUPPORTED_TYPES,
]
_MEDIUM_RISK = (
    "CLOB NCLOB BLOB XMLTYPE TEXT NTEXT HIERARCHYID MONEY DATE FLOAT RAW".split()
)


def base_type(data_type: Column | str) -> Column:
    """Uppercase a type and strip its size arguments.

    For example, 'timestamp(6) with time zone' becomes 'TIMESTAMP WITH TIME ZONE'.
    """
    return F.trim(F.regexp_replace(F.upper(data_type), r"\([^)]*\)", ""))


def normalize_type(data_type: Column | str) -> Column:
    """The type upper-cased and without spaces: 'decimal(10, 2) ' is 'DECIMAL(10,2)'."""
    return F.replace(F.upper(data_type), F.lit(" "))


def type_name(normalized_type: Column) -> Column:
    """Return the part of a normalized type before its first parenthesis."""
    return F.substring_index(normalized_type, "(", 1)


def type_arguments(normalized_type: Column) -> Column:
    """Return the text in a normalized type's first parentheses, or an empty string if absent."""
    return F.regexp_extract(normalized_type, r"\(([^)]*)\)", 1)


def type_argument_at(normalized_type: Column, position: int) -> Column:
    """Return the integer at zero-based `position` in the first parentheses, or null if absent."""
    integers = F.regexp_extract_all(
        type_arguments(normalized_type), F.lit(INTEGER_PATTERN), 0
    )
    return F.get(integers, position).try_cast("decimal(38,0)")


def needs_length(data_type: Column | str) -> Column:
    """Return whether a complete declaration of the type requires a length."""
    return contains_any(F.upper(data_type), ["CHAR", "RAW", "BINARY"])


def propagates_length(base_name: Column) -> Column:
    """Return whether the target type inherits this source type's length."""
    return base_name.isin(
        [name for source_types in _SIZED_TARGETS.values() for name in source_types]
    )


def needs_precision_and_scale(data_type: Column | str) -> Column:
    """Return whether a complete declaration of the type requires a precision and scale."""
    return contains_any(F.upper(data_type), ["NUMBER", "DECIMAL", "NUMERIC", "FLOAT"])


def sizes_match(
    normalized_type: Column, length: Column, precision: Column, scale: Column
) -> Column:
    """Return whether a normalized type's size arguments match the given sizes, or true if absent."""
    name = type_name(normalized_type)
    arguments = F.split(type_arguments(normalized_type), ",")
    first_arg = F.get(arguments, 0)
    second_arg = F.coalesce(F.get(arguments, 1), F.lit("0"))
    declared_length = F.when(first_arg == "MAX", UNLIMITED_LENGTH).otherwise(
        _parse_integer(first_arg)
    )
    precision_and_scale_match = (_parse_integer(first_arg) == precision) & (
        _parse_integer(second_arg) == scale
    )
    return (
        F.when(~normalized_type.contains("("), True)
        .when(
            name.contains("CHAR") | name.contains("BINARY"), declared_length == length
        )
        .when(name.isin("DECIMAL", "NUMERIC"), precision_and_scale_match)
        .otherwise(True)
        .eqNullSafe(True)
    )


def target_type(
    base_name: Column, length: Column, precision: Column, scale: Column
) -> Column:
    """Map a source type and its declared size to a target type, or null if unsupported."""
    scale = null_to_zero(scale)
    length_suffix = F.when(length >= 1, F.format_string("(%d)", length)).otherwise(
        "(MAX)"
    )
    decimal_suffix = F.when(
        precision.isNotNull(), F.format_string("(%d,%d)", precision, scale)
    )
    integer_type = first_matching_label(
        {
            name: (scale == 0) & (precision <= max_digits)
            for name, max_digits in INTEGER_DIGITS.items()
        }
    )
    numeric_type = F.coalesce(
        integer_type,
        F.concat(F.lit("DECIMAL"), decimal_suffix),
        F.lit("DECIMAL(38,10)"),
    )
    fixed_type = first_matching_label(
        {name: base_name.isin(sources) for name, sources in _FIXED_TARGETS.items()}
    )
    sized_type = first_matching_label(
        {name: base_name.isin(sources) for name, sources in _SIZED_TARGETS.items()}
    )
    return (
        F.when(base_name == "NUMBER", numeric_type)
        .when(
            base_name.isin("DECIMAL", "NUMERIC"),
            F.concat_ws("", base_name, decimal_suffix),
        )
        .when(base_name.endswith("TIME ZONE"), "DATETIMEOFFSET(7)")
        .when(base_name.startswith("INTERVAL"), "VARCHAR(50)")
        .when(
            ~base_name.isin(UNSUPPORTED_TYPES),
            F.coalesce(fixed_type, F.concat(sized_type, length_suffix), base_name),
        )
    )


def conversion_risk(base_name: Column, length: Column, precision: Column) -> Column:
    """Rate the risk that converting a source type alters its values: 'Low', 'Medium' or 'High'."""
    is_number = base_name == "NUMBER"
    is_unbounded = is_number & (null_to_zero(precision) == 0)
    is_long_text = base_name.isin("VARCHAR2", "NVARCHAR2", "VARCHAR") & (
        length > MAX_SIZED_TEXT_LENGTH
    )
    is_oversized = is_long_text | (is_number & (precision > INTEGER_DIGITS["BIGINT"]))
    return first_matching_label(
        {
            "High": base_name.isin(_HIGH_RISK)
            | base_name.startswith("INTERVAL")
            | is_unbounded,
            "Medium": base_name.isin(_MEDIUM_RISK)
            | base_name.endswith("TIME ZONE")
            | is_oversized,
        },
        otherwise="Low",
    )


def _parse_integer(text: Column) -> Column:
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("long"))
