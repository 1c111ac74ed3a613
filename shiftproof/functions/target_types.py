"""Column type conversion and validation for the target SQL dialect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftproof.functions.arrays import let
from shiftproof.functions.declared_types import (
    MAX_SIZED_TEXT_LENGTH,
    UNLIMITED_LENGTH,
    UNSUPPORTED_TYPES,
    base_type,
    normalize_type,
    type_argument_at,
    type_name,
)
from shiftproof.functions.logic import holds, null_to_zero, build_struct, lookup_value
from shiftproof.functions.numbers import MAX_PRECISION
from shiftproof.functions.text import normalize_identifier, trim_to_null, is_full_match

# Source types that map to a fixed target type. The declared size is dropped.
_TYPE_REPLACEMENTS = {
    "CLOB": "NVARCHAR(MAX)",
    "NCLOB": "NVARCHAR(MAX)",
    "LONG": "NVARCHAR(MAX)",
    "BLOB": "VARBINARY(MAX)",
    "LONG RAW": "VARBINARY(MAX)",
    "XMLTYPE": "XML",
    "BINARY_FLOAT": "REAL",
    "BINARY_DOUBLE": "FLOAT",
}
# Source types that have a different name in the target. The declared size is preserved.
_TYPE_RENAMES = {
    "VARCHAR2": "NVARCHAR",
    "NVARCHAR2": "NVARCHAR",
    "CHAR": "NCHAR",
    "NUMBER": "DECIMAL",
    "RAW": "VARBINARY",
    "DATE": "DATETIME2",
}
# Maximum length or precision of each parameterized target type.
_MAX_SIZES = {
    **dict.fromkeys(["NCHAR", "NVARCHAR"], MAX_SIZED_TEXT_LENGTH),
    **dict.fromkeys(["CHAR", "VARCHAR", "BINARY", "VARBINARY"], 8000),
    **dict.fromkeys(["DECIMAL", "NUMERIC"], MAX_PRECISION),
    **dict.fromkeys(["TIME", "DATETIME2", "DATETIMEOFFSET"], 7),
    "FLOAT": 53,
}
# Target types without a size parameter. LOB types cannot be used in a key or index.
_LOB_TYPES = "TEXT NTEXT IMAGE XML GEOGRAPHY GEOMETRY".split()
_OTHER_UNSIZED_TYPES = """
    BIT TINYINT SMALLINT INT INTEGER BIGINT REAL MONEY SMALLMONEY DATETIME SMALLDATETIME
    UNIQUEIDENTIFIER SQL_VARIANT HIERARCHYID
""".split()
_VARIABLE_LENGTH_TYPES = ["NVARCHAR", "VARCHAR", "VARBINARY"]
_DECIMAL_TYPES = ["DECIMAL", "NUMERIC"]


def normalized_type(source_type: Column, target_type: Column) -> Column:
    """Convert a proposed type to the target dialect, returning null if it is unsupported.

    Falls back to `source_type` if `target_type` is missing. If either is a timestamp or interval
    type, the result is a fixed target type chosen to avoid data loss.
    """

    def convert_type(parts: Column) -> Column:
        source_base = parts["source"]
        proposed_base = parts["base"]
        size = parts["size"]
        name = F.coalesce(lookup_value(proposed_base, _TYPE_RENAMES), proposed_base)
        length = F.regexp_extract(size, r"\A\(([0-9]+)\)\z", 1).try_cast("double")
        replacement = lookup_value(proposed_base, _TYPE_REPLACEMENTS)
        is_unbounded_number = (
            name.isin(_DECIMAL_TYPES) & (size == "") & (source_base == "NUMBER")
        )
        return (
            F.when(
                source_base.endswith("TIME ZONE") | proposed_base.endswith("TIME ZONE"),
                "DATETIMEOFFSET(7)",
            )
            .when(
                (source_base == "TIMESTAMP") | (proposed_base == "TIMESTAMP"),
                "DATETIME2(7)",
            )
            .when(
                source_base.contains("INTERVAL") | proposed_base.contains("INTERVAL"),
                "VARCHAR(50)",
            )
            .when(replacement.isNotNull(), replacement)
            .when(
                name.isin("NVARCHAR", "NCHAR") & (length > MAX_SIZED_TEXT_LENGTH),
                "NVARCHAR(MAX)",
            )
            .when(is_unbounded_number, F.concat(name, F.lit("(38,10)")))
            .when(~proposed_base.isin(UNSUPPORTED_TYPES), F.concat(name, size))
        )

    proposed_type = F.coalesce(trim_to_null(target_type), source_type)
    size = F.regexp_extract(normalize_type(proposed_type), r"\([^)]*\)", 0)
    source_base, proposed_base = (
        F.regexp_replace(base_type(t), " +", " ") for t in (source_type, proposed_type)
    )
    return let(
        build_struct(source=source_base, base=proposed_base, size=size), convert_type
    )


def creatable_type(source_type: Column, target_type: Column) -> Column:
    """Return `normalized_type` in a form valid for DDL, or null if the target would reject it.

    Variable-length types use MAX if their length exceeds the limit or is omitted, since it would
    default to 1. A FLOAT whose precision exceeds the limit becomes the target's widest FLOAT.
    """

    def to_ddl_type(data_type: Column) -> Column:
        name = type_name(data_type)
        size = type_argument_at(data_type, 0)
        min_size = F.when(name.contains("TIME"), 0).otherwise(1)
        has_valid_size = holds(size.between(min_size, lookup_value(name, _MAX_SIZES)))
        has_valid_syntax = is_full_match(
            data_type, r"\w+\([0-9]+\)|(?:DECIMAL|NUMERIC)\([0-9]+,[0-9]+\)"
        )
        return (
            F.when(
                has_valid_syntax
                & has_valid_size
                & (null_to_zero(type_argument_at(data_type, 1)) <= size),
                data_type,
            )
            .when(name.isin(_VARIABLE_LENGTH_TYPES), F.concat(name, F.lit("(MAX)")))
            .when(name == "FLOAT", name)
            .when(
                data_type.isin(*_MAX_SIZES, *_LOB_TYPES, *_OTHER_UNSIZED_TYPES),
                data_type,
            )
        )

    normalized = normalized_type(source_type, target_type)
    return let(
        F.regexp_replace(normalized, r"(?<=[0-9])(?:BYTE|CHAR)\)", ")"), to_ddl_type
    )


def format_catalog_type(
    name: Column, length: Column, precision: Column, scale: Column
) -> Column:
    """Build the type string of an existing target column from its catalog metadata."""
    name = base_type(name)
    size = (
        F.when(
            name.isin(_DECIMAL_TYPES),
            F.concat(precision, F.lit(","), null_to_zero(scale)),
        )
        .when(name.isin(_VARIABLE_LENGTH_TYPES) & (length == UNLIMITED_LENGTH), "MAX")
        .when(name.endswith("CHAR") | name.endswith("BINARY"), length.cast("string"))
    )
    return F.concat_ws("", name, F.concat(F.lit("("), size, F.lit(")")))


def is_indexable(data_type: Column) -> Column:
    """Check whether a column of this target type can be used in a key or index."""
    return ~(data_type.endswith("(MAX)") | data_type.isin(_LOB_TYPES))


def strip_default_sizes(data_type: Column) -> Column:
    """Reduce a target type to its shortest form so that equivalent types compare equal."""
    return F.regexp_replace(
        data_type, r",0(?=\))|(?<=TIME|TIME2|OFFSET)\(7\)|(?<=INT)EGER", ""
    )


def is_required(is_nullable: Column | str) -> Column:
    """Check whether a catalog or mapping nullability flag marks the column as NOT NULL."""
    return holds(normalize_identifier(is_nullable).isin("N", "NO"))
