"""Validate and infer target types by profiling column values, in one scan per table."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from shiftproof.functions.canonical import format_plain_number
from shiftproof.functions.conversion import convert
from shiftproof.functions.declared_types import INTEGER_DIGITS, MAX_SIZED_TEXT_LENGTH
from shiftproof.functions.logic import (
    first_matching_label,
    holds,
    null_to_zero,
    pass_or_fail,
    build_struct,
)
from shiftproof.functions.numbers import MAX_PRECISION, comparable_decimal
from shiftproof.functions.text import (
    DECIMAL_PATTERN,
    column_named,
    trim_to_null,
    is_full_match,
)
from shiftproof.functions.times import as_utc_time, epoch_seconds
from shiftproof.operators.shapes import aggregate_to_rows

# Codes with leading zeros, such as postal codes, must remain strings.
_PLAIN_NUMBER_PATTERN = r"[+-]?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"


@dataclass(frozen=True)
class _NumberRange:
    least: Decimal | int
    greatest: Decimal | int
    scale: int = 0

    @classmethod
    def of_decimal(cls, precision: int = 18, scale: int = 0) -> "_NumberRange":
        max_unscaled = "9" * precision
        return cls(
            Decimal(f"-{max_unscaled}E-{scale}"),
            Decimal(f"{max_unscaled}E-{scale}"),
            scale,
        )


_INTEGER_RANGES = {
    "TINYINT": _NumberRange(0, 255),
    "SMALLINT": _NumberRange(-(2**15), 2**15 - 1),
    "INT": _NumberRange(-(2**31), 2**31 - 1),
    "BIGINT": _NumberRange(-(2**63), 2**63 - 1),
}


@dataclass(frozen=True)
class _ConversionIssues:
    """Predicates that flag failed or lossy conversions."""

    unconvertible: Column | bool = False
    oversize: Column | bool = False
    rounded: Column | bool = False


def numeric_fit(rows: DataFrame, targets: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Count values that overflow or get rounded at each column's target precision and scale."""

    def check_column(name: str, precision: int, scale: int) -> Column:
        issues = _detect_numeric_issues(
            rows.schema[name], _NumberRange.of_decimal(precision, scale)
        )
        overflow_count = F.count_if(issues.oversize)
        scale_loss_count = F.count_if(issues.rounded)
        return build_struct(
            column_name=name,
            target_precision=precision,
            target_scale=scale,
            checked_rows=F.count(column_named(name)),
            overflow_rows=overflow_count,
            scale_loss_rows=scale_loss_count,
            status=pass_or_fail(overflow_count + scale_loss_count == 0),
        )

    return aggregate_to_rows(
        rows, [check_column(name, *spec) for name, spec in targets.items()]
    )


def type_risks(rows: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Rate declared target types such as 'DECIMAL(10,2)' by the values that would not survive."""

    def count_issues(name: str, target_type: str) -> Column:
        issues = _detect_conversion_issues(rows.schema[name], target_type)
        return build_struct(
            column_name=name,
            target_type=target_type,
            unconvertible_rows=F.count_if(F.lit(issues.unconvertible)),
            oversize_rows=F.count_if(F.lit(issues.oversize)),
            rounded_rows=F.count_if(F.lit(issues.rounded)),
        )

    has_issue = {
        kind: F.col(f"{kind}_rows") > 0
        for kind in ("unconvertible", "oversize", "rounded")
    }
    risk_levels = {
        "High": has_issue["unconvertible"] | has_issue["oversize"],
        "Medium": has_issue["rounded"],
    }
    return aggregate_to_rows(
        rows, [count_issues(*entry) for entry in target_types.items()]
    ).withColumns(
        {
            "risk": first_matching_label(risk_levels, "Low"),
            "reason": first_matching_label(has_issue, "fits"),
        }
    )


def narrowest_types(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest target type that fits all values in each column."""
    trimmed = rows.select(
        [_to_trimmed_string(rows.schema[name]).alias(name) for name in columns]
    )
    stats = aggregate_to_rows(
        trimmed, [_aggregate_type_evidence(rows.schema[name]) for name in columns]
    )
    length = F.col("max_length")
    int_digits = F.col("int_digits")
    scale = F.col("max_scale")
    is_text = (F.col("numeric_count") < F.col("value_count")) | (
        int_digits + scale > MAX_PRECISION
    )
    integer_type = first_matching_label(
        {
            name: (scale == 0) & (int_digits <= max_digits)
            for name, max_digits in INTEGER_DIGITS.items()
        }
    )
    proposed_type = (
        F.when(F.col("value_count") == 0, "NVARCHAR(1)")
        .when(is_text & (length > MAX_SIZED_TEXT_LENGTH), "NVARCHAR(MAX)")
        .when(is_text, F.format_string("NVARCHAR(%d)", length))
        .when(F.col("only_bits"), "BIT")
        .otherwise(
            F.coalesce(
                integer_type,
                F.format_string("DECIMAL(%d,%d)", int_digits + scale, scale),
            )
        )
    )
    return stats.withColumn("proposed_type", proposed_type).drop("only_bits")


def _aggregate_type_evidence(field: StructField) -> Column:
    """Aggregate a column's trimmed string values into statistics for type inference."""
    text = column_named(field.name)
    is_exact_numeric = isinstance(field.dataType, (IntegralType, DecimalType))
    is_number = (
        text.isNotNull()
        if is_exact_numeric
        else is_full_match(text, _PLAIN_NUMBER_PATTERN)
    )
    point_pos = F.instr(text, ".")
    sign_length = (text.startswith("-") | text.startswith("+")).cast("int")
    int_digits = (
        F.when(point_pos > 0, point_pos - 1).otherwise(F.length(text)) - sign_length
    )
    scale = F.when(point_pos > 0, F.length(F.rtrim(text, F.lit("0"))) - point_pos)
    return build_struct(
        column_name=field.name,
        value_count=F.count_if(text != ""),
        numeric_count=F.count_if(is_number),
        max_length=null_to_zero(F.max(F.length(text))),
        int_digits=null_to_zero(F.max(F.when(is_number, int_digits))),
        max_scale=null_to_zero(F.max(F.when(is_number, scale))),
        only_bits=F.bool_and(text.isin("", "0", "1")),
    )


def _to_trimmed_string(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType):
        return format_plain_number(column_named(field.name), field.dataType)
    return F.trim(column_named(field.name).cast("string"))


def _detect_conversion_issues(
    field: StructField, target_type: str
) -> _ConversionIssues:
    type_name, _, arguments = target_type.upper().replace(" ", "").partition("(")
    sizes = [int(size) for size in re.findall("[0-9]+", arguments)]
    if type_name in _INTEGER_RANGES:
        return _detect_numeric_issues(field, _INTEGER_RANGES[type_name])
    if type_name in ("DECIMAL", "NUMERIC"):
        return _detect_numeric_issues(field, _NumberRange.of_decimal(*sizes))
    if type_name == "DATETIME2":
        return _detect_timestamp_issues(field, *sizes)
    if type_name.endswith("CHAR"):
        length = F.length(F.rtrim(column_named(field.name).cast("string")))
        return _ConversionIssues(oversize=length > sizes[0] if sizes else False)
    raise ValueError(f"Cannot rate values against the type {target_type}")


def _detect_numeric_issues(
    field: StructField, target_range: _NumberRange
) -> _ConversionIssues:
    number = column_named(field.name)
    is_number = number.isNotNull()
    unconvertible = False
    if isinstance(field.dataType, StringType):
        text = trim_to_null(number)
        is_number = is_full_match(text, DECIMAL_PATTERN)
        unconvertible = ~is_number
        number = comparable_decimal(text, target_range.scale)
        loses_scale = text.rlike(rf"\.[0-9]{{{target_range.scale}}}0*[1-9]")
    else:
        loses_scale = number != F.round(number, target_range.scale)
    overflows = ~holds(number.between(target_range.least, target_range.greatest))
    return _ConversionIssues(
        unconvertible, is_number & overflows, is_number & loses_scale
    )


def _detect_timestamp_issues(
    field: StructField, precision: int = 7
) -> _ConversionIssues:
    value = column_named(field.name)
    if isinstance(field.dataType, StringType):
        value = trim_to_null(value)
        timestamp = convert(value, field.dataType, TimestampNTZType())
    else:
        timestamp = as_utc_time(value, field.dataType)
    seconds = epoch_seconds(timestamp)
    return _ConversionIssues(
        unconvertible=value.isNotNull() & timestamp.isNull(),
        rounded=seconds != F.round(seconds, precision),
    )
