"""Exact sums of floating-point columns, with no precision loss and so no row order dependence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.arrays import let
from shiftproof.functions.logic import null_to_zero, build_struct
from shiftproof.functions.numbers import finite_or_null

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"


def compute_exact_sums(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `total` of the finite values per `column_name`, as a plain decimal string.

    Each value's string form is parsed as an integer times a power of ten. The integers are summed
    per exponent (a few hundred at most) and then combined. Columns with no finite value are omitted.
    """
    value_structs = [
        build_struct(column_name=name, text=finite_or_null(F.col(name)).cast("string"))
        for name in columns
    ]
    mantissa, exponent = (F.get(F.split("text", "E"), index) for index in (0, 1))
    power = null_to_zero(exponent.cast("int")) - F.length(
        F.substring_index(mantissa, ".", -1)
    )
    digits = F.replace(mantissa, F.lit(".")).cast(_INTEGER_DECIMAL_TYPE)
    return (
        df.select(F.inline(F.array(*value_structs)))
        .filter(F.col("text").isNotNull())
        .groupBy("column_name", power.alias("power"))
        .agg(F.sum(digits).alias("digits"))
        .groupBy("column_name")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("power", "digits"))).alias(
                "by_power"
            )
        )
        .select("column_name", _sum_with_carry(F.col("by_power")).alias("total"))
    )


def _sum_with_carry(sums_by_power: Column) -> Column:
    """Add with carry from the lowest power up. A negative final carry means a negative sum."""
    required_powers = F.concat(F.map_keys(sums_by_power), F.lit([-1, 0]))
    powers = F.sequence(F.array_min(required_powers), F.array_max(required_powers))

    def sum_with_sign(sign: int) -> Column:
        def prepend_digit(acc: Column, power: Column) -> Column:
            subtotal = (
                acc["carry"]
                + null_to_zero(F.try_element_at(sums_by_power, power)) * sign
            )
            digit = F.pmod(subtotal, 10)
            text = F.concat_ws("", digit, F.when(power == 0, "."), acc["text"])
            return build_struct(
                carry=((subtotal - digit) / 10).cast(_INTEGER_DECIMAL_TYPE), text=text
            )

        initial = build_struct(carry=F.lit(0).cast(_INTEGER_DECIMAL_TYPE), text="")
        return F.aggregate(
            powers,
            initial,
            prepend_digit,
            lambda acc: F.concat(acc["carry"], acc["text"]),
        )

    negative = F.concat(F.lit("-"), sum_with_sign(-1))
    signed = let(
        sum_with_sign(1),
        lambda text: F.when(text.startswith("-"), negative).otherwise(text),
    )
    unpadded = F.regexp_replace(signed, r"\A(-?)0+(?=[0-9])", "$1")
    return F.rtrim(F.rtrim(unpadded, F.lit("0")), F.lit("."))
