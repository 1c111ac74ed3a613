"""Lossless reading and writing of tables as delimited text files.

Files with multiline records are not splittable, so line breaks and other reserved characters are
percent-encoded to keep each record on a single line.
"""

from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from shiftproof.functions.text import column_named
from shiftproof.functions.times import MICROSECOND_OPTIONS
from shiftproof.operators.mapping import UNPARSED_RECORD
from shiftproof.scratch import materialize

# The percent sign must come first so that it is encoded first and decoded last.
_RESERVED_CHARS = '%|"\\\r\n\0\N{BYTE ORDER MARK}'
_CSV_OPTIONS = {
    **MICROSECOND_OPTIONS,
    "sep": "|",
    "header": True,
    "encoding": "UTF-8",
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_delimited(df: DataFrame, path: str) -> None:
    """Write `df` as delimited text to a new directory."""
    encoded_df = df.select(
        [_encode_field(field).alias(field.name) for field in df.schema]
    )
    # Without quoting, a record containing only spaces would be skipped as a blank line.
    encoded_df.write.options(**_CSV_OPTIONS).csv(path, quoteAll=True)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read delimited files using `schema`, keeping malformed records in `unparsed_record`.

    The read fails if a file's header does not match the schema.
    """
    csv_schema = StructType()
    for field in schema:
        csv_schema.add(
            field.name, "string" if field.dataType == BinaryType() else field.dataType
        )
    csv_schema.add(UNPARSED_RECORD, "string")
    reader = spark.read.options(
        **_CSV_OPTIONS, columnNameOfCorruptRecord=UNPARSED_RECORD
    )
    decoded_columns = [_decode_field(field).alias(field.name) for field in schema]
    # With column pruning, Spark only detects parse errors in the columns a query uses. Materialize
    # all columns so that whether a record is malformed does not depend on later projections.
    raw_df = reader.csv(path, csv_schema, enforceSchema=False)
    return materialize(raw_df.select(*decoded_columns, UNPARSED_RECORD))


def _encode_field(field: StructField) -> Column:
    column = column_named(field.name)
    if isinstance(field.dataType, StringType):
        return _replace_all(column, [(char, quote(char)) for char in _RESERVED_CHARS])
    return F.hex(column) if isinstance(field.dataType, BinaryType) else column


def _decode_field(field: StructField) -> Column:
    column = column_named(field.name)
    if isinstance(field.dataType, StringType):
        return _replace_all(
            column, [(quote(char), char) for char in _RESERVED_CHARS[::-1]]
        )
    return F.unhex(column) if isinstance(field.dataType, BinaryType) else column


def _replace_all(column: Column, replacements: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), replacements, column
    )
