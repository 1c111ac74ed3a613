"""Conversions for UTC TIMESTAMP_NTZ values that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)
MICROSECOND_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Reader and writer options for text formats, which default to millisecond precision.
MICROSECOND_OPTIONS = {
    "timestampNTZFormat": MICROSECOND_FORMAT,
    "timestampFormat": f"{MICROSECOND_FORMAT}XXXXX",
}


def as_instant(utc_time: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to a TIMESTAMP representing the same instant."""
    return F.timestamp_seconds(epoch_seconds(utc_time))


def as_utc_time(value: Column, data_type: DataType) -> Column:
    """Convert any date or timestamp type to a UTC TIMESTAMP_NTZ."""
    if isinstance(data_type, TimestampType):
        return _epoch() + F.unix_micros(value) * F.expr("INTERVAL 1 MICROSECOND")
    return value.cast("timestamp_ntz")


def epoch_seconds(utc_time: Column) -> Column:
    """Return seconds since the Unix epoch as an exact decimal (negative before 1970)."""
    return (utc_time - _epoch()).cast("decimal(19,6)")


def format_timestamp_micros(utc_time: Column) -> Column:
    """Format a timestamp with microsecond precision, e.g. 2025-01-02 03:04:05.000000."""
    text = utc_time.cast("string")
    padding = F.when(text.contains("."), "0").otherwise(".000000")
    return F.rpad(text, len(MICROSECOND_FORMAT), padding)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
