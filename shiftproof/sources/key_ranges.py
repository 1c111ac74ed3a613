"""Table copies range-partitioned by an integer key, so each range can be read independently."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftproof.functions.logic import null_to_zero
from shiftproof.operators.salting import clustered

RANGE_NO = "range_no"
NULL_RANGE = -1
DEFAULT_WIDTH = 50_000

_PARTITION_COLUMN = "from_range"
_RANGES_PER_PARTITION = 256
# These cap the number of partition directories, however sparse the keys are.
_BASE_PARTITION_LIMIT = 64
_ROWS_PER_EXTRA_PARTITION = 1_000_000


@dataclass(frozen=True)
class RangePartitionedCopy:
    """A Parquet copy where range k holds keys in `[low + k * width, low + (k + 1) * width)`.

    One partition per range would create millions of small files for a large table. Instead,
    adjacent ranges share a partition and are sorted within it, so reading one range scans one
    partition and uses Parquet page statistics to skip the other ranges.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    low: int
    width: int = DEFAULT_WIDTH
    ranges_per_folder: int = _RANGES_PER_PARTITION

    def read(self) -> DataFrame:
        """Read all rows, including the `range_no` column."""
        return self._stored().drop(_PARTITION_COLUMN)

    def read_range(self, range_no: int) -> DataFrame:
        """Read a single range. `NULL_RANGE` holds the rows with a null key."""
        in_partition = (
            F.col(_PARTITION_COLUMN) == range_no - range_no % self.ranges_per_folder
        )
        in_range = F.col(RANGE_NO) == range_no
        return (
            self._stored()
            .filter(in_partition & in_range)
            .drop(_PARTITION_COLUMN, RANGE_NO)
        )

    def ranges(self) -> DataFrame:
        """Return the bounds, row count and min/max key of each non-empty range."""
        range_no = F.when(
            F.col(RANGE_NO) != NULL_RANGE, F.col(RANGE_NO).cast("decimal(20,0)")
        )
        start = range_no * self.width + self.low
        return (
            self.read()
            .groupBy(RANGE_NO)
            .agg(
                start.cast("long").alias("range_start"),
                (start + self.width).try_cast("long").alias("range_end"),
                F.count("*").alias("row_count"),
                F.min(self.key).alias("min_key"),
                F.max(self.key).alias("max_key"),
            )
        )

    def write(self, df: DataFrame) -> None:
        """Write the rows, spreading skewed ranges across as many tasks as needed."""
        (
            df.withColumn(RANGE_NO, self._range_of_key())
            .withColumn(
                _PARTITION_COLUMN,
                F.col(RANGE_NO) - F.pmod(RANGE_NO, self.ranges_per_folder),
            )
            .transform(clustered, [_PARTITION_COLUMN])
            .sortWithinPartitions(_PARTITION_COLUMN, self.key)
            .write.partitionBy(_PARTITION_COLUMN)
            .parquet(self.path)
        )

    def _range_of_key(self) -> Column:
        offset = F.col(self.key).cast("decimal(20,0)") - self.low
        return F.coalesce(
            F.call_function("div", offset, F.lit(self.width)), F.lit(NULL_RANGE)
        )

    def _stored(self) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(RANGE_NO, "long")
            .add(_PARTITION_COLUMN, "long")
        )
        return self.spark.read.schema(schema).parquet(self.path)


def copy_in_ranges(
    df: DataFrame, path: str, key: str, width: int = DEFAULT_WIDTH
) -> RangePartitionedCopy:
    """Write a range-partitioned copy starting at the minimum key, and verify its row count."""
    key_bounds = null_to_zero(F.min(key)), null_to_zero(F.max(key))
    min_key, max_key, source_count = df.agg(*key_bounds, F.count("*")).first()
    max_partitions = _BASE_PARTITION_LIMIT + source_count // _ROWS_PER_EXTRA_PARTITION
    ranges_per_partition = max(
        _RANGES_PER_PARTITION, (max_key - min_key) // width // max_partitions + 1
    )
    copy = RangePartitionedCopy(
        df.sparkSession, path, df.schema, key, min_key, width, ranges_per_partition
    )
    copy.write(df)
    copied_count = copy.read().count()
    if copied_count != source_count:
        raise RuntimeError(
            f"{path} holds {copied_count} rows, but the source {source_count}"
        )
    return copy
