"""Align and normalize a source table and its target for comparison."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructField

from shiftproof.functions.numbers import scale_of

IN_SOURCE = "_in_source"


@dataclass(frozen=True)
class TablePair:
    """Source and target tables with the same columns and types, and their join keys."""

    source: DataFrame
    target: DataFrame
    keys: Sequence[str] = ()

    @classmethod
    def of(
        cls, source: DataFrame, target: DataFrame, keys: Sequence[str] = ()
    ) -> "TablePair":
        """Build a pair from the tables' common columns, in the target's column order.

        Each column is cast to the wider of its two types, so numbers compare without rounding.
        """
        source_names = {name.lower() for name in source.columns}
        common_cols = [name for name in target.columns if name.lower() in source_names]
        source, target = source.select(common_cols), target.select(common_cols)
        types = map(
            _lossless_common_type,
            target.union(source).schema,
            source.schema,
            target.schema,
        )
        columns = [
            F.col(name).cast(dtype).alias(name)
            for name, dtype in zip(common_cols, types)
        ]
        canonical_names = {name.lower(): name for name in common_cols}
        keys = [canonical_names.get(key.lower(), key) for key in keys]
        return cls(source.select(columns), target.select(columns), keys)

    @property
    def columns(self) -> list[str]:
        """All compared columns, including the keys."""
        return self.target.columns

    @property
    def value_columns(self) -> list[str]:
        """The compared non-key columns."""
        return [name for name in self.columns if name not in self.keys]

    @property
    def text_columns(self) -> list[str]:
        """The compared string columns."""
        return [
            f.name for f in self.target.schema if isinstance(f.dataType, StringType)
        ]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "TablePair":
        """Return a new pair with `func` applied to both sides."""
        return TablePair(func(self.source), func(self.target), self.keys)

    def unpadded(self) -> "TablePair":
        """Trim trailing spaces, which fixed-width columns may add on only one side."""
        trimmed = {name: F.rtrim(name) for name in self.text_columns}
        return self.transform(lambda df: df.withColumns(trimmed))

    def with_empty_as_null(self) -> "TablePair":
        """Replace empty strings with null, since some systems do not distinguish the two."""
        nullified = {
            name: F.when(F.col(name) != "", F.col(name)) for name in self.text_columns
        }
        return self.transform(lambda df: df.withColumns(nullified))

    def stacked(self) -> DataFrame:
        """Union both sides, flagging each row's origin with `IN_SOURCE`."""
        source = self.source.withColumn(IN_SOURCE, F.lit(True))
        return source.unionByName(self.target.withColumn(IN_SOURCE, F.lit(False)))

    def side_by_side(
        self, compute_metrics: Callable[[DataFrame], DataFrame], *group_cols: str
    ) -> DataFrame:
        """Compute metrics on both sides and pivot them into source_<name> and target_<name>."""
        metrics = self.transform(compute_metrics)
        sides: dict[str, Column] = {
            "source": F.col(IN_SOURCE),
            "target": ~F.col(IN_SOURCE),
        }
        agg_exprs = [
            F.max(F.when(condition, F.col(name))).alias(f"{side}_{name}")
            for side, condition in sides.items()
            for name in metrics.columns
            if name not in group_cols
        ]
        return metrics.stacked().groupBy(*group_cols).agg(*agg_exprs)


def _lossless_common_type(widened: StructField, *sides: StructField) -> DataType:
    """Return Spark's common type, restoring any decimal scale it dropped to fit 38 digits."""
    if not isinstance(widened.dataType, DecimalType):
        return widened.dataType
    return DecimalType(
        widened.dataType.precision, max(scale_of(f.dataType) for f in sides)
    )
