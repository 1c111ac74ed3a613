"""A batch of source rows, validated against the target schema before any write."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.canonical import fingerprint
from shiftproof.functions.logic import null_to_zero
from shiftproof.functions.text import column_named
from shiftproof.operators.keyed import first_per_key, last_per_key
from shiftproof.operators.mapping import (
    is_loadable,
    map_loadable_rows,
    map_column_value,
    rejected_rows,
)
from shiftproof.plans.spec import TablePlan


def with_required_keys(plan: TablePlan) -> TablePlan:
    """Return a copy of the plan that rejects null keys, which a later merge could never match."""
    keys = {key.lower() for key in plan.keys}
    columns = [
        replace(column, required=True) if column.name.lower() in keys else column
        for column in plan.columns
    ]
    return replace(plan, columns=columns)


@dataclass(frozen=True)
class Batch:
    """A source DataFrame and its row counts. `repeats` counts accepted rows after the first per key."""

    source: DataFrame
    plan: TablePlan
    rows_read: int
    accepted_rows: int
    repeats: int
    greatest_mark: str | None

    @classmethod
    def screen(
        cls, source: DataFrame, plan: TablePlan, by_key: bool, keys_required: bool
    ) -> "Batch":
        """Validate and count rows in one pass. `by_key` also counts duplicates, which needs a shuffle."""
        plan = with_required_keys(plan) if keys_required else plan
        watermark = (
            column_named(plan.mark_column)
            if plan.mark_column
            else F.lit(None).cast("long")
        )
        keys = (
            [map_column_value(source, column) for column in plan.key_mappings]
            if by_key
            else []
        )
        group_stats = source.groupBy(*keys).agg(
            F.count("*").alias("_rows"),
            F.count_if(is_loadable(source, plan.columns)).alias("_accepted"),
            F.max(watermark).alias("_mark"),
        )
        rows_read, accepted_rows, accepted_keys, high_watermark = group_stats.agg(
            null_to_zero(F.sum("_rows")),
            null_to_zero(F.sum("_accepted")),
            F.count_if(F.col("_accepted") > 0),
            F.max("_mark").cast("string"),
        ).first()
        duplicate_rows = accepted_rows - accepted_keys if keys else 0
        return cls(
            source, plan, rows_read, accepted_rows, duplicate_rows, high_watermark
        )

    @property
    def failed_rows(self) -> int:
        """Number of rows that failed validation."""
        return self.rows_read - self.accepted_rows

    @property
    def kept_rows(self) -> int:
        """Number of accepted rows after deduplication by key."""
        return self.accepted_rows - self.repeats

    def rejected(self) -> DataFrame:
        """Return the rejected rows unchanged, along with the columns that failed validation."""
        return rejected_rows(self.source, self.plan.columns)

    @cached_property
    def accepted(self) -> DataFrame:
        """The valid rows, mapped to the target column names and types."""
        return map_loadable_rows(self.source, self.plan.columns)

    def earliest_per_key(self) -> DataFrame:
        """Return the first accepted row per key, by arrival order."""
        return self._one_per_key(first_per_key, self.plan.arrival_order)

    def newest_per_key(self) -> DataFrame:
        """Return the latest accepted row per key by watermark, breaking ties by latest arrival."""
        return self._one_per_key(last_per_key, self.plan.version_columns)

    def _one_per_key(
        self, deduplicate: Callable[..., DataFrame], order_by: Sequence[str]
    ) -> DataFrame:
        if not self.repeats:
            return self.accepted
        sort_keys = {
            f"_rank_{index}": column_named(name) for index, name in enumerate(order_by)
        }
        mapped = map_loadable_rows(
            self.source,
            self.plan.columns,
            *[column.alias(name) for name, column in sort_keys.items()],
        )
        # Break remaining ties by row fingerprint so that a retried task picks the same row.
        mapped = mapped.withColumn("_content", fingerprint(self.plan.target_columns))
        return deduplicate(mapped, self.plan.keys, [*sort_keys, "_content"]).drop(
            *sort_keys, "_content"
        )
