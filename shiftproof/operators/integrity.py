"""Key uniqueness, referential integrity and rule checks within either the source or the target."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftproof.functions.canonical import fingerprint
from shiftproof.functions.logic import (
    all_not_null,
    null_to_zero,
    pass_or_fail,
    build_struct,
    sum_where,
)
from shiftproof.operators.salting import salted_lookup
from shiftproof.operators.shapes import aggregate_to_rows


@dataclass(frozen=True)
class Rule:
    """A condition on the rows matching `covers`. As in a SQL CHECK, false fails and null passes."""

    name: str
    condition: Column
    covers: Column | bool = True

    @classmethod
    def not_null(cls, column: str) -> "Rule":
        """Create a rule that requires the column to be non-null."""
        return cls(f"{column}_not_null", F.col(column).isNotNull())


def count_rule_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the checked rows and the violations for each rule in a single scan."""

    def evaluate_rule(rule: Rule) -> Column:
        in_scope = F.lit(rule.covers)
        violations = F.count_if(in_scope & ~rule.condition)
        return build_struct(
            rule_name=rule.name,
            checked_rows=F.count_if(in_scope),
            violations=violations,
            status=pass_or_fail(violations == 0),
        )

    return aggregate_to_rows(df, map(evaluate_rule, rules))


def compute_key_statistics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of statistics showing whether the columns form a valid merge key.

    A key containing a null cannot identify a row, so its rows are counted as `duplicates`.
    """
    rows_per_key = F.col("copies")
    is_non_null = all_not_null(keys)
    total_rows = null_to_zero(F.sum(rows_per_key))
    statistics = _copies(df, keys).agg(
        total_rows.alias("total_rows"),
        _count_rows_where(~is_non_null).alias("null_key_rows"),
        F.count_if(is_non_null).alias("distinct_keys"),
        (total_rows - F.count_if(is_non_null)).alias("duplicates"),
        F.count_if(rows_per_key > 1).alias("duplicate_groups"),
        _count_rows_where(rows_per_key > 1).alias("rows_in_groups"),
    )
    return statistics.withColumn("status", pass_or_fail(F.col("duplicates") == 0))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys, including null, with their row and distinct version counts.

    Versions are distinguished by fingerprint, so only keys and digests are shuffled.
    """
    versions = _copies(
        df.withColumn("_print", fingerprint(df.columns)), [*keys, "_print"]
    )
    return (
        versions.groupBy(*keys)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
        .filter(F.col("copies") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )


def summarize_orphans(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str] = (),
) -> DataFrame:
    """Return one row counting the child rows without a parent. Null foreign keys are not orphans.

    `parent_columns` is only needed if the names differ from `columns`. Child rows are aggregated by
    foreign key before the join, so a skewed key contributes only one row.
    """
    parent_keys = _get_parent_keys(parent, parent_columns, columns).withColumn(
        "_found", F.lit(True)
    )
    is_non_null = all_not_null(columns)
    is_orphan = is_non_null & F.col("_found").isNull()
    return (
        _copies(child, columns)
        .join(parent_keys, list(columns), "left")
        .agg(
            _count_rows_where(is_non_null).alias("checked_rows"),
            _count_rows_where(~is_non_null).alias("null_rows"),
            _count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("missing_parents"),
        )
        .withColumn("status", pass_or_fail(F.col("orphan_rows") == 0))
    )


def orphan_rows(
    child: DataFrame,
    columns: Sequence[str],
    parent: DataFrame,
    parent_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the child rows whose foreign key is non-null but matches no parent."""
    parent_keys = _get_parent_keys(parent, parent_columns, columns)
    return salted_lookup(
        child.filter(all_not_null(columns)), parent_keys, columns, "left_anti"
    )


def _get_parent_keys(
    parent: DataFrame, parent_columns: Sequence[str], child_columns: Sequence[str]
) -> DataFrame:
    return (
        parent.select(*(parent_columns or child_columns))
        .toDF(*child_columns)
        .distinct()
    )


def _copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def _count_rows_where(condition: Column) -> Column:
    return sum_where(condition, F.col("copies"))
