"""Key constraint checks. Parquet tables do not enforce constraints, so loaders run these queries before writing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, when

from tallyloom.functions.names import ColumnNames, col, as_columns, as_name_list
from tallyloom.operators.aggregates import keep_first
from tallyloom.operators.filters import tag_matches

MAX_REPORTED_VIOLATIONS = 10


class KeyViolationError(ValueError):
    """Raised when rows violate a primary key, unique or foreign key constraint."""


@dataclass(frozen=True)
class TableConstraints:
    """A table's key constraints. `foreign` maps a column to its parent table, where the column has the same name."""

    primary: str | None = None
    unique: tuple[str, ...] = ()
    foreign: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> set[str]:
        """The columns referenced by any constraint."""
        return {self.primary, *self.unique, *self.foreign} - {None}


def count_by_key(
    df: DataFrame, key: ColumnNames, order: str | None = None
) -> DataFrame:
    """Return each key's `row_count` and, if `order` is given, that column's minimum as `first_<order>`."""
    first_seen_exprs = (
        [] if order is None else [F.min(col(order)).alias(f"first_{order}")]
    )
    return df.groupBy(*as_columns(key)).agg(
        count("*").alias("row_count"), *first_seen_exprs
    )


def check_unique_key(df: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """Return one row per primary key violation, with `problem` set to `null_key` or `repeated_key`."""
    problem = when(col(key).isNull(), "null_key").when(
        F.col("row_count") > 1, "repeated_key"
    )
    return (
        count_by_key(df, key, order)
        .select(problem.alias("problem"), "*")
        .filter(F.col("problem").isNotNull())
    )


def check_foreign_key(
    child: DataFrame, parent: DataFrame, key: str, *, by: ColumnNames = ()
) -> DataFrame:
    """Return the `row_count` of each non-null child key missing from the parent, optionally grouped `by` more columns.

    Both sides are reduced to distinct keys before the join, so hot keys do not cause skew.
    """
    counts = count_by_key(child.filter(col(key).isNotNull()), [*as_name_list(by), key])
    return counts.join(parent.select(col(key)).distinct(), key, "left_anti").select(
        *as_columns(counts.columns)
    )


def require_keys(
    tables: Mapping[str, DataFrame], constraints: Mapping[str, TableConstraints]
) -> None:
    """Validate all constraints on a set of tables in one query, raising KeyViolationError with sample violations."""
    columns = sorted(
        {
            column
            for table_constraints in constraints.values()
            for column in table_constraints.columns
        }
    )
    violation_dfs = [
        _find_key_violations(tables, constraints, column) for column in columns
    ]
    violations = (
        reduce(DataFrame.union, violation_dfs).take(MAX_REPORTED_VIOLATIONS)
        if violation_dfs
        else []
    )
    if violations:
        raise KeyViolationError(
            "; ".join(f"{problem} {value}" for problem, value in violations)
        )


def _find_key_violations(
    tables: Mapping[str, DataFrame],
    constraints: Mapping[str, TableConstraints],
    column: str,
) -> DataFrame:
    """Check every constraint on a key column using per-table value counts, which takes one shuffle and no join."""
    applicable = {
        name: table_constraints
        for name, table_constraints in constraints.items()
        if column in table_constraints.columns
    }
    table_names = sorted(
        {
            *applicable,
            *[
                table_constraints.foreign[column]
                for table_constraints in applicable.values()
                if column in table_constraints.foreign
            ],
        }
    )
    row_counts = {name: F.col(f"rows{index}") for index, name in enumerate(table_names)}
    is_not_null = F.col("value").isNotNull()
    conditions = {}
    for name, table_constraints in applicable.items():
        if column == table_constraints.primary:
            conditions[f"{name}.{column}: null_key"] = ~is_not_null & (
                row_counts[name] > 0
            )
        if column in (table_constraints.primary, *table_constraints.unique):
            conditions[f"{name}.{column}: repeated_key"] = is_not_null & (
                row_counts[name] > 1
            )
        if parent := table_constraints.foreign.get(column):
            conditions[f"{name}.{column}: not_in_{parent}"] = (
                is_not_null & (row_counts[name] > 0) & (row_counts[parent] == 0)
            )

    key_dfs = [
        tables[name].select(col(column), lit(index))
        for index, name in enumerate(table_names)
    ]
    count_exprs = [
        count_if(F.col("table") == index).alias(f"rows{index}")
        for index in range(len(table_names))
    ]
    counts = (
        reduce(DataFrame.union, key_dfs)
        .toDF("value", "table")
        .groupBy("value")
        .agg(*count_exprs)
    )
    return tag_matches(counts, conditions, "problem").select(
        "problem", F.col("value").cast("string")
    )


def deduplicate_by_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Drop rows with a null key and keep the first row per key, ordered by the unique column `order`."""
    return keep_first(df.filter(col(key).isNotNull()), key, order)


def get_rejected_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """Return the rows dropped by `deduplicate_by_key`, with `reason` set to `null_key` or `repeated_key`."""
    rejected_df = df.join(
        deduplicate_by_key(df, key, order).select(col(order)), order, "left_anti"
    )
    return rejected_df.withColumn(
        "reason", when(col(key).isNull(), "null_key").otherwise("repeated_key")
    )
