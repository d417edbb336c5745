"""Building blocks of a star schema. The dimension for a role has the columns `<role>_id` and `<role>_name`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    count_if,
    explode,
    lit,
    posexplode,
)
from pyspark.sql.types import ArrayType

from tallyloom.functions.names import ColumnNames, col, as_columns, as_name_list
from tallyloom.functions.text import tokens
from tallyloom.operators.columns import drop_columns
from tallyloom.operators.numbering import number_rows
from tallyloom.operators.skew import can_broadcast, lookup_join
from tallyloom.runtime import checkpoint, map_concurrently


def explode_tokens(
    df: DataFrame,
    column: str,
    name: str,
    *,
    separator: str = ";",
    distinct: bool = False,
) -> DataFrame:
    """Explode a delimited column into one row per trimmed token, optionally deduplicated. Null produces no rows.

    The column may also be an array of tokens, which avoids splitting it again when it is used several times.
    """
    token_array = (
        col(column)
        if isinstance(df.schema[column].dataType, ArrayType)
        else tokens(column, separator)
    )
    exploded_df = df.withColumn(
        column, explode(array_distinct(token_array) if distinct else token_array)
    )
    return exploded_df.withColumnRenamed(column, name)


def build_dimensions(
    df: DataFrame,
    roles: Mapping[str, str],
    existing: Mapping[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Build a dimension table for each role in a single scan. `roles` maps each role to its label column.

    Distinct non-null labels get surrogate keys from 1 in code point order. For a role with an `existing`
    dimension, only the new entries are returned, with IDs continuing from its maximum ID.
    """
    entries = df.select(
        posexplode(
            array(*[label.cast("string") for label in as_columns(list(roles.values()))])
        ).alias("role", "label"),
        lit(None).cast("bigint").alias("id"),
    )
    for index, role in enumerate(roles):
        if existing and role in existing:
            entries = entries.union(
                existing[role].select(lit(index), f"{role}_name", f"{role}_id")
            )
    entries = checkpoint(
        entries.filter(F.col("label").isNotNull())
        .groupBy("role", "label")
        .agg(F.max("id").alias("id"))
    )
    is_new = F.col("id").isNull()
    role_stats_df = entries.groupBy("role").agg(
        count_if(is_new), coalesce(F.max("id"), lit(0))
    )
    role_stats = {
        index: (new_count, max_id)
        for index, new_count, max_id in role_stats_df.collect()
    }

    def assign_surrogate_keys(index: int, role: str) -> DataFrame:
        new_count, max_id = role_stats.get(index, (0, 0))
        new_labels = entries.filter((F.col("role") == index) & is_new).select(
            F.col("label").alias(f"{role}_name")
        )
        return number_rows(
            new_labels, f"{role}_name", f"{role}_id", start=max_id + 1, rows=new_count
        )

    return {
        role: assign_surrogate_keys(index, role) for index, role in enumerate(roles)
    }


def build_dimension(
    df: DataFrame, column: str, role: str, existing: DataFrame | None = None
) -> DataFrame:
    """Build the dimension table for a single column; see `build_dimensions`."""
    return build_dimensions(
        df, {role: column}, None if existing is None else {role: existing}
    )[role]


def build_token_dimension(
    df: DataFrame,
    column: str,
    role: str,
    existing: DataFrame | None = None,
    *,
    separator: str = ";",
) -> DataFrame:
    """Build a dimension table from the tokens of a delimited column; see `build_dimensions`."""
    return build_dimension(
        explode_tokens(df, column, column, separator=separator), column, role, existing
    )


def lookup_dimension_id(df: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    """Replace a label column with its dimension ID. Null and unmatched labels get a null ID."""
    return lookup_dimension_ids(df, {column: dimension})


def lookup_dimension_ids(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply `lookup_dimension_id` to several label columns, checking concurrently which dimensions can be broadcast."""
    broadcastable = map_concurrently(
        df.sparkSession, lambda column: can_broadcast(dimensions[column]), dimensions
    )
    for column, dimension in dimensions.items():
        id_column, _ = dimension.columns
        df = lookup_join(
            df, dimension.toDF(id_column, column), column, small=broadcastable[column]
        ).drop(column)
    return df


def build_bridge(
    df: DataFrame,
    key: ColumnNames,
    column: str,
    dimension: DataFrame,
    *,
    separator: str = ";",
) -> DataFrame:
    """Build the many-to-many bridge table between rows and their tokens: one row per token, including duplicates."""
    exploded_df = explode_tokens(
        df.select(*as_columns(key), col(column)), column, column, separator=separator
    )
    return lookup_dimension_id(exploded_df, column, dimension)


def split_text_table(
    df: DataFrame, key: str, columns: ColumnNames
) -> tuple[DataFrame, DataFrame]:
    """Move large text columns to a side table, replacing nulls with empty strings. Return the main and side tables."""
    text_columns = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in as_name_list(columns)
    ]
    return drop_columns(df, columns), df.select(col(key), *text_columns)
