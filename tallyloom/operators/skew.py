"""Equi-joins that handle skewed keys by broadcasting or salting."""

from __future__ import annotations

import operator
from functools import reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DatetimeType, NumericType, StructField

from tallyloom.functions.names import ColumnNames, col, as_columns, as_name_list
from tallyloom.operators.columns import rename_columns
from tallyloom.runtime import get_parallelism

JoinKind = Literal["inner", "left", "left_anti", "left_semi"]

BROADCAST_BYTES = 32 << 20
HOT_KEY_ROWS = 10_000
HOT_KEY_PROBE = 0.005
SALTED_KEYS = 1_000

_ROW_OVERHEAD_BYTES = 24
_SLICES_PER_TASK = 4
_TELLING_HITS = 3


def can_broadcast(df: DataFrame) -> bool:
    """Check whether the table's estimated size is within the broadcast threshold. Triggers one job."""

    def estimate_field_bytes(field: StructField) -> Column:
        if isinstance(field.dataType, (NumericType, DatetimeType)):
            return lit(8)
        return 8 + coalesce(octet_length(col(field.name).cast("string")), lit(0))

    row_bytes = reduce(
        operator.add,
        map(estimate_field_bytes, df.schema),
        lit(_ROW_OVERHEAD_BYTES).cast("bigint"),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: ColumnNames,
    how: JoinKind = "left",
    *,
    match_nulls: bool = False,
    small: bool | None = None,
) -> DataFrame:
    """Join to a lookup table with one row per key, using a broadcast join if it is small and a salted join otherwise.

    `lookup_df` is read twice, so checkpoint it first if it is expensive to compute. Pass a precomputed
    `can_broadcast` result as `small` to skip the size check.
    """
    if small is None:
        small = can_broadcast(lookup_df)
    if small:
        return _join_on_keys(
            df, broadcast(lookup_df), as_name_list(on), how, match_nulls
        )
    return salted_join(df, lookup_df, on, how, match_nulls=match_nulls)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: ColumnNames,
    how: JoinKind = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join two large tables, salting hot keys to spread their rows over many tasks.

    For each hot key, the side with more rows is split into salt buckets and the other side is replicated to every
    bucket. Both sides are sampled to find the keys with the most output rows. All other keys join unsalted, so
    sampling affects only performance. The result has the left columns followed by the right non-key columns.
    """
    keys = as_name_list(on)
    is_existence_join = how in ("left_anti", "left_semi")
    hot_keys = _find_hot_keys(
        left, right.limit(0) if is_existence_join else right, keys
    )
    if is_existence_join:
        right = right.select(*as_columns(keys)).distinct()
    if not hot_keys.num_rows:
        return _join_on_keys(left, right, keys, how, match_nulls)
    hot_keys_df = left.sparkSession.createDataFrame(
        hot_keys.drop_columns("__multiplies")
    )

    def add_salt(df: DataFrame, salt_column: str, other_salt_column: str) -> DataFrame:
        # Use a hash instead of a random salt so that a row gets the same bucket when its task is retried.
        hashable_columns = [
            name
            for name, dtype in df.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        row_hash = xxhash64(spark_partition_id(), *as_columns(hashable_columns))
        num_buckets = F.col(f"{salt_column}_slices")
        other_num_buckets = coalesce(f"{other_salt_column}_slices", lit(1))
        return (
            _join_on_keys(df, broadcast(hot_keys_df), keys, "left", match_nulls)
            .withColumn(
                salt_column,
                when(num_buckets > 1, pmod(row_hash, num_buckets)).otherwise(0),
            )
            .withColumn(
                other_salt_column, explode(sequence(lit(0), other_num_buckets - 1))
            )
        )

    salted_right = add_salt(right, "__right", "__left").drop(
        "__left_slices", "__right_slices"
    )
    joined = _join_on_keys(
        add_salt(left, "__left", "__right"),
        salted_right.withColumn("__matched", lit(True)),
        [*keys, "__left", "__right"],
        how,
        match_nulls,
        # Spark sizes tasks by their input, which does not account for the fan-out of many-to-many keys.
        tasks=(
            get_parallelism(left.sparkSession)
            if any(hot_keys["__multiplies"].to_pylist())
            else None
        ),
    )
    if how == "left":
        # A key that is hot on the right always has a match, so drop replicated left rows that hit an empty bucket.
        joined = joined.filter(
            F.col("__matched") | (coalesce("__right_slices", lit(1)) == 1)
        )
    return joined.select(
        *as_columns(
            [name for name in joined.columns if name in left.columns + right.columns]
        )
    )


def _find_hot_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> pa.Table:
    """Return up to SALTED_KEYS hot keys, with each side's salt bucket count and whether the key is many-to-many."""

    def sample_keys(df: DataFrame, is_left: bool) -> DataFrame:
        return (
            df.select(*as_columns(keys))
            .sample(HOT_KEY_PROBE, seed=0)
            .withColumn("__on_left", lit(is_left))
        )

    def estimate_row_count(side_filter: Column) -> Column:
        sample_count = count_if(side_filter)
        return when(
            sample_count >= _TELLING_HITS, sample_count / HOT_KEY_PROBE
        ).otherwise(1)

    left_rows = F.col("__left_rows")
    right_rows = F.col("__right_rows")
    max_buckets = _SLICES_PER_TASK * get_parallelism(left.sparkSession)
    num_buckets = least(ceil(left_rows * right_rows / HOT_KEY_ROWS), lit(max_buckets))
    return (
        sample_keys(left, True)
        .union(sample_keys(right, False))
        .groupBy(*as_columns(keys))
        .agg(
            estimate_row_count(F.col("__on_left")).alias("__left_rows"),
            estimate_row_count(~F.col("__on_left")).alias("__right_rows"),
        )
        .filter(num_buckets > 1)
        .orderBy(desc(left_rows * right_rows))
        .select(
            *as_columns(keys),
            when(left_rows >= right_rows, num_buckets)
            .otherwise(1)
            .alias("__left_slices"),
            when(left_rows < right_rows, num_buckets)
            .otherwise(1)
            .alias("__right_slices"),
            (least(left_rows, right_rows) > 1).alias("__multiplies"),
        )
        .limit(SALTED_KEYS)
        .toArrow()
    )


def _join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: JoinKind,
    match_nulls: bool,
    tasks: int | None = None,
) -> DataFrame:
    if tasks:
        # Nulls inside structs compare equal, and a single join key column lets the join reuse this partitioning.
        right = (
            right
            if match_nulls
            else right.filter(reduce(operator.and_, map(isnotnull, as_columns(keys))))
        )
        left, right = (
            side.withColumn("__key", struct(*as_columns(keys)))
            for side in (left, right)
        )
        return left.repartition(tasks, "__key").join(
            right.drop(*keys).repartition(tasks, "__key"), "__key", how
        )
    right_aliases = {key: f"__partner{index}" for index, key in enumerate(keys)}
    key_pairs = [(col(key), col(alias)) for key, alias in right_aliases.items()]
    conditions = [
        left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
        for left_key, right_key in key_pairs
    ]
    return left.join(rename_columns(right, right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
